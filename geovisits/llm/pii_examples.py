"""Labelled lines for training: made-up personal data among numbers that look like it."""

from __future__ import annotations

import random
from collections.abc import Iterator


def labelled_lines(lines: int, seed: int = 5) -> Iterator[tuple[str, list[tuple[int, str, int]]]]:
    """``lines`` lines with their spans ``(start, kind, end)``, the same ones for the same arguments.

    Lines hold runs that fixed patterns misread: numbers one after another,
    phone numbers without a plus sign, spelt-out e-mail addresses, and
    harmless numbers such as orders, keys, dates and measurements.
    """
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices(["al", "be", "cor", "di", "en", "fa", "lo", "ri"], k=rng.randint(1, 3)))

    def card() -> str:
        body = rng.choice("45") + digits(14)
        doubled = [int(d) * 2 for d in body[::2]]
        total = sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, body[1::2]))
        number = body + str(-total % 10)
        return rng.choice(["", "", " ", "-", "."]).join(number[i : i + 4] for i in range(0, 16, 4))

    def wrong_card() -> str:
        number = card().replace(".", "")
        return number[:-1] + str((int(number[-1]) + rng.randint(1, 9)) % 10)

    def phone() -> str:
        area, first, last = digits(3), digits(3), digits(4)
        return rng.choice(
            [f"+{rng.randint(1, 99)} ({area}) {first}-{last}", f"({area}) {first}-{last}", f"+{rng.randint(1, 99)} {area} {first} {last}"]
        )

    def email() -> str:
        at, dot = rng.choice([(" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")])
        return f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net'])}"

    def ip() -> str:
        return ".".join(str(rng.randint(1, 255)) for _ in range(4))

    personal = {"card": card, "phone": phone, "email": email, "ip": ip}
    harmless = [
        wrong_card,
        wrong_card,
        lambda: "token = " + "".join(rng.choices("0123456789abcdef", [5] * 10 + [1] * 6, k=40)),
        lambda: f"order {digits(rng.randint(7, 14))}",
        lambda: f"{digits(rng.randint(7, 12))}",
        lambda: f"20{digits(2)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02} {rng.randint(0, 23):02}:{digits(2)}:{digits(2)}",
        lambda: ", ".join(digits(rng.randint(1, 4)) for _ in range(6)),
        lambda: f"{digits(3)}.{digits(6)} {digits(2)}.{digits(5)}",
        lambda: f"isbn 978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        lambda: " ".join(digits(rng.randint(1, 3)) for _ in range(8)),
    ]
    for _ in range(lines):
        text, spans = word() + " ", []
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.5:
                kind = rng.choice(list(personal))
                found = personal[kind]()
                spans.append((len(text), kind, len(text) + len(found)))
            else:
                found = rng.choice(harmless)()
            text += found + rng.choice([" ", " ", f" {word()} ", f", {word()} "])
        yield text, spans
