"""Personal data in texts: fixed patterns, completed by a semi-Markov random field.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
They are greedy and don't try again, so they miss numbers that run into one
another, phone numbers without a plus sign and addresses written to escape
them. A semi-Markov conditional random field reads what they leave over: it
scores whole candidate spans (digits, check sum, grouping, neighbours, words
before it) for each kind and finds the best set of spans that don't overlap
by dynamic programming over spans of bounded length, boundaries and kinds
together.

The field is trained on made-up lines from ``pii_examples`` by gradient
ascent on their likelihood.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.pii_examples import labelled_lines

KINDS = ("email", "ip", "card", "phone")
TRAINING_LINES = 320
TRAINING_STEPS = 60
LEARNING_RATE = 0.5
PENALTY = 1e-3
MAX_PARTS = 24
MIN_DIGITS, MAX_DIGITS = 7, 19

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds change no match; they spare a search from each digit of a long number.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Where the field looks: runs with enough digits for a number, and spelt-out at signs.
NUMBERS = re.compile(rf"[+(]?(?<![0-9])[0-9](?:[^0-9A-Za-z\n]{{0,3}}[0-9]){{{MIN_DIGITS - 1},}}")
SPELT_AT = re.compile(r"[ \t]?[\[({<][ \t]?(?:at|@)[ \t]?[\])}>][ \t]?", re.I)
SPELT_LEFT = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
SPELT_RIGHT = re.compile(r"[A-Za-z0-9-]{1,63}(?:[ \t]?(?:\.|[\[({<][ \t]?dot[ \t]?[\])}>])[ \t]?[A-Za-z0-9-]{1,63}){1,4}", re.I)
PARTS = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

CARD_SHAPE = re.compile(r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ .-]?)[0-9]{6}\2[0-9]{5}")
PHONE_SHAPE = re.compile(r"(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}")
DOTTED_END = re.compile(r"(?:\.|dot[ \t]?[\])}>])[ \t]?[A-Za-z]{2,}\Z", re.I)
GOES_ON = re.compile(r"\.[A-Za-z0-9]|[ \t]?[\[({<][ \t]?dot\b", re.I)
CUES = {
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|ruf", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "number": re.compile(r"\b(?:no|nr|order|invoice|id|isbn|ref|version|token|key)\b", re.I),
}
FEATURES = (
    "always", "digits 7-8", "digits 9-11", "digits 12-15", "digits 16", "digits 17-19", "check sum", "card shape",
    "phone shape", "plus", "brackets", "one run", "octets", "at sign", "letters", "dotted end", "goes on", "odd separators", "joined left", "joined right",
    "number left", "number right", *(f"{cue} before" for cue in CUES),
)
FEATURE = {name: i for i, name in enumerate(FEATURES)}

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def find_personal_data(documents: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``doc_id, base, spans``, one row per row of ``documents``, from the whole ``text``.

    Both are arrays of ``start, kind, end`` in code points, end exclusive,
    sorted by start and then by kind in the order of ``KINDS``. ``base`` has
    what the fixed patterns find, per kind without overlaps; ``spans`` adds
    what the random field finds beside it. Null and empty texts have none.
    Other columns are ignored.
    """
    weights = train() if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_find(text.as_py() or "", weights) for text in batch.column("text")]
            columns = [pa.array([_named(f[i]) for f in found], SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "array<struct<start: long, kind: string, end: long>>"
    return texts.mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def redact_personal_data(documents: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one, named for the first. ``n_chars``, if there
    is such a column, follows the new text. Everything else stays.
    """
    weights = train() if weights is None else weights
    columns = documents.columns
    counted = "n_chars" in columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column("text")]
            texts = [text and _redact(text, _find(text, weights)[1]) for text in texts]
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            if counted:
                place = batch.schema.get_field_index("n_chars")
                kind = batch.schema.field(place)
                sizes = [None if text is None else len(text) for text in texts]
                batch = batch.set_column(place, kind, pa.array(sizes, kind.type))
            yield batch

    return documents.mapInArrow(run, documents.schema)


def _named(spans: list[Span]) -> list[dict]:
    return [{"start": start, "kind": KINDS[kind], "end": end} for start, kind, end in spans]


def _redact(text: str, spans: list[Span]) -> str:
    pieces, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            pieces += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _find(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    base = base_spans(text)
    return base, sorted(base + field_spans(text, base, weights))


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, sorted by start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _octets(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a domain, looked for from the ``@`` so that long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def field_spans(text: str, taken: list[Span], weights: np.ndarray) -> list[Span]:
    """The random field's spans in the parts of ``text`` that hold candidates and no ``taken`` span."""
    found: list[Span] = []
    edges = _merged(taken)
    starts = [start for start, _ in edges]
    for low, high in _windows(text):
        at = max(0, bisect_left(starts, low) - 1)
        free = low
        while at < len(edges) and edges[at][0] < high:
            if edges[at][0] > free:
                found += _decode(text, free, edges[at][0], weights)
            free = max(free, edges[at][1])
            at += 1
        if free < high:
            found += _decode(text, free, high, weights)
    return found


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, _, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _windows(text: str) -> list[tuple[int, int]]:
    found = [(m.start(), 0, m.end()) for m in NUMBERS.finditer(text)] if DIGIT.search(text) else []
    for at in SPELT_AT.finditer(text):
        left = SPELT_LEFT.search(text, max(0, at.start() - 64), at.start())
        right = SPELT_RIGHT.match(text, at.end())
        if left and right:
            found.append((left.start(), 0, right.end()))
    return _merged(sorted(found))


def candidates(text: str, low: int, high: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """Part boundaries of a window and the spans that could be personal data: first and last boundary, features."""
    parts = [m.span() for m in PARTS.finditer(text, low, high)]
    edges = [low, *(end for _, end in parts)]
    digits = [0, *np.cumsum([end - start if text[start] in "0123456789" else 0 for start, end in parts]).tolist()]
    found = []
    for i in range(len(parts)):
        if not (text[edges[i]].isalnum() or text[edges[i]] in "+("):
            continue
        for j in range(i + 1, min(len(parts), i + MAX_PARTS) + 1):
            number = digits[j] - digits[i]
            if number > MAX_DIGITS:
                break
            if text[edges[j] - 1].isalnum() and (number >= MIN_DIGITS or SPELT_AT.search(text, edges[i], edges[j])):
                found.append((i, j, span_features(text, edges[i], edges[j])))
    return edges, found


def span_features(text: str, start: int, end: int) -> list[int]:
    """The places in ``FEATURES`` of what holds for a span."""
    span = text[start:end]
    digits = _digits(span)
    n = len(digits)
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    context = text[max(0, start - 24) : start]
    held = {
        "always": True, "digits 7-8": 7 <= n <= 8, "digits 9-11": 9 <= n <= 11, "digits 12-15": 12 <= n <= 15,
        "digits 16": n == 16, "digits 17-19": n > 16, "check sum": 12 <= n <= 19 and luhn(digits),
        "card shape": bool(CARD_SHAPE.fullmatch(span)), "phone shape": bool(PHONE_SHAPE.fullmatch(span)),
        "plus": span[0] == "+", "brackets": "(" in span, "one run": n == len(span),
        "octets": span.count(".") == 3 and n == len(span) - 3 and _octets(span),
        "at sign": bool(SPELT_AT.search(span)), "letters": any(map(str.isalpha, span)),
        "dotted end": bool(DOTTED_END.search(span)), "goes on": bool(GOES_ON.match(text, end)),
        "odd separators": bool(re.search(r"[^0-9A-Za-z .()+-]", span)),
        "joined left": before[-1:].isalnum() or before[-1:] in ("_", "/", "="),
        "joined right": after[:1].isalnum() or after[:1] in ("_", "/", "="),
        "number left": bool(re.fullmatch(r"[0-9][.,-]", before)), "number right": bool(re.fullmatch(r"[.,-][0-9]", after)),
    }
    held |= {f"{cue} before": bool(words.search(context)) for cue, words in CUES.items()}
    return [FEATURE[name] for name, holds in held.items() if holds]


def _decode(text: str, low: int, high: int, weights: np.ndarray) -> list[Span]:
    """The best-scoring spans of a window that don't overlap."""
    edges, found = candidates(text, low, high)
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for i, j, features in found:
        scores = weights[:, features].sum(axis=1)
        kind = int(scores.argmax())
        ending.setdefault(j, []).append((i, float(scores[kind]), kind))
    best, back = [0.0] * len(edges), [None] * len(edges)
    for j in range(1, len(edges)):
        best[j] = best[j - 1]
        for i, score, kind in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, kind)
    spans, j = [], len(edges) - 1
    while j > 0:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            spans.append((edges[i], kind, edges[j]))
            j = i
    return spans


@lru_cache(maxsize=1)
def train(lines: int = TRAINING_LINES, steps: int = TRAINING_STEPS) -> np.ndarray:
    """Weights per kind and feature that make the labelled spans of made-up lines most likely."""
    examples = []
    for text, labelled in labelled_lines(lines):
        gold = {(start, end): KINDS.index(kind) for start, kind, end in labelled}
        for low, high in _windows(text):
            edges, found = candidates(text, low, high)
            if found:
                table = np.zeros((len(found), len(FEATURES)))
                for row, (_, _, features) in enumerate(found):
                    table[row, features] = 1
                kinds = [gold.get((edges[i], edges[j]), -1) for i, j, _ in found]
                examples.append((len(edges), [(i, j) for i, j, _ in found], table, np.array(kinds)))
    weights = np.zeros((len(KINDS), len(FEATURES)))
    speed = np.zeros_like(weights)
    for _ in range(steps):
        gradient = -PENALTY * len(examples) * weights
        for size, spans, table, kinds in examples:
            scores = np.exp(table @ weights.T)
            expected = _span_chances(size, spans, scores.sum(axis=1).tolist())
            wanted = kinds[:, None] == np.arange(len(KINDS))
            gradient += (wanted - scores * (np.array(expected) / scores.sum(axis=1))[:, None]).T @ table
        speed += gradient**2
        weights = weights + LEARNING_RATE * gradient / np.sqrt(speed + 1e-9)
    return weights


def _span_chances(size: int, spans: list[tuple[int, int]], scores: list[float]) -> list[float]:
    """The probability of each span, by sums over all ways to place spans before and behind it."""
    before, behind = [1.0] * size, [1.0] * size
    ends, begins = [[] for _ in range(size)], [[] for _ in range(size)]
    for (i, j), score in zip(spans, scores, strict=True):
        ends[j].append((i, score))
        begins[i].append((j, score))
    for j in range(1, size):
        before[j] = before[j - 1] + math.fsum(before[i] * score for i, score in ends[j])
    for i in range(size - 2, -1, -1):
        behind[i] = behind[i + 1] + math.fsum(behind[j] * score for j, score in begins[i])
    return [before[i] * score * behind[j] / before[-1] for (i, j), score in zip(spans, scores, strict=True)]


def digest_columns(found: DataFrame) -> DataFrame:
    """Counts per kind, a SHA-256 of the fixed patterns' spans and all spans as text, per document."""

    def text(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(F.expr(text("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.expr(text("spans")).alias("spans"))
