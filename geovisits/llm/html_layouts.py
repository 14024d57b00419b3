"""Labelled pages for training: common layouts filled with made-up words.

Parts are marked with ``data-main``: 1 where the article begins, 0 where
something that isn't part of it begins, also inside the article. Elements
without a mark belong to what their parent belongs to.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

LABEL = "data-main"

# {s}: a short phrase, {t}: a sentence, {p}: a paragraph, {l}: links in a list, {a}: running links.
BEFORE = [
    "<nav data-main=0><ul>{l}</ul></nav>",
    "<div class='menu' data-main=0><ul>{l}</ul></div>",
    "<header data-main=0><div class='logo'>{s}</div><nav><ul>{l}</ul></nav></header>",
    "<header data-main=0><p>{t}</p></header>",
    "<div id='header' data-main=0><a href='/'>{s}</a><p>{t}</p></div>",
    "<div class='cookie-notice' data-main=0><p>{t} {t}</p><button>{s}</button></div>",
    "<div class='ad' data-main=0>{t}</div>",
    "<div class='ad' data-main=0>{t} {t}</div>",
    "<form action='/search' data-main=0><p>{s}</p><button>{s}</button></form>",
    "<aside data-main=0><h3>{s}</h3><ul>{l}</ul></aside>",
    "<div class='breadcrumbs' data-main=0>{a}</div>",
]
ARTICLES = [
    "<article data-main=1><h1>{s}</h1>{body}</article>",
    "<main data-main=1><h1>{s}</h1>{body}</main>",
    "<main data-main=1><article><header><h1>{s}</h1></header>{body}</article></main>",
    "<div class='content' data-main=1><h1>{s}</h1>{body}</div>",
    "<div id='main-content' data-main=1><div class='post'><h2>{s}</h2>{body}</div></div>",
    "<section class='entry' data-main=1><h1>{s}</h1>{body}</section>",
    "<div data-main=1><h1>{s}</h1>{body}</div>",
    "<div data-main=1>{body}</div>",
    "<div class='story' data-main=1>{body}</div>",
    "<td data-main=1>{body}</td>",
]
PARTS = [
    "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{t}</p>", "<p>{s}.</p>", "<h2>{s}</h2><p>{p}</p>", "<p><b>{p}</b><br>",
    "<blockquote><p>{t}</p></blockquote>", "<ul><li>{t}</li><li>{s}</li></ul>", "<ol><li>{t}</li><li>{t}</li></ol>",
    "<p>{t} <a href='/x'>{s}</a> {t}</p>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<pre>{s}</pre>",
    "<div><p>{p}</p></div>", "<figure><img src=x><figcaption>{s}</figcaption></figure>",
]
# Articles whose text stands in boxes or between line breaks.
PLAIN_PARTS = ["<div>{p}</div>", "<div>{p}</div>", "<div>{t}</div>", "{p}<br>", "{t}<br><br>{p}<br>", "<h2>{s}</h2>{p}"]
INSIDE = [
    "<div class='ad' data-main=0>{t}</div>",
    "<aside class='related' data-main=0><h3>{s}</h3><ul>{l}</ul></aside>",
    "<div class='share' data-main=0>{a}</div>",
    "<form class='newsletter' data-main=0><p>{t}</p><button>{s}</button></form>",
    "<section class='comments' data-main=0><h3>{s}</h3><div class='comment'><p>{p}</p></div></section>",
    "<div class='comment-body' data-main=0>{p}</div>",
    "<div class='comment' data-main=0><p>{p}</p></div>",
    "<div class='reply-text' data-main=0><p>{t}</p></div>",
]
AFTER = [
    "<footer data-main=0>{s}</footer>",
    "<footer data-main=0><p>{t}</p><ul>{l}</ul></footer>",
    "<div class='footer' data-main=0><p>{t}</p></div>",
    "<div class='sidebar' data-main=0><h3>{s}</h3><p>{t}</p><ul>{l}</ul></div>",
    "<aside data-main=0><h3>{s}</h3><p>{t} {t}</p></aside>",
    "<section id='comments' data-main=0><h2>{s}</h2><div class='comment'><p>{p}</p></div><div class='comment'><p>{t}</p></div></section>",
    "<div class='comments' data-main=0><ul><li class='comment'><p>{p}</p></li><li class='comment'><p>{t}</p></li></ul></div>",
    "<div class='cookie-banner' data-main=0>{t} <a href='/c'>{s}</a></div>",
]


def labelled_pages(pages: int, seed: int = 7) -> Iterator[str]:
    """``pages`` pages, the same ones for the same arguments."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        syllables = ("ba", "den", "lo", "mi", "ra", "sut", "ter", "vo")
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def fill(layout: str) -> str:
        makers = {
            "{s}": lambda: words(1, 5),
            "{t}": lambda: words(5, 18).capitalize() + ".",
            "{p}": lambda: " ".join(words(5, 20).capitalize() + "." for _ in range(rng.randint(1, 9))),
            "{l}": lambda: "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 8))),
            "{a}": lambda: " ".join(f"<a href='/'>{words(1, 2)}</a>" for _ in range(rng.randint(2, 6))),
        }
        for mark, make in makers.items():
            while mark in layout:
                layout = layout.replace(mark, make(), 1)
        return layout

    for _ in range(pages):
        parts = rng.choices(PLAIN_PARTS if rng.random() < 0.3 else PARTS, k=rng.randint(1, 12))
        if rng.random() < 0.4:
            parts.insert(rng.randint(1, len(parts)), rng.choice(INSIDE))
        article = rng.choice(ARTICLES).replace("{body}", "".join(parts))
        before, after = (rng.sample(some, rng.randint(0, 3)) for some in (BEFORE, AFTER))
        if rng.random() < 0.15:  # nothing holds the article together but the page itself
            yield fill(f"<html><body data-main=1>{''.join(before)}{''.join(parts)}{''.join(after)}</body></html>")
            continue
        page = f"{''.join(before)}{article}{''.join(after)}"
        if rng.random() < 0.3:
            page = f"<div id='page'>{page}</div>"
        yield fill(f"<html><body data-main=0>{page}</body></html>")
