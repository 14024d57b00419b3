"""The main text of web pages, by a graphical model over the page's tree.

Every block element of a page is a variable: part of the article or not.
What the element looks like (its tag, the words in its class and id, the
amount of text and of link text below it) speaks for one or the other, and
so does its parent, through a potential for each pair of answers. Because
the variables form a tree, one pass of messages from the leaves to the root
and one back give each element's exact probability. Text is kept where the
probability is above one half.

The weights are learned from labelled pages by gradient ascent on the
likelihood, with the same messages. The labelled pages are put together
from marked layouts in ``html_layouts``.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.html_layouts import LABEL, labelled_pages

TRAINING_PAGES = 200
TRAINING_STEPS = 150
LEARNING_RATE = 0.5
PENALTY = 5e-5

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT_TAGS = frozenset("iframe noscript object script style svg template textarea title".split())
# Without an end tag, these don't hide what follows them.
PAIRED_TAGS = frozenset("noscript object svg".split())
# An opening tag ends these open elements, as HTML lets their end tags be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("article aside blockquote body div footer form header li main nav section table td th ul ol".split())

TAG_GROUPS = {
    "article": "article", "main": "article", "nav": "nav", "menu": "nav", "footer": "footer", "header": "header",
    "aside": "aside", "form": "form", "fieldset": "form", "button": "form", "select": "form", "option": "form",
    "search": "form", "dialog": "aside", "p": "text", "blockquote": "text", "pre": "text", "li": "item", "ul": "list",
    "ol": "list", "dl": "list", "div": "box", "section": "box", "body": "root", "html": "root",
} | {f"h{n}": "heading" for n in range(1, 7)}
# Words in class and id attributes by what they usually mark.
MARKS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toolbar topbar skip",
    "frame": "footer header masthead copyright legal colophon banner logo branding",
    "side": "sidebar side widget aside related recommended trending popular more tags share social",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promoted promotion",
    "notice": "cookie cookies consent notice popup modal overlay newsletter subscribe signup gdpr alert",
    "comment": "comment comments reply replies discussion disqus respond",
    "content": "content article post entry story body text main",
}
MARK_OF = {word: mark for mark, words in MARKS.items() for word in words.split()}
FEATURES = [
    "always", *(f"tag {t}" for t in sorted({*TAG_GROUPS.values(), "other"})), *(f"mark {m}" for m in MARKS),
    "no text", "text divides here", "long text", "very long text", "sentences", "mostly links", "some links",
]
FEATURE = {name: i for i, name in enumerate(FEATURES)}
TOKENS = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.S)
PAIRS = re.compile(rf"<!--.*?(?:-->|$)|<(/?)({'|'.join(sorted(PAIRED_TAGS))})(?=[\s/>])[^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"\b(class|id|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Element:
    """A block element: its parent's place in the page, and what lies below it."""

    tag: str
    parent: int
    marks: set[str] = field(default_factory=set)
    label: str = ""
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    divides: bool = False


@dataclass(frozen=True)
class Model:
    """``own`` scores an element's features for being article text; ``pair[parent][child]`` its place in the tree."""

    own: list[float]
    pair: list[list[float]]


def main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id, url, text, n_chars``, one row per row of ``pages``, from the whole ``html``.

    Character references are decoded, white space within a block becomes one
    space, blocks are trimmed and joined in page order by an empty line.
    Scripts, styles and markup never count as text. A page without article
    text, like a null or empty one, gets an empty text. ``n_chars`` counts
    code points. Other columns are ignored.
    """
    model = model or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py() or "", model) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract(page: str, model: Model) -> str:
    elements, blocks = parse(page)
    chances = article_chances(elements, model)
    return "\n\n".join(text for place, text in blocks if chances[place] > 0.5)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its text blocks with their elements' places."""
    elements = [Element("html", -1)]
    blocks: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int]] = [("html", 0)]
    depths: dict[str, list[int]] = defaultdict(list)  # where in open_tags each tag is open
    last_tag_end = page.rfind(">") + 1
    pieces: list[str] = []
    linked = links = 0
    at = 0
    paired: dict[int, int] | None = None

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            place = open_tags[-1][1]
            blocks.append((place, text))
            element = elements[place]
            element.chars += len(text)
            element.link_chars += min(linked, len(text))
            element.stops += len(re.findall(r"[.!?。](?:\s|$)", text))
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if any(tag in BLOCK_TAGS for tag, _ in open_tags[depth:]):
            end_block()
        for tag, _ in open_tags[depth:]:
            links -= tag == "a"
            depths[tag].pop()
        del open_tags[depth:]

    def add_text(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        pieces.append(text)
        if links:
            linked += len(text)

    def nearest(tags: frozenset[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def push(tag: str, place: int) -> None:
        depths[tag].append(len(open_tags))
        open_tags.append((tag, place))

    while match := TOKENS.search(page, at, last_tag_end):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        ending, tag, attributes = match[1], match[2].lower(), match[3]
        if ending:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        if tag in SILENT_TAGS:
            if attributes.endswith("/"):
                continue
            if tag in PAIRED_TAGS:
                paired = _paired_ends(page) if paired is None else paired
                at = paired.get(match.start(), at)
            else:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in BLOCK_TAGS:
            ends = CLOSES.get(tag, frozenset()) | ({"p"} if tag not in ("option", "td", "th", "tr") else frozenset())
            depth = nearest(ends)
            if depth > nearest(HOLDERS - ends):
                close(depth)
            end_block()
            if tag not in VOID_TAGS:
                element = Element(tag, open_tags[-1][1])
                for name, *values in ATTRIBUTES.findall(attributes):
                    value = "".join(values)
                    if name.lower() == LABEL:
                        element.label = value
                    else:
                        element.marks |= {MARK_OF[w] for w in re.split(r"[^a-z]+", value.lower()) if w in MARK_OF}
                elements.append(element)
                push(tag, len(elements) - 1)
        elif tag in VOID_TAGS:
            add_text(" ")
        else:
            links += tag == "a"
            push(tag, open_tags[-1][1])
    add_text(page[at:].partition("<!--")[0])
    end_block()
    for element in reversed(elements[1:]):
        above = elements[element.parent]
        above.chars += element.chars
        above.link_chars += element.link_chars
        above.stops += element.stops
    # The innermost element with most of the page's text is where an article's parts usually begin.
    large = [2 * element.chars > elements[0].chars for element in elements]
    for element, is_large in zip(elements, large, strict=True):
        element.divides = is_large
        if is_large and element.parent >= 0:
            elements[element.parent].divides = False
    return elements, blocks


def _paired_ends(page: str) -> dict[int, int]:
    """Where elements of ``PAIRED_TAGS`` end, by where they start; those without an end tag are left out."""
    ends: dict[int, int] = {}
    starts: dict[str, list[int]] = {tag: [] for tag in PAIRED_TAGS}
    for match in PAIRS.finditer(page, 0, page.rfind(">") + 1):
        if match[2] is None:
            continue
        unended = starts[match[2].lower()]
        if not match[1]:
            if not match[0].endswith("/>"):
                unended.append(match.start())
        elif unended:
            ends[unended.pop()] = match.end()
    return ends


def features(element: Element) -> list[int]:
    """The places in ``FEATURES`` of what holds for an element."""
    share = element.link_chars / element.chars if element.chars else 0
    # The body of a comment or an advert isn't that of the article.
    marks = element.marks - {"content"} or element.marks
    found = ["always", f"tag {TAG_GROUPS.get(element.tag, 'other')}", *(f"mark {m}" for m in marks)]
    found += [name for name, holds in (
        ("no text", not element.chars), ("text divides here", element.divides), ("long text", element.chars > 80), ("very long text", element.chars > 400),
        ("sentences", element.stops > 1), ("mostly links", share > 0.6), ("some links", 0.2 < share <= 0.6),
    ) if holds]
    return [FEATURE[name] for name in found]


def article_chances(elements: list[Element], model: Model) -> list[float]:
    """Each element's probability of being part of the article."""
    own = [sum(model.own[i] for i in features(element)) for element in elements]
    return _messages([e.parent for e in elements], own, model.pair)[0]


def _messages(parents: list[int], own: list[float], pair: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Sum-product over a tree whose parents come before their children.

    Returns each element's probability of answer 1, and for each element the
    probabilities of the four answers (parent, own) = 00, 01, 10, 11.
    Weights are kept as odds and shares, so that long pages don't overflow.
    """
    weights = [[math.exp(x) for x in row] for row in pair]
    n = len(parents)
    below = [(1.0, math.exp(max(-30.0, min(30.0, x)))) for x in own]
    up = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        no, yes = below[i]
        sent = (weights[0][0] * no + weights[0][1] * yes, weights[1][0] * no + weights[1][1] * yes)
        total = sent[0] + sent[1]
        up[i] = (sent[0] / total, sent[1] / total)
        above = below[parents[i]]
        product = (above[0] * up[i][0], above[1] * up[i][1])
        total = product[0] + product[1]
        below[parents[i]] = (product[0] / total, product[1] / total)
    total = below[0][0] + below[0][1]
    chances = [below[0][1] / total] * n
    joint = [[0.0] * 4 for _ in range(n)]
    for i in range(1, n):
        parent = chances[parents[i]]
        # What the parent believes without this element's own message.
        rest = ((1 - parent) / max(up[i][0], 1e-300), parent / max(up[i][1], 1e-300))
        four = [rest[a] * weights[a][b] * below[i][b] for a in (0, 1) for b in (0, 1)]
        total = sum(four) or 1.0
        joint[i] = [x / total for x in four]
        chances[i] = joint[i][1] + joint[i][3]
    return chances, joint


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, steps: int = TRAINING_STEPS) -> Model:
    """Fit the weights to labelled pages by gradient ascent on their likelihood."""
    examples = []
    for page in labelled_pages(pages):
        elements, _ = parse(page)
        labels = [0]
        for element in elements[1:]:
            labels.append(int(element.label) if element.label else labels[element.parent])
        examples.append(([e.parent for e in elements], [features(e) for e in elements], labels))
    total = sum(len(labels) for *_, labels in examples)
    own, pair = np.zeros(len(FEATURES)), np.zeros(4)
    speed = np.zeros(len(FEATURES) + 4)
    for _ in range(steps):
        gradient = -PENALTY * total * np.concatenate([own, pair])
        weights, table = own.tolist(), pair.reshape(2, 2).tolist()
        for parents, found, labels in examples:
            chances, joint = _messages(parents, [sum(weights[f] for f in fs) for fs in found], table)
            for i, fs in enumerate(found):
                gradient[fs] += labels[i] - chances[i]
                if i:
                    gradient[len(own) + 2 * labels[parents[i]] + labels[i]] += 1
                    gradient[len(own) :] -= joint[i]
        speed += gradient**2
        step = LEARNING_RATE * gradient / np.sqrt(speed + 1e-9)
        own, pair = own + step[: len(own)], pair + step[len(own) :]
    return Model(own.tolist(), pair.reshape(2, 2).tolist())
