"""Main text of web pages: messages against enumeration, unseen layouts, real markup and odd pages."""

import itertools
import math
import random
import re
import time

import pytest

from geovisits.llm import html_text
from geovisits.llm.html_layouts import labelled_pages


def test_messages_give_exact_marginals():
    rng = random.Random(3)
    parents = [-1, 0, 0, 1, 1, 2]
    own = [rng.uniform(-2, 2) for _ in parents]
    pair = [[rng.uniform(-1, 1) for _ in range(2)] for _ in range(2)]
    weight = {}
    for labels in itertools.product((0, 1), repeat=len(parents)):
        score = sum(o for o, y in zip(own, labels) if y)
        score += sum(pair[labels[p]][y] for p, y in list(zip(parents, labels))[1:])
        weight[labels] = math.exp(score)
    chances, joint = html_text._messages(parents, own, pair)
    total = sum(weight.values())
    for i, p in enumerate(parents):
        assert chances[i] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / total)
        if i:
            assert joint[i][2] == pytest.approx(sum(w for y, w in weight.items() if y[p] and not y[i]) / total)


def test_labels_of_pages_kept_out_of_training():
    model = html_text.train()
    right = total = 0
    for page in labelled_pages(150, seed=99):
        elements, blocks = html_text.parse(page)
        labels = [0]
        for element in elements[1:]:
            labels.append(int(element.label) if element.label else labels[element.parent])
        chances = html_text.article_chances(elements, model)
        right += sum((chances[i] > 0.5) == labels[i] for i, _ in blocks)
        total += len(blocks)
    assert right / total > 0.97


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy this now.</div>
<article><h1>Fish &amp; chips</h1><p><b>First   part
of it.<br><p>Second &#233; part, with a <a href="/x">link</a>.</p><div class="ad">More to buy.</div><p>Last.</article>
<section class="comments"><div class="comment"><p>I liked it. Very much so.</p></div></section>
<footer>&copy; example</footer></body></html>"""


def test_article_only(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<script>x</script><", None), (1, "u", PAGE, "x")]
    rows.append((5, "u", "<article>" + "<p>Some words here. And more of them.</p>" * 20_000, "x"))
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert texts[1] == "Fish & chips\n\nFirst part of it.\n\nSecond é part, with a link.\n\nLast."
    assert texts[2] == texts[3] == ""
    assert texts[5].count("\n\n") == 19_999
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == 6
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize(
    ("written", "left_out"),
    [
        ("</head>", ""),
        ("<nav>", "<noscript><nav>"),
        ("<nav>", "<object data=x><nav>"),
        ("<nav>", "<svg><nav>"),
        ("</body>", "<noscript>Turn scripts on.</noscript></body>"),
        ("<nav>", "<noscript><img src=x><nav><noscript>Turn scripts on.</noscript>"),
        ("<nav>", "<object>Old <object>Older</object> browser.</object><nav>"),
    ],
)
def test_left_out_end_tags_hide_nothing(written, left_out):
    model = html_text.train()
    page = PAGE.replace(written, left_out)
    assert page != PAGE
    assert html_text.extract(page, model) == html_text.extract(PAGE, model) != ""


SENTENCE = "The old bridge was closed in spring. Nobody knew for how long. "
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (f"<div class='content'><div>{SENTENCE * 2}</div><div>{SENTENCE}</div></div>", 2),
        (f"<div class='post'>{SENTENCE}<br>{SENTENCE}<br>{SENTENCE}</div>", 1),
        (f"<div>{SENTENCE * 3}</div>", 1),
        (f"<article><p>{SENTENCE}</p><div class='comment-body'>I saw it too. It was cold.</div><p>{SENTENCE}</p></article>", 2),
    ],
)
def test_text_in_boxes_and_comments_inside_articles(body, expected):
    page = f"<html><body>{MENU}{body}<footer>Imprint</footer></body></html>"
    blocks = html_text.extract(page, html_text.train()).split("\n\n")
    assert len(blocks) == expected
    assert all(block.startswith("The old bridge") and "cold" not in block for block in blocks)


def test_references_are_decoded_within_their_own_piece_of_text():
    assert html_text.parse("<p>R&<b>copy</b> &amp; &#233;")[1] == [(1, "R&copy & é")]


@pytest.mark.parametrize(
    "page",
    [
        "<svg></svg>" + "<svg " * 200_000,
        "<p>x</p>" + "<a " * 330_000,
        "<a " * 330_000 + ">",
        "<a \"" * 250_000 + ">",
        "<b>" * 170_000 + "</i>" * 120_000,
        "<p><div>" + "<b>" * 170_000 + "<hr>" * 120_000,
        "<!" * 500_000,
    ],
)
def test_broken_pages_of_a_megabyte_take_seconds_at_most(page):
    start = time.process_time()
    html_text.parse(page)
    assert time.process_time() - start < 5


def test_stored_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for row in html_text.main_text(pages).collect():
        article = re.search("<article>(.*?)(</article>|$)", html[row.page_id], re.S)[1]
        squeeze = lambda text: re.sub(r"\s", "", text)
        assert squeeze(row.text) == squeeze(html_text.html.unescape(re.sub("<[^>]*>", "", article)))
