"""Personal data: fixed patterns against plain regular expressions, the random field on unseen lines.

All addresses and numbers are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from geovisits.llm import pii
from geovisits.llm.pii_examples import labelled_lines


def _plain(text):
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and pii.luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    ]
    return sorted(
        (m.start(), kind, m.end())
        for kind, (rule, holds) in enumerate(rules)
        for m in re.finditer(rule, text)
        if holds(m[0], re.sub("[^0-9]", "", m[0]))
    )


def test_fixed_patterns_match_plain_expressions():
    rng = random.Random(6)
    pieces = ["a@b.c", "@", "x.y-z", ".", "+", "1", "12 ", "255.1.2.3", "999", "-", "4111 1111 1111 1111", "(0", "é", "+49 30 1234567", " ", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert pii.base_spans(text) == _plain(text)


def test_span_chances_match_enumeration():
    spans, scores = [(0, 2), (1, 3), (2, 4), (3, 4), (0, 4)], [2.0, 0.5, 3.0, 1.5, 4.0]
    total, each = 0.0, np.zeros(5)
    for chosen in itertools.product((0, 1), repeat=5):
        held = sorted(s for s, c in zip(spans, chosen) if c)
        if all(a[1] <= b[0] for a, b in zip(held, held[1:])):
            weight = np.prod([s for s, c in zip(scores, chosen) if c])
            total += weight
            each += weight * np.array(chosen)
    assert pii._span_chances(5, spans, scores) == pytest.approx(each / total)


def test_field_on_unseen_lines():
    weights = pii.train()
    right = found = wanted = 0
    for text, labelled in labelled_lines(400, seed=77):
        got = {(s, pii.KINDS[k], e) for s, k, e in pii.field_spans(text, [], weights)}
        right += len(got & set(labelled))
        found += len(got)
        wanted += len(labelled)
    assert right / found > 0.95
    assert right / wanted > 0.95


def test_documents(spark):
    joined = "é 4111 1111 1111 1111 5500005555555559 and"
    texts = [None, "", "no data", joined, "mail bob@example.org now", "7" * 100_000, "a" * 100_000 + "@", "+1 (202) 555-0143 10.0.0.1"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, joined, None), (None, joined, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in pii.digest_columns(pii.find_personal_data(documents)).collect()}
    assert [got[i].spans for i in (0, 1, 2, 5, 6)] == [""] * 5
    assert got[3].n_card == 0 and got[3].spans == "card:2:21,card:22:38"
    assert got[4].n_email == 1 and got[4].spans == "email:5:20"
    assert got[7].n_ip == 1 and got[7].spans == "phone:0:17,ip:18:26"
    clean = {r.doc_id: r for r in pii.redact_personal_data(documents.withColumnRenamed("spans", "lang")).collect()}
    assert clean[3].text == "é <CARD> <CARD> and"
    assert clean[0].text is None and clean[2] == (2, "no data", "x")
    assert pii.find_personal_data(documents.limit(0)).collect() == []
