"""Windows without padding: plans against every length, and documents against their own tokens."""

from collections import defaultdict

import numpy as np
import pytest

from geovisits.llm import windows
from geovisits.llm.tokens import encode_documents, ids_crc32, share_tokenizer


def _padding(total, size):
    return 0 if total == size or total & (total - 1) == 0 else size - total


@pytest.mark.parametrize("size", [16, 48, 256])
@pytest.mark.parametrize("kind", ["mixed", "one length", "few", "none"])
def test_plan_places_every_document_once_without_padding(size, kind):
    rng = np.random.default_rng(size)
    counts = np.zeros(size + 1, np.int64)
    if kind == "mixed":
        counts[1:] = rng.integers(0, 40, size)
    elif kind == "one length":
        counts[size * 2 // 3] = 1000
    elif kind == "few":
        counts[rng.integers(1, size, 3)] += 1
    plan = windows.plan_windows(counts, size)
    filled = defaultdict(list)
    whole = 0
    for n in range(1, size + 1):
        numbers = np.arange(counts[n])
        for place in plan.places(np.full(len(numbers), n), numbers).tolist():
            pieces = list(plan.cut(place, n))
            assert sum(p[2] for p in pieces) == n
            whole += len(pieces) == 1
            for window, offset, length in pieces:
                filled[window].append((offset, length))
    assert kind != "mixed" or whole > 0.8 * counts.sum()
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size and _padding(at, size) == 0


@pytest.mark.parametrize("typical", [5, 6.5])
def test_most_documents_of_a_varied_corpus_stay_whole(typical):
    lengths = np.random.default_rng(0).lognormal(typical, 1, 100_000).astype(int) % 2047 + 1
    counts = np.bincount(lengths, minlength=2049)
    plan = windows.plan_windows(counts, 2048)
    places = [plan.places(np.full(counts[n], n), np.arange(counts[n])) % 2048 + n <= 2048 for n in range(1, 2049)]
    assert np.concatenate(places).mean() > 0.95


def test_pieces_hold_their_documents_tokens(spark):
    texts = [None, "", "one two three", "word " * 900, "one two three", "  a\n\nb  ", "x" * 5000]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(2, "same id", "", 0), (None, "no id", "", 0)]
    rows += [(100 + i, "some words again " * (i % 17), "", 0) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, start long").repartition(4)
    got = windows.pack_windows(table, window_tokens=64).collect()
    definition = share_tokenizer(spark).value
    expected = defaultdict(list)
    for (doc_id, *_), ids in zip(rows, encode_documents([r[1] for r in rows], definition, 1)):
        expected[doc_id].append(ids)
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    assert set(by_doc) == set(expected)
    for doc_id, documents in expected.items():
        if len(documents) == 1:
            ids, at = documents[0], 0
            for r in sorted(by_doc[doc_id], key=lambda r: r.start):
                assert r.start == at and r.doc_tokens == len(ids)
                assert r.ids_crc32 == ids_crc32(ids[at : at + r.length])
                at += r.length
            assert at == len(ids)
        else:
            assert sum(r.length for r in by_doc[doc_id]) == sum(map(len, documents))
    for pieces in by_window.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert _padding(at, 64) == 0


def test_empty_table(spark):
    assert windows.pack_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
