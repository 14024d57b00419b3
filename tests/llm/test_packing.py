"""Packing: every token is placed once, without gaps, in few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from geovisits.llm import packing


def _check_layout(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_documents_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "word " * 5000, "Ünï 字 <|endoftext|>\n\n", *(" ".join(rng.choices(["the", "of", "xq", "9"], k=rng.randrange(90))) for _ in range(300))]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 0), (None, "no id", 0)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset long"), 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
    total = 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]})
        assert [p[0] for p in own] == list(range(-(-len(ids) // 64)))
        assert [p[1] for p in own] == [sum(q[2] for q in own[:i]) for i in range(len(own))]
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in own)
        assert all(p[2] == 64 for p in own[1:])
    assert sum(r.length for r in got) == total
    assert _check_layout(got, 64) <= 1.03 * total / 64 + 1


@pytest.mark.parametrize("scale", [1, 30, 3000])
def test_plan_comes_close_to_the_fewest_sequences(scale):
    rng = np.random.default_rng(scale)
    counts = np.zeros(257, np.int64)
    for n in np.clip(rng.lognormal(4, 1, 200 * scale), 1, 256).astype(int):
        counts[n] += 1
    plan = packing.plan_packing(counts, 256)
    least = -(-int((counts * np.arange(257)).sum()) // 256)
    assert least <= plan.sequences <= 1.01 * least + 2


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
