"""Token id files: exact round trips of the format and of whole corpora."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from geovisits.llm import pfor, token_files


@pytest.mark.parametrize("high", [1, 2, 300, 50_257, 2**32])
def test_format_round_trip(high):
    rng = np.random.default_rng(high)
    documents = [rng.integers(0, high, n, np.uint32) for n in (1, 0, 5000, 1023, 3, 2048)]
    documents[2][::97] = high - 1  # outliers
    data = pfor.encode([5, None, -7, 8, 9, 10], documents)
    names, found = pfor.decode(data)
    assert names == [5, None, -7, 8, 9, 10]
    assert all(np.array_equal(a, b) for a, b in zip(documents, found, strict=True))
    with pytest.raises(ValueError):
        pfor.decode(data[:-1])


def test_small_ids_with_outliers_take_few_bits():
    ids = np.arange(100_000, dtype=np.uint32) % 16
    ids[::1000] = 50_000
    assert len(pfor.encode([1], [ids])) < 0.6 * len(ids)


def test_corpus_round_trip(spark, out_dir):
    texts = [None, "", "Some text", "Some text", "字 é\n" * 3000, "x"]
    rows = [(90 - i, t, "kept out") for i, t in enumerate(texts)] + [(None, "no id", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = token_files.write_token_files(documents, f"{out_dir}/ids", file_ids=1000)
    assert files.count() > 1
    files = token_files.token_files(spark.newSession(), f"{out_dir}/ids")  # from the folder alone
    got = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0] or 0):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"))
    assert token_files.read_token_files(files).collect() == []
