"""Top-k search against scoring and sorting everything in plain Python."""

import math
import random

from geovisits.llm import top_scores

SCHEMA = "vec_id long, embedding array<float>, score int"


def _expected(rows, queries, top):
    usable = {i: v for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in usable.items()}
    found = []
    for q in sorted(i for i in queries if i in whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:top], 1)]
    return found


def _rows():
    rng = random.Random(8)
    exact = lambda: [rng.randrange(-64, 65) / 64 for _ in range(6)]
    rows = [(i, exact(), 0) for i in range(400)]
    rows += [(i, [0.5] * 6, 0) for i in range(400, 600)]  # a third of all rows are equal
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5, [1e6] * 6]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0] * 6, 0)]


def test_matches_brute_force(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block in (4096, 20):
        got = top_scores.top_scores(table.where("vec_id % 10 = 0"), table, 5, block)
        expected = _expected(rows, [i for i, *_ in rows if i is not None and i % 10 == 0], 5)
        assert sorted(map(tuple, got.collect())) == expected


def test_fewer_candidates_than_wanted_and_none(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0), (3, [-1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = top_scores.top_scores(table, table, 5).collect()
    assert sorted(map(tuple, got)) == _expected(rows, [1, 2, 3], 5)
    assert top_scores.top_scores(table.limit(0), table).collect() == []
    assert top_scores.top_scores(table, table.limit(0)).collect() == []
