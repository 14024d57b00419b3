"""Mixing sources against targets shared out step by step in plain Python."""

import random
import re

import pytest

from geovisits.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def _targets(sizes, weights):
    """Share the words by weight and reshare what exceeds three times a source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    rest, free = float(sum(sizes.values())), set(order)
    while rest > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= 3 * sizes[s]:
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    return target


def _rows():
    rng = random.Random(4)
    rows = [(-1, None, "b", ""), (-2, "", "b", ""), (-3, " \n", None, ""), (-4, "x " * 30_000, "hot", "")]
    for i in range(600):
        source = rng.choice(["hot"] * 6 + ["a", "b", "Z", "é", None])
        rows.append((i, "w\t" * rng.randint(0, 60), source, ""))
    return [*rows, (900, "few words", "tiny", "")]


def test_targets_and_words_taken(spark):
    rows = _rows()
    got = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sources = {s: sum(size[r[0]] for r in rows if r[2] == s) for s in {r[2] for r in rows}}
    expected = _targets(sources, mixing.WEIGHTS)
    assert {r.doc_id: r.size for r in got} == size
    taken = dict.fromkeys(sources, 0)
    for r in got:
        assert r.source_size == sources[r.source]
        assert r.target == pytest.approx(expected[r.source], rel=1e-9)
        assert r.taken == sum(p.words for p in r.passes) <= 3 * r.size
        assert all(0 <= p.position <= 1 for p in r.passes)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sources)


def test_schedule_puts_early_sources_first(spark):
    rows = [(i, "w " * 10, s, "") for i, s in enumerate(["a", "b", "c"] * 400)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA), weights=(1, 1, 1), tilts=(1, 0, -1)).collect()
    first_half = {s: sum(r.taken for r in plan if r.source == s and r.passes[0].position < 0.5) for s in "abc"}
    total = 4000
    assert first_half["a"] == pytest.approx(0.75 * total, rel=0.02)
    assert first_half["b"] == pytest.approx(0.5 * total, rel=0.02)
    assert first_half["c"] == pytest.approx(0.25 * total, rel=0.02)


def test_mixed_documents_keep_columns_and_repeat(spark):
    documents = spark.createDataFrame(_rows(), SCHEMA)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    rows = mixed.collect()
    assert sum(r.doc_id == 900 for r in rows) == 3
    again = mixing.mixed_documents(documents.repartition(3)).collect()
    assert rows == again


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    ids = [1, 1, 1, None, None, 2]
    rows = [(i, f"text number {n}", "a", "") for n, i in enumerate(ids)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in mixed) == [text for _, text, *_ in rows]
    assert all((r.doc_id, r.text, r.source, r.target) in rows for r in mixed)
    again = mixing.mixed_documents(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)).collect()
    assert mixed == again


def test_no_documents_and_no_words(spark):
    assert mixing.mix_plan(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = mixing.mix_plan(spark.createDataFrame([(1, None, None, "")], SCHEMA)).collect()
    assert (row.size, row.target, row.taken, row.passes) == (0, 0.0, 0, [])
