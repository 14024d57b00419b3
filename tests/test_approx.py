"""Approximate jobs stay within their stated error of the exact answers."""

from collections import Counter

from geovisits.operators import approx, spatial, text
from geovisits.plans import approx as approx_jobs
from geovisits.plans import recommend as rec_jobs
from geovisits.plans.common import load_places, load_positions
from geovisits.sources.tables import read_table


def test_visitor_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/odd"
    exact = {(r.place_id, r.month_start): r.visitors for r in rec_jobs.place_popularity(spark, d).collect()}
    est = {(r.place_id, r.month_start): r.visitors_est for r in approx_jobs.approx_place_visitors(spark, d).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - v) <= 0.05 * v + 1 for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_similar_people_are_exact(spark, data_root):
    d = f"{data_root}/odd"
    exact = {tuple(r) for r in rec_jobs.similar_people(spark, d).collect()}
    assert {tuple(r) for r in approx_jobs.approx_similar_people(spark, d).collect()} == exact


def test_top_words_within_bounds(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "guide_lines")
    counts = {r.word: r.n for r in text.word_count(lines).collect()}
    total = sum(counts.values())
    # A small summary makes the error bound bite on this table.
    size = 200
    got = {r.word: r.n_est for r in approx.approx_top_words(text.tokens(lines), 100, size).collect()}
    assert len(got) == min(100, len(counts))
    assert all(0 <= counts[w] - n <= total / (size + 1) for w, n in got.items())
    c = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    slack = 2 * total / (size + 1)
    assert all(w in got for w, n in counts.items() if n > c + slack)
    assert not any(counts[w] < c - slack for w in got)


def test_misra_gries_summary_is_exact_when_it_fits(spark):
    words = spark.createDataFrame([(w,) for w in "a b a c a b".split()], "word string")
    got = {r.word: r.n_est for r in approx.approx_top_words(words, 10, 10).collect()}
    assert got == dict(Counter("a b a c a b".split()))


def test_distance_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.001"
    nearest = spatial.nearest_distances(load_positions(spark, d), load_places(spark, d))
    by_region = {}
    for r in nearest.collect():
        by_region.setdefault(r.region_id, []).append(r.distance)
    for r in approx.distance_quantiles(nearest).collect():
        values = by_region[r.region_id]
        n = len(values)
        assert r.positions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_equally_frequent_words_still_fill_the_list(spark):
    words = spark.range(6000).selectExpr("concat('w', id) as word")
    got = approx.approx_top_words(words.union(words)).collect()
    assert len({r.word for r in got}) == 100
    assert all(0 <= r.n_est <= 2 for r in got)
