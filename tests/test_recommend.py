from collections import Counter
from itertools import permutations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geovisits.operators import recommend, spatial
from geovisits.operators.dedupe import dedupe_places
from tests.fixtures import STREET_PINGS, STREET_PLACES, pings, places, visit_counts


def _street_counts(spark):
    pl = dedupe_places(places(spark, STREET_PLACES))
    visits = spatial.detect_visits(pings(spark, STREET_PINGS), pl, 0.001)
    return visits, recommend.visit_counts(visits)


def test_street_stages(spark):
    visits, counts = _street_counts(spark)
    assert visits.count() == 11
    totals = {r.person_id: r.n_places for r in recommend.person_place_counts(counts).collect()}
    assert totals == {101: 4, 102: 4, 103: 2}
    shared = {(r.person_id, r.other_id): r.shared for r in recommend.shared_place_counts(counts).collect()}
    pairs = {(101, 102): 3, (101, 103): 1, (102, 103): 1, (102, 104): 1}
    assert shared == pairs | {(b, a): n for (a, b), n in pairs.items()}
    similar = {(r.person_id, r.other_id): r.score for r in recommend.similar_people(counts).collect()}
    assert similar == {(101, 102): 0.75, (102, 101): 0.75}


def test_street_recommendations(spark):
    _, counts = _street_counts(spark)
    got = sorted((r.person_id, r.place_id, round(r.score, 12)) for r in recommend.suggest_unvisited(counts).collect())
    assert got == [(101, 25, 0.75), (102, 24, 0.75)]
    rows_mode = sorted(
        (r.person_id, r.place_id, round(r.score, 12)) for r in recommend.suggest_unvisited_rows(counts).collect()
    )
    assert rows_mode == got


def _suggest(spark, visits, mode, threshold=0.6, min_places=2):
    counts, names = visit_counts(spark, visits)
    op = recommend.suggest_unvisited if mode == "distinct" else recommend.suggest_unvisited_rows
    rows = op(counts, threshold, min_places).where("person_id = 1").collect()
    return sorted((names[r.place_id], round(r.score, 12)) for r in rows)


# Person 1 is A, person 2 is B, person 3 is C.
CASES = [
    ({1: ["x", "x"], 2: ["x", "z"]}, 2, [], [("z", 1.0)]),
    ({1: ["x", "y"], 2: ["x", "x", "x", "y", "z"]}, 2, [("z", 1.0)], [("z", 2.0)]),
    ({1: ["x", "y"], 2: ["x", "y", "z", "z"]}, 2, [("z", 1.0)], []),
    ({1: ["x", "y"], 2: ["x", "x", "y"]}, 2, [], [("x", 1.5)]),
    ({1: ["p", "q", "r", "s", "t"], 2: ["p", "q", "r", "z"]}, 5, [("z", 0.6)], [("z", 0.6)]),
    ({1: ["x", "y"], 2: ["x", "y", "z"], 3: ["x", "y", "z"]}, 2, [("z", 1.0)] * 2, [("z", 1.0)] * 2),
]


@pytest.mark.parametrize("visits,minimum,distinct,rows", CASES)
def test_counting_modes(spark, visits, minimum, distinct, rows):
    assert _suggest(spark, visits, "distinct", min_places=minimum) == distinct
    assert _suggest(spark, visits, "rows", min_places=minimum) == rows


def _brute_force_similar(sets, threshold, min_places):
    out = set()
    for a, b in permutations(sets, 2):
        s = len(sets[a] & sets[b])
        n = len(sets[a])
        if n >= min_places and s >= 1 and s / n >= threshold:
            out.add((a, b, s, n))
    return out


visit_sets = st.dictionaries(
    st.integers(1, 12), st.lists(st.integers(1, 8), min_size=1, max_size=7), min_size=2, max_size=10
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(visit_sets, st.sampled_from([0.3, 0.5, 0.6, 2 / 3, 1.0]))
def test_prefix_filter_equals_brute_force(spark, sets, threshold):
    counts, _ = visit_counts(spark, {p: [str(x) for x in v] for p, v in sets.items()})
    got = {(r.person_id, r.other_id, r.shared, r.n_places) for r in recommend.similar_people(counts, threshold).collect()}
    as_sets = {p: set(v) for p, v in sets.items()}
    assert got == _brute_force_similar(as_sets, threshold, 2)


def test_people_with_one_rare_place_in_common_are_no_candidates(spark):
    visits = {p: ["rare"] + [f"{p} {i}" for i in range(9)] for p in (1, 2, 3)} | {4: [f"3 {i}" for i in range(9)]}
    counts, _ = visit_counts(spark, visits)
    found = recommend.candidate_partners(counts, 0.6, 2).collect()
    assert sorted(map(tuple, found)) == [(3, 4), (4, 3)]


@pytest.mark.parametrize("threshold", [0.0, 0.1, 0.3, 0.6, 2 / 3, 0.7, 0.99, 1.0])
def test_min_shared_matches_the_double_comparison(spark, threshold):
    from pyspark.sql import functions as F

    ns = spark.range(1, 300).select(F.col("id").alias("n"))
    got = {r.n: r.k for r in ns.select("n", recommend.min_shared(F.col("n"), threshold).alias("k")).collect()}
    for n, k in got.items():
        expected = next(s for s in range(1, n + 2) if s / n >= threshold)
        assert k == expected, (n, threshold)


def test_scores_are_shares_and_never_offer_visited_places(spark, data_root):
    from geovisits.plans import recommend as jobs

    counts = jobs.visit_table(spark, f"{data_root}/sf0.001")
    offers = recommend.suggest_unvisited(counts)
    assert offers.where("score <= 0 or score > 1").count() == 0
    visited = counts.select("person_id", "place_id")
    assert offers.join(visited, ["person_id", "place_id"]).count() == 0


def test_salted_join_equals_plain_join(spark):
    from geovisits.operators.skew import salted_join

    left = spark.createDataFrame([(i % 3, i) for i in range(200)], "k long, a long")
    right = spark.createDataFrame([(i % 4, -i) for i in range(40)], "k long, b long")
    plain = Counter(tuple(r) for r in left.join(right, "k").collect())
    salted = Counter(tuple(r) for r in salted_join(left, right, ["k"], rows_per_task=7).select("k", "a", "b").collect())
    assert plain == salted


def test_no_task_pairs_more_than_its_share_of_a_hot_place(spark):
    from geovisits.operators.skew import salted_sides

    left = spark.range(2_000).selectExpr("if(id < 1500, 0, id) AS k", "id AS a")
    sides = salted_sides(left, left.withColumnRenamed("a", "b"), ["k"], rows_per_task=100)
    blocks = [side.groupBy("k", "_left_block", "_right_block").count() for side in sides]
    pairs = blocks[0].join(blocks[1].withColumnRenamed("count", "others"), ["k", "_left_block", "_right_block"])
    made = [r["count"] * r["others"] for r in pairs.collect()]
    assert sum(made) == 1500**2 + 500
    assert max(made) < 3 * 100**2


def test_region_join_spread_equals_broadcast(spark):
    from pyspark.sql import functions as F

    from geovisits.operators.skew import region_join

    left = spark.createDataFrame([(i % 3, i) for i in range(60)], "region_id long, a long")
    right = spark.createDataFrame([(i % 3, -i) for i in range(9)], "p_region_id long, b long")
    cond = F.col("region_id") == F.col("p_region_id")
    plain = Counter(tuple(r) for r in left.join(right, cond).select("a", "b").collect())
    broadcast = Counter(tuple(r) for r in region_join(left, right, cond).select("a", "b").collect())
    spread = Counter(tuple(r) for r in region_join(left, right, cond, max_rows=0, positions_per_task=5).select("a", "b").collect())
    assert plain == broadcast == spread
