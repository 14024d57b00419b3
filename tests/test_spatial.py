import datetime as dt
import math

import pytest

from geovisits.operators import spatial
from geovisits.operators.dedupe import dedupe_places
from tests.fixtures import (
    FEB,
    TOWN_DISTANCES,
    TOWN_PINGS,
    TOWN_PLACES,
    pings,
    places,
    ts,
)


def test_dedupe_keeps_one_row_per_coordinate(spark):
    kept = dedupe_places(places(spark, TOWN_PLACES))
    assert sorted(r.place_id for r in kept.collect()) == [10, 11, 13, 20]
    again = dedupe_places(kept)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))


def test_dedupe_keeps_latest_snapshot(spark):
    rows = [(1, 1.0, 1.0, 1, dt.date(2024, 1, 1)), (2, 1.0, 1.0, 1, dt.date(2024, 2, 1))]
    assert [r.place_id for r in dedupe_places(places(spark, rows)).collect()] == [2]


def test_candidates_have_the_expected_distances(spark):
    pl = dedupe_places(places(spark, TOWN_PLACES))
    got = spatial.candidate_places(pings(spark, TOWN_PINGS), pl).collect()
    assert len(got) == 7
    for r in got:
        assert r.distance == pytest.approx(TOWN_DISTANCES[(r.person_id, r.ts)][r.place_id], abs=1e-12)


def test_nearest_place_per_position(spark):
    pl = dedupe_places(places(spark, TOWN_PLACES))
    got = spatial.nearest_places(pings(spark, TOWN_PINGS), pl).collect()
    assert sorted((r.person_id, r.place_id) for r in got) == [(1, 10), (1, 11), (1, 20), (2, 11)]
    by_place = {r.place_id: r for r in got}
    assert by_place[11].name == "City library"
    assert by_place[20].region_id == 6


@pytest.mark.parametrize("radii", [(), (0.0005,), (0.002, 0.016, 0.128)])
def test_nearest_search_is_exact_for_any_radii(spark, radii):
    pl = dedupe_places(places(spark, TOWN_PLACES))
    got = spatial.top_n_nearest(pings(spark, TOWN_PINGS), pl, 5, radii=radii).collect()
    expected = sorted(
        (key[0], key[1], place, d)
        for key, dists in TOWN_DISTANCES.items()
        for place, d in dists.items()
    )
    got = sorted((r.person_id, r.ts, r.place_id, r.distance) for r in got)
    assert [r[:3] for r in got] == [e[:3] for e in expected]
    assert [r[3] for r in got] == pytest.approx([e[3] for e in expected], abs=1e-12)


def test_identical_positions_share_ranks_with_gaps(spark):
    p = [(1, ts(1, 1), 0.0, 0.0, 1, FEB)] * 2
    q = [(1, 0.0, 0.1, 1, FEB), (2, 0.0, 0.2, 1, FEB)]
    got = spatial.top_n_nearest(pings(spark, p), places(spark, q), 2).collect()
    assert sorted((r.place_id, r.rank) for r in got) == [(1, 1), (1, 1)]
    got = spatial.top_n_nearest(pings(spark, p), places(spark, q), 3).collect()
    assert sorted((r.place_id, r.rank) for r in got) == [(1, 1), (1, 1), (2, 3), (2, 3)]


def test_distance_tie_keeps_both(spark):
    p = [(1, ts(1, 1), 0.0, 0.0, 1, FEB)]
    q = [(1, 0.0, 0.5, 1, FEB), (2, 0.5, 0.0, 1, FEB)]
    got = spatial.nearest_places(pings(spark, p), places(spark, q)).collect()
    assert sorted(r.place_id for r in got) == [1, 2]


def test_radius_is_inclusive_and_cells_do_not_lose_pairs(spark):
    p = [(1, ts(1, 1), 0.0, 0.0, 1, FEB)]
    q = [(1, 0.0, 0.5, 1, FEB), (2, 0.5, 0.0, 1, FEB)]
    assert spatial.detect_visits(pings(spark, p), places(spark, q), 0.5).count() == 2
    p = [(1, ts(1, 1), -0.0001, 0.0, 1, FEB)]
    q = [(1, 0.0001, 0.0, 1, FEB)]
    assert spatial.detect_visits(pings(spark, p), places(spark, q), 0.001).count() == 1


def test_month_rules(spark):
    p = [(1, ts(10, 1), 0.0, 0.0, 1, FEB)]
    q = [
        (1, 0.0, 0.0, 1, dt.date(2024, 1, 1)),
        (2, 0.0001, 0.0, 1, FEB),
        (3, 0.0002, 0.0, 1, dt.date(2024, 3, 1)),
    ]
    active = spatial.detect_visits(pings(spark, p), places(spark, q))
    assert sorted(r.place_id for r in active.collect()) == [2, 3]
    same = spatial.detect_visits(pings(spark, p), places(spark, q), month_rule="same_month")
    assert [r.place_id for r in same.collect()] == [2]


def test_bad_coordinates_never_match(spark):
    p = [
        (1, ts(1, 1), None, 0.0, 1, FEB),
        (2, ts(1, 1), math.nan, 0.0, 1, FEB),
        (3, ts(1, 1), 0.0, 0.0, 1, FEB),
    ]
    q = [(1, 0.0, 0.0, 1, FEB), (2, math.nan, 0.0, 1, FEB)]
    labels = spatial.label_pings(pings(spark, p), places(spark, q)).collect()
    assert sorted((r.person_id, r.place_id) for r in labels) == [(1, None), (2, None), (3, 1)]
    nearest = spatial.nearest_places(pings(spark, p), places(spark, q)).collect()
    assert [(r.person_id, r.place_id) for r in nearest] == [(3, 1)]


def test_repeated_positions_give_repeated_visits(spark):
    p = [(1, ts(1, 1), 0.0, 0.0, 1, FEB)] * 3
    q = [(1, 0.0, 0.0, 1, FEB)]
    assert spatial.detect_visits(pings(spark, p), places(spark, q)).count() == 3
    assert spatial.nearest_places(pings(spark, p), places(spark, q)).count() == 3


def test_unmatched_positions(spark):
    p = [(1, ts(1, 1), 0.0, 0.0, 1, FEB), (2, ts(1, 1), 0.0, 0.0, 2, FEB)]
    q = [(1, 5.0, 5.0, 1, dt.date(2024, 3, 1)), (2, 0.0, 0.0, 2, dt.date(2024, 1, 1))]
    got = spatial.unmatched_pings(pings(spark, p), places(spark, q)).collect()
    assert [r.person_id for r in got] == [2]


def test_empty_input_keeps_the_schema(spark):
    q = places(spark, [(1, 0.0, 0.0, 1, FEB)])
    empty = pings(spark, [])
    result = spatial.nearest_places(empty, q)
    assert result.count() == 0
    assert result.columns == spatial.NEAREST_REPORT_COLUMNS


def test_large_groups_of_copies_expand_in_pieces(spark):
    df = spark.createDataFrame([(1, 3), (2, 10), (3, 1)], "g long, _k long")
    got = spatial.expand_copies(df, chunk=4).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in got} == {1: 3, 2: 10, 3: 1}


def test_ranks_do_not_overflow_for_many_copies(spark):
    from pyspark.sql import functions as F

    p = pings(spark, [(1, ts(1, 1), 0.0, 0.0, 1, FEB)])
    q = places(spark, [(1, 0.0, 0.1, 1, FEB), (2, 0.0, 0.2, 1, FEB)])
    huge = p.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(3)))).drop("n")
    ranked = spatial.ranked_nearest(huge, q, 2)
    scaled = ranked.withColumn("_k", F.col("_k") * F.lit(10**12))
    assert [r.place_id for r in scaled.where("rank <= 2").collect()] == [1]


def test_crowded_cell_is_searched_in_parts(spark):
    positions = spark.range(400).selectExpr(
        "id AS person_id", "timestamp_ntz'2024-01-05 10:00:00' AS ts", "10.0004D AS lat", "20.0D AS lon",
        "1L AS region_id", "date'2024-01-01' AS month_start",
    )
    places = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.001, 20.0), (3, 11.0, 21.0)], "place_id long, lat double, lon double"
    ).selectExpr("*", "1L AS region_id", "date'2024-02-01' AS month_start")
    pairs = spatial.grid_pairs(positions, spatial.place_points(places), 0.002, "active", "left", 50)
    parts = [r["count"] for r in pairs.groupBy("_part").count().collect()]
    assert len(parts) == 8 and sum(parts) == 800
    found = spatial.ranked_nearest(positions, places, 3, positions_per_task=50)
    assert sorted({(r.place_id, r["rank"]) for r in found.collect()}) == [(1, 1), (2, 2), (3, 3)]
    assert found.count() == 1200


def test_search_looks_at_few_places_where_the_catalogue_is_dense(spark, monkeypatch):
    q = [(i, i // 40 / 1000, i % 40 / 1000, 1, FEB) for i in range(1600)]
    p = [(1, ts(1, 1), 0.0203, 0.0201, 1, FEB), (2, ts(1, 1), 9.0, 9.0, 1, FEB), (3, ts(1, 1), 9.0, 9.0, 1, FEB)]
    met = []
    join = spatial.grid_pairs

    def counted(*args):
        joined = join(*args)
        met.append(joined.where("place_id IS NOT NULL").count())
        return joined

    monkeypatch.setattr(spatial, "grid_pairs", counted)
    got = spatial.top_n_nearest(pings(spark, p), places(spark, q), 5, radii=(0.064,)).collect()
    assert 5 <= sum(met) < 100
    for person, _, lat, lon, *_ in p:
        nearest = sorted((math.hypot(lat - r[1], lon - r[2]), r[0]) for r in q)
        found = {r.place_id for r in got if r.person_id == person}
        assert found == {i for d, i in nearest if d <= nearest[4][0]}
