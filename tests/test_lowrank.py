from geovisits.operators.lowrank import als_recommendations, list_lengths


def test_als_offers_unvisited_places_of_the_own_community(spark):
    # Two made-up communities: people 1-6 visit places 1-4, people 7-12 places 5-8;
    # each person skips one place of their community.
    rows = []
    for person in range(1, 13):
        base = 1 if person <= 6 else 5
        skipped = base + person % 4
        rows += [(person, place, 3, None, None) for place in range(base, base + 4) if place != skipped]
    counts = spark.createDataFrame(
        rows, "person_id long, place_id long, m long, first_ts timestamp_ntz, last_ts timestamp_ntz"
    )
    got = als_recommendations(counts, 2).collect()
    visited = {(r[0], r[1]) for r in rows}
    assert not any((r.person_id, r.place_id) in visited for r in got)
    best = {r.person_id: r.place_id for r in got if r.rank == 1}
    for person, place in best.items():
        base = 1 if person <= 6 else 5
        assert place == base + person % 4
    ranks = {}
    for r in got:
        ranks.setdefault(r.person_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_one_very_active_person_leaves_other_lists_short(spark):
    ratings = spark.range(1_000).selectExpr("if(id < 900, 0, id) AS _person", "id AS _place")
    lengths = {r["_person"]: r["length"] for r in list_lengths(ratings, 10).collect()}
    assert lengths.pop(0) == 1024
    assert set(lengths.values()) == {16}
