"""Groups in which rows that share a key are compared."""

from itertools import combinations

from geovisits.llm.groups import comparison_groups


def test_hot_key_is_cut_and_every_pair_meets_once(spark):
    rows = [("hot", i) for i in range(90)] + [("warm", 200), ("warm", 201), ("alone", 300)]
    groups = comparison_groups(spark.createDataFrame(rows, "key string, id long"), ["key"], "id", 10).collect()
    assert max(len(g.members) for g in groups) < 45
    met = [
        tuple(sorted((a.id, b.id)))
        for g in groups
        for a, b in combinations(g.members, 2)
        if g.p == g.q or a.block != b.block
    ]
    assert sorted(met) == sorted([*combinations(range(90), 2), (200, 201)])
