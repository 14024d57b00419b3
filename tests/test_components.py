"""Connected components against a union-find over the same edges."""

import random

from geovisits.operators.components import connected_components


def _smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def _components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_randomly_numbered_chain_is_one_component(spark):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    found = _components(spark, list(zip(ids, ids[1:])))
    assert found == dict.fromkeys(range(2000), 0)


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    linked = [e for e in edges if e[0] != e[1]]
    assert _components(spark, edges + linked[:20]) == _smallest_reachable(linked)


def test_hub_null_ends_and_no_edges(spark):
    assert _components(spark, [(7, n) for n in range(40)] + [(None, 3)]) == dict.fromkeys(range(40), 0)
    assert _components(spark, []) == {}
