"""Conversation openings against a plain trie; subtree sums on deep, wide and random trees."""

import hashlib
import random
from collections import defaultdict

import pytest

from geovisits.llm.contraction import subtree_totals
from geovisits.llm.prefix_trie import number_turns, prefix_trie


def _tree(kind):
    rng = random.Random(kind)
    parents = [None]
    for i in range(1, 300):
        if kind == "chain":
            parents.append(i - 1)
        elif kind == "star":
            parents.append(0)
        elif kind == "comb":
            parents.append(i - 1 if i % 2 else max(0, i - 2))
        else:
            parents.append(rng.randrange(max(0, i - 6), i))
    return parents


@pytest.mark.parametrize("kind", ["chain", "star", "comb", "random"])
def test_subtree_totals(spark, kind):
    parents = _tree(kind)
    depth, totals = [0], [i * i for i in range(len(parents))]
    for p in parents[1:]:
        depth.append(depth[p] + 1)
    rows = [(i, p, d, i * i) for i, (p, d) in enumerate(zip(parents, depth))]
    for i in range(len(parents) - 1, 0, -1):
        totals[parents[i]] += totals[i]
    table = spark.createDataFrame(rows, "node long, parent long, depth long, value long")
    assert dict(map(tuple, subtree_totals(table, ["value"]).collect())) == dict(enumerate(totals))


def _plain(conversations):
    """All openings of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = total(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((convs[0], len(node), parent, len(convs), len(children[node]), *total(node), digest))
    return rows


def test_openings_equal_a_plain_trie(spark):
    # All turns are made up for the test.
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "hi there"])) for _ in range(rng.randint(1, 6))] for c in range(-20, 150)}
    conversations |= {c: [("u", "same")] * 3 for c in range(9000, 17000, 40)}
    conversations[5] = [("u", "on and on")] * 150
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "no conversation", 1))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    conversations[70_000] = []
    others = spark.createDataFrame([(70_000,), (5,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(number_turns(table), others).collect()} == _plain(conversations)


def test_turn_order_with_nulls_ties_and_repeats(spark):
    rows = [(1, 2, "a", "x"), (1, None, None, "first"), (1, 1, "b", "x"), (1, 1, "a", None), (1, 2, "a", "x")]
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, "", "first"), (1, 2, "a", ""), (1, 3, "b", "x"), (1, 4, "a", "x"), (1, 5, "a", "x")]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(number_turns(table)).collect() == []
