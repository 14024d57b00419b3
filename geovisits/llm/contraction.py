"""Totals over every subtree of a large tree, by parallel tree contraction.

A tree can be as deep as its longest chain, so walking it level by level
takes too many steps. Here it shrinks in rounds of joins, each of which does
two things at once:

* Rake: leaves leave the tree and hand their totals to their parents.
* Compress: of every chain of nodes with a single child, nodes that are not
  next to each other leave the tree; the child of each is hung on its parent.

A chain loses about half of its nodes in a round, so the number of rounds
grows with the logarithm of the tree's size. A raked node's total is known
when it leaves. A compressed node's total is what it held when it left plus
the total of its child, so the rounds are then taken back, last one first,
and each returns its compressed nodes to the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geovisits.session import cut_lineage

ROOT_RANK = 1 << 62


def chain_rank(node: Column, depth: Column) -> Column:
    """Decides which of two neighbours in a chain leaves first: the smaller one.

    Along a chain every second node has an odd depth, of the others every
    second one has an odd half of it, and so on; hashes settle the rest.
    """
    halvings = F.bit_count(depth.bitwiseAND(-depth) - 1).cast("long")
    rank = F.shiftleft(halvings, 56) + F.shiftrightunsigned(F.xxhash64(node), 8)
    return F.when(depth > 0, rank).otherwise(F.lit(ROOT_RANK))


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each column in ``values``, its sum over the node's subtree.

    ``tree`` has one row per node: ``node``, ``parent`` (null for a root),
    ``depth`` (edges to the root) and the values. Several trees are fine.
    """
    values = list(values)
    kept = cut_lineage(
        tree.select(
            "node",
            "parent",
            chain_rank(F.col("node"), F.col("depth")).alias("rank"),
            chain_rank(F.col("parent"), F.col("depth") - 1).alias("parent_rank"),
            *values,
        )
    )
    gains = None
    rounds = []
    while not kept.isEmpty():
        step = cut_lineage(_contract(kept, gains, values))
        rounds.append(step)
        kept = step.where("state = 'kept'").drop("state", "heir")
        gone = step.where("state <> 'kept' AND parent IS NOT NULL")
        gains = gone.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"{v}_gain") for v in values))
    return _expand(rounds, values) if rounds else tree.select("node", *values)


def _contract(kept: DataFrame, gains: DataFrame | None, values: list[str]) -> DataFrame:
    """One round: every node with its new parent, its values so far and its ``state``.

    ``gains`` is what the nodes that left in the round before handed over.
    """
    children = (
        kept.where(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("children"), F.min(F.struct("node", "rank")).alias("child"))
    )
    family = kept.join(children, "node", "left")
    leaves_chain = F.coalesce(
        (F.col("children") == 1) & (F.col("rank") < F.col("parent_rank")) & (F.col("rank") < F.col("child.rank")),
        F.lit(False),
    )
    adopted = family.where(leaves_chain).select(
        F.col("child.node").alias("node"), F.col("parent").alias("new_parent"), F.col("parent_rank").alias("new_rank")
    )
    state = F.when(F.col("children").isNull(), "raked").when(leaves_chain, "compressed").otherwise("kept")
    step = family.withColumn("state", state).join(adopted, "node", "left")
    totals = [F.col(v) for v in values]
    if gains is not None:
        step = step.join(gains, "node", "left")
        totals = [(F.col(v) + F.coalesce(f"{v}_gain", F.lit(0))).alias(v) for v in values]
    return step.select(
        "node",
        F.coalesce("new_parent", "parent").alias("parent"),
        "rank",
        F.coalesce("new_rank", "parent_rank").alias("parent_rank"),
        *totals,
        "state",
        F.when(leaves_chain, F.col("child.node")).alias("heir"),
    )


def _expand(rounds: list[DataFrame], values: list[str]) -> DataFrame:
    """Totals of all nodes. The later a round, the fewer nodes it left, so all joins together take about one pass."""
    known = None
    for step in reversed(rounds):
        raked = step.where("state = 'raked'").select("node", *values)
        known = raked if known is None else known.unionByName(raked)
        compressed = step.where("state = 'compressed'").select("node", F.col("heir").alias("_heir"), *values)
        below = known.select(F.col("node").alias("_heir"), *(F.col(v).alias(f"{v}_below") for v in values))
        back = compressed.join(below, "_heir").select("node", *((F.col(v) + F.col(f"{v}_below")).alias(v) for v in values))
        known = cut_lineage(known.unionByName(back))
    return known
