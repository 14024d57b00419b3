"""The trie of conversation openings: which conversations begin alike, and what that saves.

Conversations that begin with the same turns share the nodes of those turns,
and a model needs to read a shared opening only once. A node is known by a
128-bit fingerprint of the turns up to it. The fingerprint combines one hash
for each place and turn by exclusive or, so it grows along a conversation
like a running total and long conversations can be cut between tasks. Two
openings get the same fingerprint by chance with a probability below 1e-18
even among ten billion nodes.

Sums over subtrees come from tree contraction (see ``contraction``), so a
conversation of any length takes few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.llm.contraction import subtree_totals
from geovisits.llm.running import number_in_order
from geovisits.operators.skew import broadcast_if_small, salted_join
from geovisits.session import cut_lineage

BLOCK_BITS = 12


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: each conversation's turns numbered from 1.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own. Null roles and texts become empty. Rows
    without a ``conv_id`` are left out, other columns are ignored.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    numbered = number_in_order(turns, "conv_id", ["turn", "role", "text"], "place")
    return numbered.select("conv_id", "place", "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``turns`` is numbered as ``number_turns`` does it. ``conversations`` may
    name further ``conv_id`` values, for conversations without a turn.

    Returns ``conv_id`` (smallest conversation that begins so), ``depth``
    (turns of the opening), ``parent_conv_id`` (the same for the opening
    without its last turn; null for the empty one), ``n_convs``, ``n_children``,
    ``n_leaves`` (openings below or at this one that nothing continues),
    ``saved_tokens`` (characters of turns that needn't be read again, over all
    openings from this one on) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end here, ascending and joined by commas). Without
    any conversation the result is empty.
    """
    steps = cut_lineage(_openings(turns))
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        ends = named.join(ends, "conv_id", "full").withColumn("node", F.coalesce("node", root))
    ends = cut_lineage(ends)
    inner = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.any_value("depth").alias("depth"),
        F.any_value("parent").alias("parent"),
        F.any_value("chars").alias("chars"),
    )
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = top.select(
        root.alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), F.lit(0).alias("chars"),
    )
    nodes = cut_lineage(inner.unionByName(top))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    totals = subtree_totals(
        nodes.select(
            "node",
            "parent",
            "depth",
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    # An opening can have any number of continuations, which then share their parent.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = salted_join(nodes.where("depth > 0"), parents, ["parent"]).drop("parent")
    first = nodes.where("depth = 0").drop("parent").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        below.unionByName(first)
        .join(totals, "node")
        .join(_end_digests(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )


def _openings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars``: for each turn the openings with and without it.

    A conversation is cut into blocks of a few thousand turns. Fingerprints
    run within a block, and what the blocks before it come to is added.
    """
    hashed = turns.select(
        "conv_id",
        F.col("place").alias("depth"),
        F.shiftright("place", BLOCK_BITS).alias("_block"),
        F.xxhash64("place", "role", "text").alias("_a"),
        F.xxhash64(F.lit("second"), "text", "role", "place").alias("_b"),
        F.length("text").alias("chars"),
    )
    block = ["conv_id", "_block"]
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hashed.groupBy(*block)
        .agg(F.bit_xor("_a").alias("_x"), F.bit_xor("_b").alias("_y"))
        .select(*block, F.bit_xor("_x").over(before).alias("_x"), F.bit_xor("_y").over(before).alias("_y"))
        .where("_block > 0")
    )
    so_far = Window.partitionBy(*block).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")

    def node(a, b):
        return F.struct(a.alias("a"), b.alias("b"))

    a = F.col("_run_a").bitwiseXOR(F.coalesce("_x", zero))
    b = F.col("_run_b").bitwiseXOR(F.coalesce("_y", zero))
    return (
        hashed.withColumn("_run_a", F.bit_xor("_a").over(so_far))
        .withColumn("_run_b", F.bit_xor("_b").over(so_far))
        .join(broadcast_if_small(carried), block, "left")
        .select(
            "conv_id",
            "depth",
            node(a, b).alias("node"),
            F.when(F.col("depth") == 1, node(zero, zero))
            .otherwise(node(a.bitwiseXOR(F.col("_a")), b.bitwiseXOR(F.col("_b"))))
            .alias("parent"),
            "chars",
        )
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for the nodes where conversations end.

    Any number of conversations can end at one node. Their ids are first
    joined in slices of a bounded range, by many tasks; the digest then takes
    in the slices one after another and never holds them together.
    """
    slices = (
        ends.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("slice"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .select("node.a", "node.b", "slice", "ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == current:
                    digest.update(b",")
                else:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "ends_sha256"])
        if current:
            last = {"a": current[0], "b": current[1], "ends_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([last])

    ordered = slices.repartition("a", "b").sortWithinPartitions("a", "b", "slice")
    digests = ordered.mapInArrow(run, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")
