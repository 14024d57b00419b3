"""Joins that stay balanced when one key holds a large share of the rows.

A popular place can hold a third of all visits. Joining visits to visits on
the place then sends all of that place's pairs to one task. ``salted_join``
cuts the rows of a hot key into blocks on both sides and lets every block of
one side meet every block of the other in a task of its own, so no task
makes more than ``rows_per_task`` squared pairs of a key. Cold keys keep a
single block and cost nothing extra.

Only the list of hot keys is broadcast. It holds at most
``rows / rows_per_task`` entries, and its size is counted before it is
broadcast; beyond the bound it is joined by shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.session import cut_lineage

# Rows of one key a single task takes from a split side of a join.
ROWS_PER_TASK = 5_000

# Largest row count of a small table that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows; stops counting just past the bound."""
    return small.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The table is stored in the checkpoint folder first, so the count and the
    join read it once and no cache is left behind.
    """
    small = cut_lineage(small)
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of buckets each needs."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts"))
    )


def deal_hot_keys(
    split: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    block: str,
    other_keys: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``block`` to join on beside the keys.

    Rows of ``split`` with a hot key get one of its blocks by a hash of the
    whole row; rows of ``other`` are copied into all blocks of their key. Each
    pair of rows therefore still meets exactly once. ``hot`` comes from
    :func:`hot_keys`; ``other_keys`` names the keys in ``other`` if they differ.
    """
    blocks = F.coalesce(F.col("_salts"), F.lit(1))
    dealt = split.join(hot, list(keys), "left").select(
        *split.columns, F.pmod(F.xxhash64(*split.columns), blocks).alias(block)
    )
    named = list(other_keys or keys)
    there = hot.select(*(F.col(k).alias(n) for k, n in zip(keys, named, strict=True)), "_salts")
    copied = other.join(there, named, "left").select(
        *other.columns, F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))).alias(block)
    )
    return dealt, copied


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``left.join(right, keys)`` with the rows of hot keys cut into blocks on both sides.

    Both sides are read twice, once to count their keys, so costly inputs
    should be stored first.
    """
    left, right = salted_sides(left, right, keys, rows_per_task)
    return left.join(right, [*keys, "_left_block", "_right_block"]).drop("_left_block", "_right_block")


def salted_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """The two inputs that ``salted_join`` joins, on the keys, ``_left_block`` and ``_right_block``."""
    hot_left = broadcast_if_small(hot_keys(left, keys, rows_per_task))
    hot_right = broadcast_if_small(hot_keys(right, keys, rows_per_task))
    left, right = deal_hot_keys(left, right, keys, hot_left, "_left_block")
    right, left = deal_hot_keys(right, left, keys, hot_right, "_right_block")
    return left, right


# Positions of one region that a task compares with the region's places, when
# the places are too many to broadcast and are joined by region alone.
POSITIONS_PER_TASK = 50_000


def region_join(
    positions: DataFrame,
    places: DataFrame,
    condition,
    how: str = "inner",
    positions_per_task: int = POSITIONS_PER_TASK,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join positions to places whose only equality key is the region.

    A region key has few values, so a shuffle join on it alone would use
    at most one task per region. The places are broadcast after counting
    that they fit; otherwise each region's positions are spread over as many
    buckets as their number asks for and the region's places are copied into
    every bucket.
    """
    if fits_broadcast(places, max_rows):
        return positions.join(F.broadcast(places), condition, how)
    hot = broadcast_if_small(hot_keys(positions, ["region_id"], positions_per_task))
    buckets = F.coalesce(F.col("_salts"), F.lit(1))
    # Rows are numbered within each task, so identical rows still spread
    # over the buckets; the numbering is stable for a re-read of the same input.
    spread = (
        positions.withColumn("_row", F.monotonically_increasing_id())
        .join(hot, "region_id", "left")
        .select(*positions.columns, F.pmod("_row", buckets).alias("_bucket"))
    )
    there = hot.select(F.col("region_id").alias("p_region_id"), "_salts")
    copies = places.join(there, "p_region_id", "left").select(
        *places.columns, F.explode(F.sequence(F.lit(0).cast("long"), (buckets - 1).cast("long"))).alias("_pbucket")
    )
    return spread.join(copies, condition & (F.col("_bucket") == F.col("_pbucket")), how).drop(
        "_bucket", "_pbucket"
    )
