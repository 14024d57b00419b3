"""Comparing the rows that share a key without a task that holds a whole hot key.

Near-duplicate search puts rows under many keys and compares those that
share one. A key can be shared by any number of rows, so a key with more
than ``block_rows`` rows is cut into blocks by a hash of the row's id, and
every pair of blocks becomes a group of its own: each two rows of the key
still meet, and no group holds more than about two blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.operators.skew import broadcast_if_small

BLOCK_ROWS = 1024
ROWS_PER_TASK = 20_000


def spread(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Stored ``rows`` dealt out to enough tasks for a step that makes many rows of each."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    return rows.repartition(tasks)


def comparison_groups(
    rows: DataFrame, keys: Sequence[str], node: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """One row per group: ``keys``, the blocks ``p`` and ``q``, and ``members``.

    ``members`` is an array of structs of the other columns and the row's own
    ``block``. Groups of a single row are left out. Rows of one block meet in
    the group with ``p = q``; in the others only rows of different blocks
    need comparing.
    """
    keys = list(keys)
    hot = broadcast_if_small(
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > block_rows)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(block_rows)).alias("_blocks"))
    )
    last = F.coalesce(F.col("_blocks"), F.lit(1)) - 1
    blocks = rows.join(hot, keys, "left").withColumn("block", F.pmod(F.xxhash64(node), last + 1))
    paired = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    payload = [c for c in rows.columns if c not in keys]
    return (
        paired.groupBy(
            *keys, F.least("block", "_other").alias("p"), F.greatest("block", "_other").alias("q")
        )
        .agg(F.collect_list(F.struct(*payload, "block")).alias("members"))
        .where(F.size("members") > 1)
    )


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes of ``range(n)`` as the links ``a``-``b`` do, at most one per node."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(label, before):
            break
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]
