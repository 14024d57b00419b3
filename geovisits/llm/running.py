"""Running totals and row numbers within groups of any size.

A window over a group puts the group into one task. Here the rows of a
group are ordered by a hash, the hash range is cut into slices, and a
window runs within each slice; the totals of the slices before it come
from a second, small window over one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage, number_rows

SLICE_BITS = 12


def total_before(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str, ties: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the group's rows ahead of the row.

    Rows are ordered by a hash of the columns ``order``, which should tell
    rows apart; rows equal in them follow one another by the columns
    ``ties``, then in any order. Null is a group like any other.
    """
    groups = list(groups)
    hashed = rows.withColumn("_hash", F.xxhash64(*order)).withColumn(
        "_slice", F.shiftrightunsigned("_hash", 64 - SLICE_BITS)
    )
    keys = [*groups, "_slice"]
    ahead = Window.partitionBy(*keys).orderBy("_hash", *order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    slices = hashed.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    same = [hashed[k].eqNullSafe(slices[f"_of_{k}"]) for k in keys]
    return (
        hashed.withColumn("_ahead", F.coalesce(F.sum(value).over(ahead), F.lit(0)))
        .join(slices, same)
        .withColumn(name, F.col("_start") + F.col("_ahead"))
        .select(*rows.columns, name)
    )


def number_in_order(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the row's place, from 1, in its group by the columns ``order``, nulls first.

    Tasks take consecutive ranges of the sorted rows, so a large group is
    spread over several; each of them numbers its own rows, and the few groups
    that continue in a later task go on from where the earlier ones ended.
    Rows equal in all columns follow one another. Rows with a null group are
    left out.
    """
    stored = number_rows(rows.where(F.col(group).isNotNull()), "_row")
    keys = [F.col(c).asc_nulls_first() for c in (group, *order, "_row")]
    ranged = cut_lineage(stored.repartitionByRange(*keys).withColumn("_task", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    continued = (
        ranged.groupBy(group, "_task")
        .count()
        .withColumn("_before", F.sum("count").over(earlier))
        .where(F.col("_before") > 0)
        .drop("count")
    )
    within = Window.partitionBy(group, "_task").orderBy(*keys)
    return (
        ranged.withColumn(name, F.row_number().over(within).cast("long"))
        .join(broadcast_if_small(continued), [group, "_task"], "left")
        .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0)))
        .select(*rows.columns, name)
    )
