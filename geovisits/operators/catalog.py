"""The current place catalogue, its version history and what a delivery changes.

The catalogue table keeps, per place id, the row with the latest month.
Among rows of one month a delivered feed row wins over a snapshot row,
among feed rows the largest ``(source_file, line_no)`` and among snapshot
rows the smallest texts and coordinates. This order is total, so merging
deliveries in any order, or the same delivery twice, gives one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.dedupe import keep_first
from geovisits.schemas import PLACE_COLUMNS

ATTRIBUTES = ["name", "category", "description", "lat", "lon", "region_id"]

CATALOG_COLUMNS = PLACE_COLUMNS + ["source_file", "line_no"]


def catalog_order() -> list[Column]:
    return [
        F.col("month_start").desc_nulls_last(),
        F.col("source_file").isNotNull().desc(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    ]


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in the catalogue layout, without a source line."""
    return snapshots.select(
        *PLACE_COLUMNS,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    )


def merge_catalog(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by place id; both in the catalogue layout."""
    rows = current.select(*CATALOG_COLUMNS).unionByName(updates.select(*CATALOG_COLUMNS))
    return keep_first(rows, ["place_id"], catalog_order())


def current_catalog(snapshots: DataFrame, feed_rows: DataFrame | None = None) -> DataFrame:
    """One latest row per place id from snapshots and, if given, valid feed rows."""
    rows = snapshot_rows(snapshots)
    if feed_rows is None:
        return keep_first(rows, ["place_id"], catalog_order())
    return merge_catalog(rows, feed_rows)


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def change_log(snapshots: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Places a delivery adds or changes: the after row, and change new or changed."""
    before = current_catalog(snapshots).select(
        "place_id", *[F.col(c).alias(f"_before_{c}") for c in ATTRIBUTES], F.lit(True).alias("_known")
    )
    after = current_catalog(snapshots, feed_rows).where(F.col("source_file").isNotNull())
    joined = after.join(before, "place_id", "left")
    changed = F.lit(False)
    for c in ATTRIBUTES:
        changed = changed | _differs(c, f"_before_{c}")
    return joined.where(F.col("_known").isNull() | changed).select(
        "place_id",
        F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        *ATTRIBUTES,
        "month_start",
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Runs of equal attributes per place, with the month each starts and the next one starts.

    Rows of a place are ordered by month, then attributes; a version is a
    maximal run of consecutive rows with equal attributes (null equals null,
    NaN equals NaN). ``valid_to`` is null for a place's last version.
    """
    order = [F.col("month_start").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ATTRIBUTES]
    w = Window.partitionBy("place_id").orderBy(*order)
    new_run = F.lit(False)
    for c in ATTRIBUTES:
        new_run = new_run | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first_row = F.row_number().over(w) == 1
    runs = snapshots.select("place_id", "month_start", *ATTRIBUTES).withColumn(
        "_start", (first_row | new_run).cast("int")
    )
    runs = runs.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = runs.groupBy("place_id", "_version").agg(
        *[F.first(c).alias(c) for c in ATTRIBUTES], F.min("month_start").alias("valid_from")
    )
    nxt = Window.partitionBy("place_id").orderBy("_version")
    return versions.select(
        "place_id",
        *ATTRIBUTES,
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
    )
