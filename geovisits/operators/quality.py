"""Data-quality views of the position table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.functions.geo import coordinate_fault
from geovisits.schemas import POSITION_HOURS


def invalid_coordinates(positions: DataFrame, places: DataFrame) -> DataFrame:
    """Position and catalogue rows with unusable coordinates and the first fault."""
    fault = coordinate_fault(F.col("lat"), F.col("lon"))
    pos = positions.select(
        F.lit("position_hours").alias("source"),
        F.col("person_id").alias("id"),
        "ts",
        "region_id",
        "month_start",
        "lat",
        "lon",
        fault.alias("fault"),
    )
    pls = places.select(
        F.lit("place_snapshots").alias("source"),
        F.col("place_id").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        "region_id",
        "month_start",
        "lat",
        "lon",
        fault.alias("fault"),
    )
    return pos.unionByName(pls).where(F.col("fault").isNotNull())


def ping_quality_report(positions: DataFrame) -> DataFrame:
    """Volume, people, repeats, bad coordinates, late and delayed rows per month and region.

    Rows first collapse to distinct rows with a copy count (partial
    aggregation keeps that shuffle small), so repeats and every per-row
    measure come from one pass.
    """
    columns = [f.name for f in POSITION_HOURS.fields]
    distinct_rows = positions.select(*columns).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    copies = F.col("_copies")

    def weighted(test):
        return F.sum(F.when(test, copies).otherwise(F.lit(0))).cast("long")

    lat, lon = F.col("lat"), F.col("lon")
    null = lat.isNull() | lon.isNull()
    nan = ~null & (F.isnan(lat) | F.isnan(lon))
    off_hour = (F.minute("ts") != 0) | (F.second("ts") != 0) | (F.date_format("ts", "SSSSSS") != "000000")
    late = F.col("month_start") != F.trunc(F.col("ts").cast("date"), "MM")
    delayed = F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")
    return distinct_rows.groupBy("month_start", "region_id").agg(
        F.sum(copies).cast("long").alias("rows"),
        F.countDistinct("person_id").alias("persons"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeated"),
        weighted(null).alias("missing"),
        weighted(nan).alias("nan"),
        weighted((lat == 0) & (lon == 0)).alias("zero"),
        weighted(off_hour).alias("off_hour"),
        weighted(late).alias("late"),
        weighted(delayed).alias("delayed"),
    )
