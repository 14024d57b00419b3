"""Jobs that store tables in the partitioned and nested layouts and read them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geovisits.operators import spatial
from geovisits.plans.common import load_places, load_positions
from geovisits.schemas import POSITION_HOURS
from geovisits.session import new_output_dir
from geovisits.sources import nested_json
from geovisits.sources.partitioned import read_partitioned, write_partitioned
from geovisits.sources.tables import read_table

STORE_MONTH = dt.date(2024, 3, 1)


def busiest_region(positions: DataFrame) -> int:
    """The region with the most rows (ties: smallest id); one aggregate row reaches the driver."""
    top = (
        positions.groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.col("_rows").desc(), F.col("region_id").asc())
        .select("region_id")
        .first()
    )
    if top is None:
        raise ValueError("the position table is empty")
    return top["region_id"]


def partitioned_ping_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: dt.date = STORE_MONTH,
    region_id: int | None = None,
) -> DataFrame:
    """Store all hourly positions by month and region, then read back one partition.

    Only the requested ``month_start=.../region_id=...`` folder is scanned;
    the plan of the returned DataFrame shows both as partition filters.
    """
    positions = read_table(spark, data_dir, "position_hours")
    path = out_dir or new_output_dir(spark, "position_store")
    write_partitioned(positions, path)
    region = busiest_region(positions) if region_id is None else region_id
    wanted = (F.col("month_start") == F.lit(month)) & (F.col("region_id") == F.lit(region))
    return read_partitioned(spark, path, POSITION_HOURS, wanted)


def read_nested_pair_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-five nearest matches written as nested JSON and read back flat."""
    matches = spatial.top_n_nearest(load_positions(spark, data_dir), load_places(spark, data_dir), 5)
    path = out_dir or new_output_dir(spark, "nested_pairs")
    nested_json.write_pairs(matches, path)
    return nested_json.read_pairs(spark, path)


PARTITIONED_PING_STORE_SQL = """
WITH busiest AS (
  SELECT region_id FROM position_hours GROUP BY region_id
  ORDER BY count(*) DESC, region_id ASC LIMIT 1
)
SELECT p.* FROM position_hours p JOIN busiest b ON p.region_id = b.region_id
WHERE p.month_start = DATE '2024-03-01'"""
