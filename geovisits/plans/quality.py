"""Jobs that describe the quality of the position table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovisits.operators import quality
from geovisits.operators.dedupe import dedupe_position_hours as distinct_rows
from geovisits.operators.rollup import hourly_positions as roll_up
from geovisits.sources.tables import read_table


def invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and catalogue rows whose coordinates cannot be used, with the fault."""
    return quality.invalid_coordinates(
        read_table(spark, data_dir, "position_hours"), read_table(spark, data_dir, "place_snapshots")
    )


def dedupe_position_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly position table without rows that arrived more than once."""
    return distinct_rows(read_table(spark, data_dir, "position_hours"))


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and faults of the hourly positions per month and region."""
    return quality.ping_quality_report(read_table(spark, data_dir, "position_hours"))


def hourly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw position fixes rolled up to hourly mean positions."""
    return roll_up(read_table(spark, data_dir, "gps_fixes"))


_FAULT = """CASE WHEN lat IS NULL OR lon IS NULL THEN 'null'
              WHEN isnan(lat) OR isnan(lon) THEN 'nan'
              WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'range'
              WHEN lat = 0 AND lon = 0 THEN 'zero' END"""

INVALID_COORDINATES_SQL = f"""
SELECT * FROM (
  SELECT 'position_hours' AS source, person_id AS id, ts, region_id, month_start, lat, lon,
         {_FAULT} AS fault FROM position_hours
  UNION ALL
  SELECT 'place_snapshots' AS source, place_id AS id, NULL::TIMESTAMP AS ts, region_id,
         month_start, lat, lon, {_FAULT} AS fault FROM place_snapshots
) WHERE fault IS NOT NULL"""

DEDUPE_POSITION_HOURS_SQL = "SELECT DISTINCT * FROM position_hours"

PING_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT month_start, region_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM position_hours) GROUP BY month_start, region_id
)
SELECT p.month_start, p.region_id, count(*) AS rows, count(DISTINCT person_id) AS persons,
       count(*) - max(d.distinct_rows) AS repeated,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL
                          AND (isnan(lat) OR isnan(lon))) AS nan,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero,
       count(*) FILTER (WHERE ts <> date_trunc('hour', ts)) AS off_hour,
       count(*) FILTER (WHERE p.month_start <> date_trunc('month', ts)) AS late,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 24 HOURS) AS delayed
FROM position_hours p JOIN d ON d.month_start = p.month_start AND d.region_id = p.region_id
GROUP BY p.month_start, p.region_id"""

HOURLY_POSITIONS_SQL = """
WITH fixes AS (
  SELECT DISTINCT person_id, ts, lat, lon, region_id FROM gps_fixes
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
)
SELECT person_id, date_trunc('hour', ts) AS ts,
       CAST(avg(CAST(lat AS DECIMAL(22, 12))) AS DOUBLE) AS lat,
       CAST(avg(CAST(lon AS DECIMAL(22, 12))) AS DOUBLE) AS lon, region_id,
       CAST(date_trunc('month', ts) AS DATE) AS month_start
FROM fixes GROUP BY person_id, region_id, date_trunc('hour', ts), date_trunc('month', ts)"""
