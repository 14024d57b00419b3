"""Shared steps of the jobs: loading inputs and storing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovisits.operators.dedupe import dedupe_places
from geovisits.session import cut_lineage
from geovisits.sources.tables import read_table


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_hours")


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue reduced to one row per exact coordinate pair.

    The reduction shuffles every snapshot row, and a job reads its result
    several times (once per search stage, for the broadcast size check and
    for place details), so it is checkpointed once instead of recomputed.
    """
    return cut_lineage(dedupe_places(read_table(spark, data_dir, "place_snapshots")))


# SQL definitions. Each job with a SQL definition states it beside its code as
# a plain, brute-force query over the stored tables (registered as views
# under their table names); tests run it in DuckDB and compare results with
# the job's. These shared pieces are the common table expressions.

DEDUPED_PLACES_CTE = """
places_dedup AS (
  SELECT place_id, name, category, description, lat, lon, region_id, month_start
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lat, lon
      ORDER BY month_start DESC NULLS LAST, place_id ASC NULLS LAST, name ASC NULLS LAST,
               category ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM place_snapshots
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  ) WHERE rn = 1
)"""

USABLE_POSITIONS_CTE = """
positions AS (
  SELECT person_id, ts, lat, lon, region_id, month_start FROM position_hours
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
)"""

DISTANCE_SQL = "sqrt((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon))"

VISIT_ROWS_CTE = f"""
visit_rows AS (
  SELECT p.person_id, q.place_id, p.ts, p.month_start
  FROM positions p JOIN places_dedup q
    ON p.region_id = q.region_id AND q.month_start >= p.month_start
   AND {DISTANCE_SQL} <= 1e-3
)"""

VISITED_CTE = """
visited AS (SELECT DISTINCT person_id, place_id FROM visit_rows),
totals AS (SELECT person_id, count(*) AS n_places FROM visited GROUP BY person_id)"""

SIMILAR_CTE = """
shared AS (
  SELECT a.person_id, b.person_id AS other_id, count(*) AS shared
  FROM visited a JOIN visited b ON a.place_id = b.place_id AND a.person_id <> b.person_id
  GROUP BY a.person_id, b.person_id
),
similar_pairs AS (
  SELECT s.person_id, s.other_id, s.shared, t.n_places, s.shared / t.n_places AS score
  FROM shared s JOIN totals t ON s.person_id = t.person_id
  WHERE t.n_places >= 2 AND s.shared / t.n_places >= 0.6
)"""

SUGGESTIONS_CTE = """
suggestions AS (
  SELECT s.person_id, v.place_id, s.score
  FROM similar_pairs s JOIN visited v ON v.person_id = s.other_id
  WHERE NOT EXISTS (
    SELECT 1 FROM visited w WHERE w.person_id = s.person_id AND w.place_id = v.place_id)
)"""


def with_ctes(*ctes: str, recursive: bool = False) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",".join(ctes)
