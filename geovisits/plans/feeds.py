"""Jobs over the delivered raw files: ingestion, quarantine, audits and reports.

Ingestion reads each feed with its all-text schema, types and validates
every line, writes rejected lines with their reason to a quarantine table
and writes valid rows partitioned by month and region. The report jobs
run the place-matching and recommender rules on the feeds alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovisits.operators import recommend as rec
from geovisits.operators import spatial
from geovisits.operators.dedupe import dedupe_places
from geovisits.plans.nearest import REPORT_SCHEMA
from geovisits.schemas import INGESTED_PLACES, INGESTED_POSITIONS
from geovisits.session import cut_lineage, new_output_dir
from geovisits.sources import feeds
from geovisits.sources.partitioned import read_partitioned, write_partitioned
from geovisits.sources.tables import read_table

VISIT_RADIUS = 0.001


def _store_ingest(
    spark: SparkSession, valid: DataFrame, rejects: DataFrame, name: str, schema, out_dir: str | None
) -> DataFrame:
    base = out_dir or new_output_dir(spark, name)
    rejects.write.mode("errorifexists").parquet(f"{base}/quarantine")
    write_partitioned(valid, f"{base}/valid")
    return read_partitioned(spark, f"{base}/valid", schema)


def ingest_position_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated position lines, stored as the partitioned position table."""
    valid, rejects = feeds.ingest_positions(read_table(spark, data_dir, "position_feed"))
    return _store_ingest(spark, valid, rejects, "ingest_position_feed", INGESTED_POSITIONS, out_dir)


def ingest_place_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated catalogue lines, stored in the snapshot layout."""
    valid, rejects = feeds.ingest_places(read_table(spark, data_dir, "place_feed"))
    return _store_ingest(spark, valid, rejects, "ingest_place_feed", INGESTED_PLACES, out_dir)


def feed_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per feed and first broken rule."""
    return feeds.rejects_summary(
        read_table(spark, data_dir, "position_feed"), read_table(spark, data_dir, "place_feed")
    )


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, headers, valid and rejected lines and landings of each position file."""
    return feeds.file_audit(read_table(spark, data_dir, "position_feed"))


def _feed_inputs(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    base = out_dir or new_output_dir(spark, "feed_inputs")
    positions = ingest_position_feed(spark, data_dir, f"{base}/positions")
    places = ingest_place_feed(spark, data_dir, f"{base}/places")
    return positions, dedupe_places(places)


def feed_nearest_place_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nearest open place of every fed position, from the delivered files alone."""
    base = out_dir or new_output_dir(spark, "feed_nearest_place_report")
    positions, places = _feed_inputs(spark, data_dir, f"{base}/inputs")
    report = spatial.nearest_places(positions, places)
    write_partitioned(report, f"{base}/report")
    return read_partitioned(spark, f"{base}/report", REPORT_SCHEMA)


def feed_suggest_unvisited_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Similar-people suggestions from the delivered files alone."""
    positions, places = _feed_inputs(spark, data_dir, out_dir)
    visits = spatial.detect_visits(positions, places, VISIT_RADIUS)
    counts = cut_lineage(rec.visit_counts(visits))
    return rec.suggest_unvisited(counts)


# SQL definitions of the feed rules.

POSITION_LINES_CTE = """
lines AS (SELECT * FROM position_feed QUALIFY row_number() OVER (
            PARTITION BY source_file, line_no ORDER BY source_file) = 1),
typed AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_matches(trim(person_id, ' '), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(person_id, ' ') AS BIGINT) END AS t_person_id,
    CASE WHEN regexp_matches(trim(hour, ' '), '^[0-9]{8}_[0-9]{2}$')
         THEN CAST(try_strptime(trim(hour, ' '), '%Y%m%d_%H') AS TIMESTAMP) END AS t_ts,
    CASE WHEN regexp_matches(trim(lat, ' '), '^[+-]?[0-9]+(\\.[0-9]+)?$')
          AND abs(TRY_CAST(trim(lat, ' ') AS DOUBLE)) <= 90
         THEN TRY_CAST(trim(lat, ' ') AS DOUBLE) END AS t_lat,
    CASE WHEN regexp_matches(trim(lon, ' '), '^[+-]?[0-9]+(\\.[0-9]+)?$')
          AND abs(TRY_CAST(trim(lon, ' ') AS DOUBLE)) <= 180
         THEN TRY_CAST(trim(lon, ' ') AS DOUBLE) END AS t_lon,
    CASE WHEN regexp_matches(trim(region_id, ' '), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(region_id, ' ') AS BIGINT) END AS t_region_id,
    CASE WHEN regexp_matches(trim(month, ' '), '^[0-9]{6}01$')
         THEN CAST(try_strptime(trim(month, ' '), '%Y%m%d') AS DATE) END AS t_month_start,
    coalesce(trim(person_id, ' ') = 'person_id' AND trim(hour, ' ') = 'hour'
      AND trim(lat, ' ') = 'lat' AND trim(lon, ' ') = 'lon'
      AND trim(region_id, ' ') = 'region_id' AND trim(month, ' ') = 'month', false) AS is_header
  FROM lines
),
classified AS (
  SELECT *, CASE WHEN is_header THEN 'header'
    WHEN t_person_id IS NULL THEN 'person_id' WHEN t_ts IS NULL THEN 'hour'
    WHEN t_lat IS NULL THEN 'lat' WHEN t_lon IS NULL THEN 'lon'
    WHEN t_region_id IS NULL THEN 'region_id' WHEN t_month_start IS NULL THEN 'month'
    ELSE 'valid' END AS status
  FROM typed
),
feed_positions AS (
  SELECT t_person_id AS person_id, t_ts AS ts, t_lat AS lat, t_lon AS lon,
         t_region_id AS region_id, t_month_start AS month_start, source_file, line_no
  FROM classified WHERE status = 'valid'
)"""

PLACE_LINES_CTE = """
place_lines AS (SELECT * FROM place_feed QUALIFY row_number() OVER (
            PARTITION BY source_file, line_no ORDER BY source_file) = 1),
place_typed AS (
  SELECT source_file, line_no, name, category, description,
    CASE WHEN regexp_matches(trim(place_id, ' '), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(place_id, ' ') AS BIGINT) END AS t_place_id,
    CASE WHEN regexp_matches(trim(lat, ' '), '^[+-]?[0-9]+(\\.[0-9]+)?$')
          AND abs(TRY_CAST(trim(lat, ' ') AS DOUBLE)) <= 90
         THEN TRY_CAST(trim(lat, ' ') AS DOUBLE) END AS t_lat,
    CASE WHEN regexp_matches(trim(lon, ' '), '^[+-]?[0-9]+(\\.[0-9]+)?$')
          AND abs(TRY_CAST(trim(lon, ' ') AS DOUBLE)) <= 180
         THEN TRY_CAST(trim(lon, ' ') AS DOUBLE) END AS t_lon,
    CASE WHEN regexp_matches(trim(region_id, ' '), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(region_id, ' ') AS BIGINT) END AS t_region_id,
    CASE WHEN regexp_matches(trim(month, ' '), '^[0-9]{6}01$')
         THEN CAST(try_strptime(trim(month, ' '), '%Y%m%d') AS DATE) END AS t_month_start,
    coalesce(trim(place_id, ' ') = 'place_id' AND trim(name, ' ') = 'name'
      AND trim(category, ' ') = 'category' AND trim(description, ' ') = 'description'
      AND trim(lat, ' ') = 'lat' AND trim(lon, ' ') = 'lon'
      AND trim(region_id, ' ') = 'region_id' AND trim(month, ' ') = 'month', false) AS is_header
  FROM place_lines
),
place_classified AS (
  SELECT *, CASE WHEN is_header THEN 'header'
    WHEN t_place_id IS NULL THEN 'place_id' WHEN t_lat IS NULL THEN 'lat'
    WHEN t_lon IS NULL THEN 'lon' WHEN t_region_id IS NULL THEN 'region_id'
    WHEN t_month_start IS NULL THEN 'month' ELSE 'valid' END AS status
  FROM place_typed
),
feed_places AS (
  SELECT t_place_id AS place_id, name, category, description, t_lat AS lat, t_lon AS lon,
         t_region_id AS region_id, t_month_start AS month_start, source_file, line_no
  FROM place_classified WHERE status = 'valid'
)"""

INGEST_POSITION_FEED_SQL = "WITH " + POSITION_LINES_CTE + """
SELECT * FROM feed_positions"""

INGEST_PLACE_FEED_SQL = "WITH " + PLACE_LINES_CTE + """
SELECT * FROM feed_places"""

FEED_REJECTS_SUMMARY_SQL = "WITH " + POSITION_LINES_CTE + "," + PLACE_LINES_CTE + """
SELECT 'position' AS feed, status AS rule, count(*) AS lines FROM classified
WHERE status NOT IN ('valid', 'header') GROUP BY status
UNION ALL
SELECT 'place' AS feed, status AS rule, count(*) AS lines FROM place_classified
WHERE status NOT IN ('valid', 'header') GROUP BY status"""

FEED_FILE_AUDIT_SQL = "WITH " + POSITION_LINES_CTE + """
SELECT c.source_file, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) - count(*) FILTER (WHERE status = 'header')
                - count(*) FILTER (WHERE status = 'valid') AS rejected,
       max(l.landings) AS landings,
       c.source_file LIKE '%\\_retry.csv' ESCAPE '\\' AS retry
FROM classified c JOIN (
  SELECT source_file, count(*) FILTER (WHERE line_no = 1) AS landings
  FROM position_feed GROUP BY source_file) l ON l.source_file = c.source_file
GROUP BY c.source_file"""

_FEED_DEDUPED_PLACES_CTE = """
places_dedup AS (
  SELECT place_id, name, category, description, lat, lon, region_id, month_start
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lat, lon
      ORDER BY month_start DESC NULLS LAST, place_id ASC NULLS LAST, name ASC NULLS LAST,
               category ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM feed_places
  ) WHERE rn = 1
)"""

FEED_NEAREST_PLACE_REPORT_SQL = (
    "WITH "
    + POSITION_LINES_CTE
    + ","
    + PLACE_LINES_CTE
    + ","
    + _FEED_DEDUPED_PLACES_CTE
    + """,
candidates AS (
  SELECT p.person_id, p.source_file, p.line_no, q.*,
         sqrt((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) AS distance
  FROM feed_positions p JOIN places_dedup q
    ON p.region_id = q.region_id AND q.month_start >= p.month_start
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY source_file, line_no ORDER BY distance) AS rnk
  FROM candidates
)
SELECT person_id, place_id, name, description, lat, lon, region_id, month_start
FROM ranked WHERE rnk = 1"""
)

FEED_SUGGEST_UNVISITED_PLACES_SQL = (
    "WITH "
    + POSITION_LINES_CTE
    + ","
    + PLACE_LINES_CTE
    + ","
    + _FEED_DEDUPED_PLACES_CTE
    + """,
visit_rows AS (
  SELECT p.person_id, q.place_id FROM feed_positions p JOIN places_dedup q
    ON p.region_id = q.region_id AND q.month_start >= p.month_start
   AND sqrt((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) <= 1e-3
),
visited AS (SELECT DISTINCT person_id, place_id FROM visit_rows),
totals AS (SELECT person_id, count(*) AS n_places FROM visited GROUP BY person_id),
shared AS (
  SELECT a.person_id, b.person_id AS other_id, count(*) AS shared
  FROM visited a JOIN visited b ON a.place_id = b.place_id AND a.person_id <> b.person_id
  GROUP BY a.person_id, b.person_id
),
similar_pairs AS (
  SELECT s.person_id, s.other_id, s.shared / t.n_places AS score
  FROM shared s JOIN totals t ON s.person_id = t.person_id
  WHERE t.n_places >= 2 AND s.shared / t.n_places >= 0.6
)
SELECT s.person_id, v.place_id, s.score
FROM similar_pairs s JOIN visited v ON v.person_id = s.other_id
WHERE NOT EXISTS (
  SELECT 1 FROM visited w WHERE w.person_id = s.person_id AND w.place_id = v.place_id)"""
)
