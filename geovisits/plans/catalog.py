"""Jobs that clean and maintain the place catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geovisits.operators import catalog, fuzzy
from geovisits.operators.dedupe import dedupe_places as dedupe_by_coordinates
from geovisits.plans.common import DEDUPED_PLACES_CTE, with_ctes
from geovisits.plans.feeds import PLACE_LINES_CTE
from geovisits.schemas import PLACE_COLUMNS
from geovisits.session import new_output_dir
from geovisits.sources import feeds
from geovisits.sources.tables import read_table
from geovisits.streaming.batches import BATCH_COLUMN, newest_batch, read_batches, write_batch


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_snapshots")


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = feeds.ingest_places(read_table(spark, data_dir, "place_feed"))
    return valid


def dedupe_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with rows at identical coordinates merged into the latest one."""
    return dedupe_by_coordinates(_snapshots(spark, data_dir))


def fuzzy_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of place ids that are nearby in one region with names at most three edits apart."""
    return fuzzy.fuzzy_duplicate_pairs(_snapshots(spark, data_dir))


def place_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of place ids linked by probable-duplicate pairs, transitively."""
    return fuzzy.place_duplicate_clusters(_snapshots(spark, data_dir))


def dedupe_places_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with typo duplicates merged: one row per cluster of linked rows."""
    return fuzzy.dedupe_places_fuzzy(_snapshots(spark, data_dir))


def current_place_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalogue: snapshots upserted with the valid delivered rows.

    The catalogue table in ``out_dir`` is first built from the snapshots.
    Every run upserts the delivered rows into its newest version and stores
    the result as the next one, so readers never see a half-written table.
    A rerun with the same rows leaves the catalogue as it is.
    """
    versions = out_dir or new_output_dir(spark, "current_place_catalog")
    start = catalog.current_catalog(_snapshots(spark, data_dir))
    stored = read_batches(spark, versions, start.schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if stored is None:
        stored = 0
        write_batch(start, versions, stored)
    before = newest_batch(spark, versions, start.schema)
    write_batch(catalog.merge_catalog(before, _feed_rows(spark, data_dir)), versions, stored + 1)
    return newest_batch(spark, versions, start.schema).select(*PLACE_COLUMNS)


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """New places and changed places that the delivered catalogue files bring."""
    return catalog.change_log(_snapshots(spark, data_dir), _feed_rows(spark, data_dir))


def place_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each place with the month each starts and the next starts."""
    return catalog.version_history(_snapshots(spark, data_dir))


DEDUPE_PLACES_SQL = with_ctes(DEDUPED_PLACES_CTE) + """
SELECT * FROM places_dedup"""

_NAMED_ROWS = """
named AS (
  SELECT DISTINCT place_id, name, lat, lon, region_id FROM place_snapshots
  WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)
),
links AS (
  SELECT a.place_id AS id1, b.place_id AS id2,
         sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance,
         levenshtein(a.name, b.name) AS edits
  FROM named a JOIN named b ON a.region_id = b.region_id AND a.place_id < b.place_id
  WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 1e-3
    AND levenshtein(a.name, b.name) <= 3
),
pairs AS (
  SELECT id1, id2, min(distance) AS distance, CAST(min(edits) AS INTEGER) AS edits
  FROM links GROUP BY id1, id2
)"""

# DuckDB counts edits in bytes while the job counts characters; the two
# agree on names that are plain ASCII, which these checks rely on.
FUZZY_DUPLICATE_PAIRS_SQL = "WITH " + _NAMED_ROWS + """
SELECT * FROM pairs"""

PLACE_DUPLICATE_CLUSTERS_SQL = "WITH RECURSIVE " + _NAMED_ROWS + """,
und AS (SELECT id1 AS a, id2 AS b FROM pairs UNION SELECT id2 AS a, id1 AS b FROM pairs),
reach AS (
  SELECT place_id AS node, place_id AS seen FROM (SELECT DISTINCT place_id FROM named)
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.seen
)
SELECT node AS place_id, min(seen) AS cluster_id FROM reach GROUP BY node"""

_CATALOG_ORDER = """
  ORDER BY month_start DESC NULLS LAST, (source_file IS NOT NULL) DESC,
           source_file DESC NULLS LAST, line_no DESC NULLS LAST, name ASC NULLS LAST,
           category ASC NULLS LAST, description ASC NULLS LAST, lat ASC NULLS LAST,
           lon ASC NULLS LAST"""

_CATALOG_CTE = (
    PLACE_LINES_CTE
    + """,
snapshot_rows AS (
  SELECT place_id, name, category, description, lat, lon, region_id, month_start,
         NULL::VARCHAR AS source_file, NULL::BIGINT AS line_no FROM place_snapshots
),
before_rows AS (
  SELECT * FROM snapshot_rows
  QUALIFY row_number() OVER (PARTITION BY place_id"""
    + _CATALOG_ORDER
    + """) = 1
),
after_rows AS (
  SELECT * FROM (SELECT * FROM snapshot_rows UNION ALL SELECT * FROM feed_places)
  QUALIFY row_number() OVER (PARTITION BY place_id"""
    + _CATALOG_ORDER
    + """) = 1
)"""
)

CURRENT_PLACE_CATALOG_SQL = "WITH " + _CATALOG_CTE + """
SELECT place_id, name, category, description, lat, lon, region_id, month_start FROM after_rows"""

CATALOG_CHANGE_LOG_SQL = "WITH " + _CATALOG_CTE + """
SELECT a.place_id, CASE WHEN b.place_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       a.name, a.category, a.description, a.lat, a.lon, a.region_id, a.month_start
FROM after_rows a LEFT JOIN before_rows b ON a.place_id = b.place_id
WHERE a.source_file IS NOT NULL AND (
  b.place_id IS NULL OR a.name IS DISTINCT FROM b.name
  OR a.category IS DISTINCT FROM b.category OR a.description IS DISTINCT FROM b.description
  OR a.lat IS DISTINCT FROM b.lat OR a.lon IS DISTINCT FROM b.lon
  OR a.region_id IS DISTINCT FROM b.region_id)"""

PLACE_VERSION_HISTORY_SQL = """
WITH ordered AS (
  SELECT place_id, month_start, name, category, description, lat, lon, region_id,
         row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(category) OVER w AS p_category,
         lag(description) OVER w AS p_description, lag(lat) OVER w AS p_lat,
         lag(lon) OVER w AS p_lon, lag(region_id) OVER w AS p_region_id
  FROM place_snapshots
  WINDOW w AS (PARTITION BY place_id ORDER BY month_start ASC NULLS LAST, name ASC NULLS LAST,
               category ASC NULLS LAST, description ASC NULLS LAST, lat ASC NULLS LAST,
               lon ASC NULLS LAST, region_id ASC NULLS LAST)
),
marked AS (
  SELECT *, sum(CASE WHEN rn = 1 OR name IS DISTINCT FROM p_name
                  OR category IS DISTINCT FROM p_category
                  OR description IS DISTINCT FROM p_description
                  OR lat IS DISTINCT FROM p_lat OR lon IS DISTINCT FROM p_lon
                  OR region_id IS DISTINCT FROM p_region_id THEN 1 ELSE 0 END)
            OVER (PARTITION BY place_id ORDER BY rn) AS version
  FROM ordered
),
versions AS (
  SELECT place_id, version, any_value(name) AS name, any_value(category) AS category,
         any_value(description) AS description, any_value(lat) AS lat, any_value(lon) AS lon,
         any_value(region_id) AS region_id, min(month_start) AS valid_from
  FROM marked GROUP BY place_id, version
)
SELECT place_id, name, category, description, lat, lon, region_id, valid_from,
       lead(valid_from) OVER (PARTITION BY place_id ORDER BY version) AS valid_to
FROM versions"""
