"""Typing, validating and quarantining the delivered position and catalogue files.

The feeds arrive as one row per CSV line with every value as text. A line
whose values equal the column names is a header. Lines with the same
``(source_file, line_no)`` are copies of one line (a file that landed twice
under one name) and count once; a re-sent ``_retry`` file has another name
and counts again. Each other line is either valid, and typed, or rejected
with the first rule it breaks, in the column order of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geovisits.functions.parsing import parse_coordinate, parse_hour, parse_integer, parse_month
from geovisits.schemas import INGESTED_PLACES, INGESTED_POSITIONS, PLACE_FEED, POSITION_FEED
from geovisits.session import cut_lineage

# Rules checked for each feed, in the order that decides a bad line's reason.
POSITION_RULES = ["person_id", "hour", "lat", "lon", "region_id", "month"]
PLACE_RULES = ["place_id", "lat", "lon", "region_id", "month"]

POSITION_VALUE_COLUMNS = [f.name for f in POSITION_FEED.fields[2:]]
PLACE_VALUE_COLUMNS = [f.name for f in PLACE_FEED.fields[2:]]


def _is_header(columns: list[str]) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & F.coalesce(F.trim(F.col(c)) == F.lit(c), F.lit(False))
    return test


def _first_failure(parsed: dict[str, Column], rules: list[str]) -> Column:
    reason = None
    for rule in rules:
        branch = parsed[rule].isNull()
        reason = F.when(branch, F.lit(rule)) if reason is None else reason.when(branch, F.lit(rule))
    return reason


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``; copies of a line are identical in all columns."""
    return feed.distinct()


def classify_position_lines(feed: DataFrame) -> DataFrame:
    """Distinct position lines with typed values and ``status``: header, valid or the failed rule."""
    lines = distinct_lines(feed.select(*[f.name for f in POSITION_FEED.fields]))
    parsed = {
        "person_id": parse_integer(F.col("person_id")),
        "hour": parse_hour(F.col("hour")),
        "lat": parse_coordinate(F.col("lat"), 90.0),
        "lon": parse_coordinate(F.col("lon"), 180.0),
        "region_id": parse_integer(F.col("region_id")),
        "month": parse_month(F.col("month")),
    }
    status = (
        F.when(_is_header(POSITION_VALUE_COLUMNS), F.lit("header"))
        .otherwise(F.coalesce(_first_failure(parsed, POSITION_RULES), F.lit("valid")))
    )
    return lines.select(
        "*",
        parsed["person_id"].alias("_person_id"),
        parsed["hour"].alias("_ts"),
        parsed["lat"].alias("_lat"),
        parsed["lon"].alias("_lon"),
        parsed["region_id"].alias("_region_id"),
        parsed["month"].alias("_month_start"),
        status.alias("status"),
    )


def classify_place_lines(feed: DataFrame) -> DataFrame:
    """Distinct catalogue lines with typed values and ``status``."""
    lines = distinct_lines(feed.select(*[f.name for f in PLACE_FEED.fields]))
    parsed = {
        "place_id": parse_integer(F.col("place_id")),
        "lat": parse_coordinate(F.col("lat"), 90.0),
        "lon": parse_coordinate(F.col("lon"), 180.0),
        "region_id": parse_integer(F.col("region_id")),
        "month": parse_month(F.col("month")),
    }
    status = (
        F.when(_is_header(PLACE_VALUE_COLUMNS), F.lit("header"))
        .otherwise(F.coalesce(_first_failure(parsed, PLACE_RULES), F.lit("valid")))
    )
    return lines.select(
        "*",
        parsed["place_id"].alias("_place_id"),
        parsed["lat"].alias("_lat"),
        parsed["lon"].alias("_lon"),
        parsed["region_id"].alias("_region_id"),
        parsed["month"].alias("_month_start"),
        status.alias("status"),
    )


def valid_positions(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid position lines, in the hourly position layout plus origin."""
    return classified.where(F.col("status") == "valid").select(
        F.col("_person_id").alias("person_id"),
        F.col("_ts").alias("ts"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_region_id").alias("region_id"),
        F.col("_month_start").alias("month_start"),
        "source_file",
        "line_no",
    )


def valid_places(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid catalogue lines; texts stay exactly as delivered."""
    return classified.where(F.col("status") == "valid").select(
        F.col("_place_id").alias("place_id"),
        "name",
        "category",
        "description",
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_region_id").alias("region_id"),
        F.col("_month_start").alias("month_start"),
        "source_file",
        "line_no",
    )


def rejected_lines(classified: DataFrame, value_columns: list[str]) -> DataFrame:
    """The raw text of every bad line with the rule it broke first, for the quarantine table."""
    return classified.where(~F.col("status").isin("valid", "header")).select(
        "source_file", "line_no", *value_columns, F.col("status").alias("reason")
    )


def ingest_positions(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, rejected lines)`` of a position feed, which is parsed once and stored for both."""
    classified = cut_lineage(classify_position_lines(feed))
    return valid_positions(classified), rejected_lines(classified, POSITION_VALUE_COLUMNS)


def ingest_places(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, rejected lines)`` of a catalogue feed, which is parsed once and stored for both."""
    classified = cut_lineage(classify_place_lines(feed))
    return valid_places(classified), rejected_lines(classified, PLACE_VALUE_COLUMNS)


def rejects_summary(position_feed: DataFrame, place_feed: DataFrame) -> DataFrame:
    """``(feed, rule, lines)``: bad lines per feed and first broken rule."""
    positions = classify_position_lines(position_feed).select(
        F.lit("position").alias("feed"), "status"
    )
    places = classify_place_lines(place_feed).select(F.lit("place").alias("feed"), "status")
    return (
        positions.unionByName(places)
        .where(~F.col("status").isin("valid", "header"))
        .groupBy("feed", F.col("status").alias("rule"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def file_audit(position_feed: DataFrame) -> DataFrame:
    """Per delivered position file: lines, headers, valid, rejected, landings and retry."""
    landings = position_feed.groupBy("source_file").agg(
        F.count(F.when(F.col("line_no") == 1, True)).alias("landings")
    )
    counts = (
        classify_position_lines(position_feed)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("status") == "header", True)).alias("headers"),
            F.count(F.when(F.col("status") == "valid", True)).alias("valid"),
        )
    )
    return counts.join(landings, "source_file").select(
        "source_file",
        "lines",
        "headers",
        "valid",
        (F.col("lines") - F.col("headers") - F.col("valid")).alias("rejected"),
        "landings",
        F.col("source_file").endswith("_retry.csv").alias("retry"),
    )


__all__ = [
    "INGESTED_PLACES",
    "INGESTED_POSITIONS",
    "classify_place_lines",
    "classify_position_lines",
    "file_audit",
    "ingest_places",
    "ingest_positions",
    "rejects_summary",
]
