"""Fixed schemas of the tables the jobs read and write.

Every job reads its inputs with one of these schemas instead of inferring
one, so a column that changes type upstream fails fast at the scan instead
of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

POSITION_HOURS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The six columns that describe a position; ingested_at is bookkeeping.
PING_COLUMNS = ["person_id", "ts", "lat", "lon", "region_id", "month_start"]

GPS_FIXES = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region_id", T.LongType()),
    ]
)

PLACE_SNAPSHOTS = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
    ]
)

PLACE_COLUMNS = [f.name for f in PLACE_SNAPSHOTS.fields]

# Raw delivered files: one row per CSV line, every value still text.
POSITION_FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

PLACE_FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

GUIDE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed feed rows keep their origin so a line can be traced back.
INGESTED_POSITIONS = T.StructType(
    [f for f in POSITION_HOURS.fields if f.name != "ingested_at"]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

INGESTED_PLACES = T.StructType(
    list(PLACE_SNAPSHOTS.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

TABLES = {
    "position_hours": POSITION_HOURS,
    "gps_fixes": GPS_FIXES,
    "place_snapshots": PLACE_SNAPSHOTS,
    "position_feed": POSITION_FEED,
    "place_feed": PLACE_FEED,
    "guide_lines": GUIDE_LINES,
}


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise early, with the missing names, when an input lacks columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
