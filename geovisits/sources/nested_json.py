"""Position-to-place matches as nested JSON documents.

Each match is one JSON object with a nested ``ping`` (the position's six
columns), a nested ``place`` (its id), and ``distance`` and ``rank``.
Reading always declares the schema. Timestamps are written with
microseconds and no zone, and doubles in their shortest exact form, so a
round trip returns the same values. Files are compressed, since every
document repeats the field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geovisits.schemas import PING_COLUMNS, POSITION_HOURS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("ping", T.StructType([POSITION_HOURS[c] for c in PING_COLUMNS])),
        T.StructField("place", T.StructType([T.StructField("place_id", T.LongType())])),
        T.StructField("distance", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def nest_pairs(matches: DataFrame) -> DataFrame:
    """Flat match rows to the nested document layout."""
    return matches.select(
        F.struct(*PING_COLUMNS).alias("ping"),
        F.struct("place_id").alias("place"),
        "distance",
        "rank",
    )


def write_pairs(matches: DataFrame, path: str) -> None:
    nest_pairs(matches).write.mode("errorifexists").option(
        "timestampNTZFormat", TIMESTAMP_FORMAT
    ).json(path, compression="gzip")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read nested match documents with the declared schema and flatten them."""
    docs = (
        spark.read.schema(PAIR_SCHEMA)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return docs.select("ping.*", "place.place_id", "distance", "rank")
