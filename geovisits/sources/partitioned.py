"""Tables stored as Parquet folders partitioned by month and region.

Readers pass the table's full schema, so partition columns come back with
their declared types instead of inferred ones, and filters on them prune
whole folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

PARTITION_COLUMNS = ("month_start", "region_id")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet under ``path``, one folder per partition value.

    A rebalance hint clusters rows by the partition columns, so each task
    writes few files per partition, while adaptive execution splits a
    partition that holds a large share of the rows (a busy region) over
    several tasks instead of leaving it to one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    where: Column | None = None,
) -> DataFrame:
    """Read a partitioned table with its declared schema and optional filter."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*[f.name for f in schema.fields])
