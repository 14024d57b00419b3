"""Per-batch tables that make streaming jobs safe to stop and restart.

A streaming job writes what one micro-batch produces into a folder named
after the batch id, replacing that folder if it exists. Spark replays an
unfinished batch with the same id and the same input after a restart, so
the replay overwrites its own partial output and nothing is lost or
doubled. Readers take the batch folders together, or the newest row per
key where later batches replace earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one batch's rows under ``root``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(root, batch_id))


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All stored batches under ``root`` (only those with a smaller id than ``before``).

    The result carries ``batch_id``; with no batch stored yet it is empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(root)
        df.limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows of the newest batch that wrote it."""
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return (
        df.withColumn("_newest", newest)
        .where(F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop(BATCH_COLUMN, "_newest")
    )


def newest_batch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the newest stored batch, for tables that each batch writes whole."""
    versions = read_batches(spark, root, schema, before)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)
