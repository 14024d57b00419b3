"""Where jobs keep checkpoints and the tables they write.

On a cluster both must live in shared storage, so they come from the
session: ``spark.checkpoint.dir`` (or a checkpoint folder already set on
the SparkContext) names the shared folder. Only a local-mode session that
names none gets a fresh folder of its own, since there the machine is the
whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geovisits-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder in shared storage "
        "(for example on HDFS or an object store) that every executor can reach"
    )


def _base_of(root: str) -> str:
    # SparkContext places checkpoints in a per-application subfolder of the
    # configured folder; written tables sit beside it, not inside it.
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, for a table a job writes."""
    return f"{_base_of(checkpoint_root(spark))}/tables/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a result feeds several later stages or an iterative loop, so a
    lost executor costs a re-read instead of recomputing the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored in the shared checkpoint folder, with a column ``name`` that is unique to each row.

    The numbers depend on how the rows are dealt out to tasks, so they are
    stored with them: every later read sees the same ones.
    """
    folder = new_output_dir(df.sparkSession, "numbered-rows")
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder)
