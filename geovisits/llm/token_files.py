"""Writing the token ids of a corpus to compact files and reading them back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geovisits.llm import pfor
from geovisits.llm.store import open_folder, write_file
from geovisits.llm.tokens import encode_documents, ids_crc32, share_tokenizer
from geovisits.session import new_output_dir

FILE_IDS = 4_000_000
MAX_READ_TASKS = 20_000
FILE_LIST = "list"
FILE_SCHEMA = "file string, first_token long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    folder: str | None = None,
    tokenizer_path: str | None = None,
    file_ids: int = FILE_IDS,
) -> DataFrame:
    """Encode every document and write the ids in ascending ``doc_id`` order.

    Returns the list of files, as ``token_files`` does; it is stored beside
    them, so the folder can be read again at any time. A file ends with the
    document that brings it to ``file_ids`` ids. Null and empty texts are a
    single end token; documents without a ``doc_id`` come first. By default
    a new folder beside the checkpoints is used.
    """
    spark = documents.sparkSession
    folder = folder or new_output_dir(spark, "token-ids")
    tokenizer = share_tokenizer(spark, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = number = 0

        def report() -> pa.RecordBatch:
            name = write_file(folder, ".pfor", pfor.encode(names, held))
            row = {"part": part, "number": number, "file": name, "n_tokens": size}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_documents(texts, tokenizer.value), strict=True):
                names.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= file_ids:
                    yield report()
                    names, held, size, number = [], [], 0, number + 1
        if held:
            yield report()

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = ordered.mapInArrow(run, "part long, number long, file string, n_tokens long")
    # One row per file, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token")
    files.select("file", first, "n_tokens").write.parquet(f"{folder}/{FILE_LIST}")
    return token_files(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The token files in ``folder``: ``folder, file, first_token`` (ids in the files before it), ``n_tokens``."""
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/{FILE_LIST}")
    return files.select(F.lit(folder).alias("folder"), "file", "first_token", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_folder(row["folder"])
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    names, documents = pfor.decode(file.read())
                sizes = np.array([len(ids) for ids in documents], np.int64)
                starts = row["first_token"] + np.cumsum(sizes) - sizes
                sums = [ids_crc32(ids) for ids in documents]
                columns = [pa.array(names, pa.int64()), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, min(files.count(), MAX_READ_TASKS))
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
