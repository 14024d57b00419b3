"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Its result
is stored in the shared checkpoint folder and read again by the next one,
so a lost executor or driver costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geovisits.llm import language, mixing, packing, pii, simhash
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage, new_output_dir, number_rows


def keep_identified(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without a letter."""
    return language.with_language(documents, language.train_filters(documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Documents without an id come last. Rows are told apart by a number of
    their own, so ids may repeat. All columns are kept, whatever their names.
    """
    rows = number_rows(documents.select(F.struct("*").alias("document")), "row")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    found = simhash.near_duplicates(texts, shingle_words=4, max_bits=4)
    ids = rows.select("row", "document.doc_id", F.xxhash64("document.text").alias("hash"))
    members = cut_lineage(ids.join(found.select(F.col("doc_id").alias("row"), "component_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "hash", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = members.join(kept, "row", "left_anti").select("row")
    return rows.join(broadcast_if_small(copies), "row", "left_anti").select("document.*")


def redact_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact_personal_data(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight and put them in training order; some are taken more than once."""
    return mixing.mixed_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences; one row per piece of a document."""
    return packing.pack_documents(documents)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    result = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, result, data_dir).write.parquet(folder)
        result = spark.read.parquet(folder)
    return result
