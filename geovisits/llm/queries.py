"""The operators of this package applied to whole stored tables.

Each job takes the folder with ``documents``, ``pages`` or ``embeddings``
and returns one row per row of its table unless it says otherwise. Results
that are texts, spans or files are summed up in columns that are easy to
compare: counts, lengths, digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geovisits.llm import (
    cosine,
    html_text,
    language,
    mixing,
    packing,
    part_codes,
    pii,
    simhash,
    token_files,
    top_scores,
    warc,
    windows,
)
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage

QUERY_STEP = 50


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix with set source weights takes of every document, in training order."""
    plan = mixing.mix_plan(_table(spark, data_dir, "documents"))
    first = F.try_element_at("passes", F.lit(1))["position"].alias("position")
    return plan.select("doc_id", "size", "source_size", "target", "taken", first, F.size("passes").alias("n_passes")).sort(
        F.asc_nulls_last("position"), "doc_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", _held_out())
    filters = language.train_filters(documents.where(~F.col("held_out")))
    found = language.identify_languages(documents, filters)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1,024 tokens; one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads as revisits."""
    records = warc.read_records(warc.write_archives(_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector; one row per match."""
    embeddings = _table(spark, data_dir, "embeddings")
    return top_scores.top_scores(embeddings.where(F.col("vec_id") % QUERY_STEP == 0), embeddings)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.main_text(_table(spark, data_dir, "pages"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to compact files and read back."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, data_dir, "documents")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors that point in nearly the same direction."""
    return cosine.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return pii.digest_columns(pii.find_personal_data(_table(spark, data_dir, "documents")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as one code for each of its 16 parts, with what that loses, also summed by label."""
    embeddings = _table(spark, data_dir, "embeddings")
    codes = cut_lineage(part_codes.compress_vectors(embeddings, ["label"]))
    losses = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(losses), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training windows of 2,048 tokens without padding; one row per piece."""
    return windows.pack_windows(_table(spark, data_dir, "documents"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
