"""The pipeline from documents to packed sequences, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline


def _documents(spark):
    # Invented texts; the address is made up for the test.
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 4
    rows = [
        (1, base, "en", "a", len(base)),
        (2, base.upper(), "en", "b", len(base)),
        (3, "123 456 !?", None, "a", 10),
        (4, None, None, None, None),
        (5, "write to bob@example.org about the house by the sea", "en", "b", 51),
        (6, "der schnelle braune fuchs springt weit weg von hier", None, "c", 51),
        (7, "der hund und die katze schlafen heute unter dem tisch", "de", "c", 53),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages(spark):
    documents = _documents(spark)
    kept = corpus_pipeline.keep_identified(spark, documents, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5, 6, 7}
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert {r.doc_id for r in kept.collect()} == {1, 5, 6, 7}
    clean = corpus_pipeline.redact_personal_data(spark, kept, "")
    row = next(r for r in clean.collect() if r.doc_id == 5)
    assert row.text == "write to <EMAIL> about the house by the sea"
    assert row.n_chars == len(row.text)
    mixed = corpus_pipeline.mix_sources(spark, clean, "")
    assert mixed.columns == documents.columns
    assert {r.doc_id for r in mixed.collect()} <= {1, 5, 6, 7}


def test_documents_without_language_labels(spark):
    documents = _documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, documents, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5, 6, 7}


def test_repeated_and_missing_ids(spark):
    fox = "the quick brown fox jumps over the lazy dog and runs far away from here " * 4
    sea = "a small house by the sea where nobody has lived for many long years now " * 4
    tea = "hot water and green leaves make the tea that people drink every morning " * 4
    rows = [(1, fox, "en"), (1, "12 34", "en"), (None, fox, "en"), (1, fox, "en"), (1, sea, "en"), (None, tea, "en"), (None, tea, "en"), (0, sea, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, documents, "")
    assert kept.count() == 7
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, fox), (0, sea), (None, tea)}
    assert len(kept) == 3


def test_other_columns_pass_unchanged(spark):
    names = ["_row", "_text", "_due", "_position", "row", "document", "position", "size"]
    documents = _documents(spark)
    for name in names:
        documents = documents.withColumn(name, F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0)).cast("string")))
    for _, stage in corpus_pipeline.STAGES[:4]:
        documents = stage(spark, documents, "")
    rows = documents.collect()
    assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_tables_without_text(spark, out_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in {"empty": [], "null": [(1, None, None, None, None), (2, None, "en", "a", 0)]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}/documents.parquet")
        assert corpus_pipeline.run(spark, f"{out_dir}/{name}").collect() == []


def test_run(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
    assert {"sequence_id", "offset", "length"} <= set(packed.columns)
