"""Language identification: accuracy on documents kept out of training, and odd texts."""

from pyspark.sql import functions as F

from geovisits.llm import language


def _learned_part():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) != 1


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    filters = language.train_filters(documents.where(_learned_part()))
    held_out = documents.where(~_learned_part())
    found = language.identify_languages(held_out, filters).join(held_out.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert len(rows) > 250
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Invented words: every language has syllables of its own.
    learned = spark.createDataFrame(
        [("lorem dolor amet " * 9, "aa"), ("quick brown foxes " * 9, "bb"), ("und wieder einmal " * 9, None), (None, "cc")],
        "text string, lang string",
    )
    filters = language.train_filters(learned)
    assert sorted(filters.languages) == ["aa", "bb"]
    texts = [None, "", " 12 !?", "LOREM, dolor; amet", "quick" + " 123" * 50_000 + " brown foxes", "字", "x"]
    rows = [(i, t, "zz") for i, t in enumerate(texts)] + [(None, "quick brown", None)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), filters)
    found = {r.doc_id: r.lang_pred for r in got.collect()}
    assert [found[i] for i in range(5)] == ["und", "und", "und", "aa", "bb"]
    assert found[5] in ("aa", "bb")
    assert found[6] in ("aa", "bb")
    assert found[None] == "bb"


def test_copies_of_a_text_do_not_crowd_out_others(spark):
    copies = spark.range(1500).select(F.lit("lorem dolor amet " * 70).alias("text"), F.lit("aa").alias("lang"))
    others = spark.createDataFrame([("quick brown foxes " * 2, "aa"), ("und wieder einmal " * 2, "bb")], copies.schema)
    filters = language.train_filters(copies.union(others))
    texts = spark.createDataFrame([(1, "quick brown foxes")], "doc_id long, text string")
    (row,) = language.identify_languages(texts, filters).collect()
    assert row.lang_pred == "aa" and row.score > 0


def test_more_languages_than_one_mask_holds(spark):
    words = {f"l{i}": chr(97 + i % 26) * 3 + chr(97 + i // 26) * 3 + "word" for i in range(70)}
    rows = [(f"{w} " * 5, lang) for lang, w in words.items()]
    filters = language.train_filters(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame(list(enumerate(words.values())), "doc_id long, text string")
    got = language.identify_languages(texts, filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == list(words)


def test_nothing_learned_or_nothing_to_identify(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    filters = language.train_filters(empty)
    assert language.identify_languages(empty, filters).collect() == []
    (row,) = language.identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), filters).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
