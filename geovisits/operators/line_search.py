"""Searching lines of text for those that match a query of several words best (BM25).

The lines are turned once into a stored inverted index: for every word the
lines that contain it, where it stands in them and how many words they have.
A search reads only the entries of its own words.

A word found in very many lines matters little for the ranking, yet has the
most entries. Each word's highest possible contribution tells when it can be
left out of the search for candidates: if all the words left out together
can't lift a line to the rank asked for, every line of the result contains
one of the other words. The candidates are then scored by all words, so the
ranking is the same as after reading every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.functions.text import words
from geovisits.operators.skew import broadcast_if_small, salted_join
from geovisits.session import cut_lineage

TOP = 5
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
DECIMALS = 6
# Scores are compared after rounding, so a bound must be missed by more than this.
ROUNDING = 1e-5
LINE = ["file_name", "line_no"]


def store_index(lines: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``file_name, line_no, line`` to ``folder`` and return it as stored.

    Columns: ``word, file_name, line_no, places`` (of the word in the line,
    from 0), ``n_words`` of the line. Lines without a word aren't in it.
    Entries are sorted by word, so a search skips most of the files.
    """
    spread = lines.select(*LINE, words(F.col("line")).alias("_words")).where(F.size("_words") > 0)
    entries = (
        spread.select(*LINE, F.size("_words").alias("n_words"), F.posexplode("_words").alias("_place", "word"))
        .groupBy("word", *LINE, "n_words")
        .agg(F.array_sort(F.collect_list("_place")).alias("places"))
    )
    entries.repartitionByRange("word", *LINE).sortWithinPartitions("word").write.parquet(folder)
    return lines.sparkSession.read.schema(entries.schema).parquet(folder)


def search_lines(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, file_name, line_no, score``: the ``top`` best lines of every query.

    ``queries`` has ``query_id`` and ``words``, an array of distinct words.
    Equal scores rank by file and line. Queries without a match have no row.
    """
    lines = index.select(*LINE, "n_words").distinct()
    count, mean = lines.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    if not count:
        return queries.select("query_id", F.lit(1).alias("rank"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no"), F.lit(0.0).alias("score")).limit(0)
    asked = cut_lineage(queries.select("query_id", F.explode("words").alias("word")))
    wanted = broadcast_if_small(asked.select("word").distinct())
    entries = cut_lineage(index.join(wanted, "word", "left_semi"))
    lines_with = entries.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    weight = F.log(1 + (F.lit(count) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    often = F.size("places")
    saturated = (SATURATION + 1) * often / (
        often + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("n_words") / F.lit(mean)
    )
    scored = cut_lineage(
        entries.join(broadcast_if_small(lines_with.select("word", weight.alias("weight"))), "word").select(
            "word", *LINE, (F.col("weight") * saturated).alias("part")
        )
    )
    searched = cut_lineage(_leading_words(asked, scored, top))
    candidates = salted_join(searched, scored.select("word", *LINE), ["word"]).select("query_id", *LINE).distinct()
    by_word = candidates.join(asked, "query_id").join(scored, ["word", *LINE])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), *LINE)
    return (
        by_word.groupBy("query_id", *LINE)
        .agg(F.round(F.sum("part"), DECIMALS).alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", *LINE, "score")
    )


def _leading_words(asked: DataFrame, scored: DataFrame, top: int) -> DataFrame:
    """The words of each query of which every line among its ``top`` best contains at least one."""
    ranked = Window.partitionBy("word").orderBy(F.desc("part"))
    # By its `top` best lines alone, a word shows which score the last rank has at least.
    bounds = (
        scored.select("word", "part")
        .withColumn("_n", F.row_number().over(ranked))
        .where(F.col("_n") <= top)
        .groupBy("word")
        .agg(F.max("part").alias("most"), F.coalesce(F.max(F.when(F.col("_n") == top, F.col("part"))), F.lit(0.0)).alias("sure"))
    )
    each = Window.partitionBy("query_id")
    weakest_first = each.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.join(bounds, "word")
        .withColumn("_together", F.sum("most").over(weakest_first))
        .withColumn("_needed", F.max("sure").over(each))
        .where(F.col("_together") >= F.col("_needed") - ROUNDING)
        .select("query_id", "word")
    )
