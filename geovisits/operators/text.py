"""Word counts of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.functions.text import space_tokens


def tokens(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per token of every line, in a ``word`` column."""
    return lines.select(F.explode(space_tokens(F.col(column))).alias("word"))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct token, the empty token included.

    Counting is a plain aggregate: each task sums its own tokens before the
    shuffle, so very frequent words cost one row per task, not one per use.
    """
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Counts as text lines of the form ``(word,n)``."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("n")).alias("value"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` back from ``(word,n)`` lines; the count follows the last comma."""
    pattern = r"(?s)\A\((.*),([0-9]+)\)\z"  # a word may hold any character but a space
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("n"),
    )
