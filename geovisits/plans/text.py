"""Word counts of the travel-guide texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovisits.operators import text
from geovisits.session import new_output_dir
from geovisits.sources.tables import read_lines, read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the guide text lines."""
    return text.word_count(read_table(spark, data_dir, "guide_lines"), "line")


def count_words_in_files(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the words of the text files under ``text_dir`` and store ``(word,n)`` lines.

    The counts go to a new folder; writing fails if it already exists. The
    stored lines are read back and parsed, so the result is what was stored.
    """
    path = out_dir or new_output_dir(spark, "word_counts")
    counts = text.word_count(read_lines(spark, text_dir), "value")
    text.format_counts(counts).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return text.parse_counts(read_lines(spark, path))


_TOKENS = """
tokens AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM guide_lines
)"""

WORD_COUNT_SQL = "WITH " + _TOKENS + """
SELECT word, count(*) AS n FROM tokens GROUP BY word"""
