"""Approximate aggregates: distinct visitors, frequent words and distance quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-visitor sketch (HyperLogLog++).
VISITOR_RSD = 0.02

# Counters kept per task by the frequent-words summary. Each count is then
# low by at most total_tokens / (SUMMARY_SIZE + 1).
SUMMARY_SIZE = 2000

# Accuracy of the quantile sketch: rank error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_visitors(visits: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """``(place_id, month_start, visitors_est)`` from a fixed-size sketch per group."""
    return visits.groupBy("place_id", "month_start").agg(
        F.approx_count_distinct("person_id", rsd).cast("long").alias("visitors_est")
    )


def _frequent_summary(size: int):
    """A task-side Misra-Gries summary over batches of words.

    Each batch's exact counts are added to the summary; when it holds more
    than ``size`` words, the (size+1)-th largest count is taken off every
    counter and the ``size`` largest are kept, also those now at zero, so
    that equally frequent words don't empty the summary. Summaries of
    different tasks add up with the same error bound (they are mergeable).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > size:
                largest = summary.nlargest(size + 1)
                summary = largest.iloc[:size] - largest.iloc[-1]
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.values})

    return summarise


def approx_top_words(words: DataFrame, top: int = 100, size: int = SUMMARY_SIZE) -> DataFrame:
    """``(word, n_est)`` for the ``top`` most frequent values of ``words.word``.

    One pass: each task keeps a bounded summary and only summaries are
    shuffled, never one row per distinct word. Estimates are never above
    the true count and at most total / (size + 1) below it.
    """
    summaries = words.select("word").mapInPandas(_frequent_summary(size), "word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(top)


def distance_quantiles(nearest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per region: positions with a candidate, and the 50th, 90th and 99th percentile distance."""
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return (
        nearest.groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("positions"), q.alias("_q"))
        .select(
            "region_id",
            "positions",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
