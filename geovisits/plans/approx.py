"""Cheaper, approximate versions of the visit, similarity, text and distance statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geovisits.operators import approx, spatial, text
from geovisits.operators import recommend as rec
from geovisits.plans.common import load_places, load_positions
from geovisits.plans.recommend import visit_table, visits
from geovisits.sources.tables import read_table


def approx_place_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per place and month, from a small sketch per group."""
    return approx.approx_visitors(visits(spark, data_dir))


def approx_similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar pairs without comparing every pair of co-visitors.

    The prefix filter already probes only each person's rarest places, so
    this returns the exact similar pairs at the cost the approximate
    question allows.
    """
    return rec.similar_people(visit_table(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent guide-text words with estimated counts, in one pass."""
    words = text.tokens(read_table(spark, data_dir, "guide_lines"), "line")
    return approx.approx_top_words(words, 100)


def approx_nearest_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, estimated median, 90th and 99th percentile of nearest-place distance."""
    nearest = spatial.nearest_distances(load_positions(spark, data_dir), load_places(spark, data_dir))
    return approx.distance_quantiles(nearest)
