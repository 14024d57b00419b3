"""How places relate through the people who visit them.

Both operators take distinct or repeated visit rows alike; what counts is
who was where at what time. ``merge_copies`` first puts misspelt copies of a
venue under one id, so that a venue never relates to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.skew import broadcast_if_small, salted_join
from geovisits.session import cut_lineage


def merge_copies(visits: DataFrame, clusters: DataFrame) -> DataFrame:
    """``visits`` with each ``place_id`` replaced by its ``cluster_id``, if ``clusters`` has one."""
    merged = visits.join(broadcast_if_small(clusters.select("place_id", "cluster_id")), "place_id", "left")
    return merged.withColumn("place_id", F.coalesce("cluster_id", "place_id")).select(visits.columns)


def also_visited(visits: DataFrame, top: int = 10) -> DataFrame:
    """``(place_id, rank, other_id, shared, score)``: the places that share most of a place's visitors.

    ``shared`` counts the people who visited both, ``score`` is their share
    of those who visited either. Each pair is counted once, from its smaller
    id, and then listed for both places.
    """
    visited = cut_lineage(visits.select("person_id", "place_id").distinct())
    visitors = visited.groupBy("place_id").agg(F.count(F.lit(1)).alias("n"))
    others = visited.withColumnRenamed("place_id", "other_id")
    pairs = (
        salted_join(visited, others, ["person_id"])
        .where(F.col("place_id") < F.col("other_id"))
        .groupBy("place_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(visitors, "place_id")
        .join(visitors.select(F.col("place_id").alias("other_id"), F.col("n").alias("other_n")), "other_id")
        .withColumn("score", F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared")))
    )
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("place_id"), F.col("other_id")),
                F.struct(F.col("other_id").alias("place_id"), F.col("place_id").alias("other_id")),
            )
        ).alias("pair"),
        "shared",
        "score",
    ).select("pair.*", "shared", "score")
    best = Window.partitionBy("place_id").orderBy(F.desc("score"), F.desc("shared"), "other_id")
    return (
        both.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("place_id", "rank", "other_id", "shared", "score")
    )


def place_moves(visits: DataFrame) -> DataFrame:
    """``(from_id, to_id, moves, people)``: how often people went from one place on to another.

    A move joins two neighbouring visit times of a person on one calendar
    day: from each place visited only at the first to each visited only at
    the second. Since moves stay within a day, a person's days are handled
    apart, which keeps groups small however active the person is.
    """
    stops = visits.groupBy("person_id", F.to_date("ts").alias("day"), "ts").agg(F.collect_set("place_id").alias("here"))
    in_order = Window.partitionBy("person_id", "day").orderBy("ts")
    steps = stops.withColumn("next", F.lead("here").over(in_order)).where(F.col("next").isNotNull())
    return (
        steps.select("person_id", "next", "here", F.explode(F.array_except("here", "next")).alias("from_id"))
        .select("person_id", "from_id", F.explode(F.array_except("next", "here")).alias("to_id"))
        .groupBy("from_id", "to_id", "person_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_id", "to_id")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("people"))
    )
