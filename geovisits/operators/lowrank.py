"""Place recommendation from a learned low-rank model of visit counts.

Spark ML's alternating least squares with implicit feedback factorises
the person-by-place matrix of visit counts: a count is a confidence that
the person likes the place, not a rating. Scores are the model's
preference for places the person has not visited, an alternative to the
similar-people share.

ALS needs integer ids, so people and places are numbered, task by task, and
the numbering is checkpointed so that training and scoring see the same one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.session import cut_lineage

RANK = 16
MAX_ITER = 10
REG_PARAM = 0.05
ALPHA = 10.0
SEED = 7


def _numbered(ids: DataFrame, column: str, index: str) -> DataFrame:
    """Distinct ids with numbers from 0: each task's rows follow those of the tasks before it."""
    dealt = cut_lineage(ids.select(column).distinct().withColumn("_task", F.spark_partition_id()))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    starts = (
        dealt.groupBy("_task")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    in_task = F.row_number().over(Window.partitionBy("_task").orderBy(column))
    numbered = dealt.withColumn("_row", in_task - 1).join(F.broadcast(starts), "_task")
    return cut_lineage(numbered.select(column, (F.col("_start") + F.col("_row")).cast("int").alias(index)))


def als_recommendations(counts: DataFrame, top: int = 10) -> DataFrame:
    """``(person_id, place_id, score, rank)``: each person's ``top`` unvisited places by the model.

    ``counts`` holds ``person_id``, ``place_id`` and the visit count ``m``.
    Each person's list is long enough to cover everything they have visited
    plus ``top``, so excluding visited places never leaves a person short of
    places the model could still rank. People are scored in classes of
    similar list length, so one very active person doesn't lengthen the
    lists of the others.
    """
    people = _numbered(counts, "person_id", "_person")
    places = _numbered(counts, "place_id", "_place")
    ratings = cut_lineage(
        counts.join(people, "person_id").join(places, "place_id").select(
            "_person", "_place", F.col("m").cast("float").alias("m")
        )
    )
    model = ALS(
        rank=RANK,
        maxIter=MAX_ITER,
        regParam=REG_PARAM,
        alpha=ALPHA,
        implicitPrefs=True,
        userCol="_person",
        itemCol="_place",
        ratingCol="m",
        coldStartStrategy="drop",
        seed=SEED,
        checkpointInterval=5,
    ).fit(ratings)
    lengths = cut_lineage(list_lengths(ratings, top))
    classes = sorted(row["length"] for row in lengths.select("length").distinct().collect())  # powers of two
    lists = [
        model.recommendForUserSubset(lengths.where(F.col("length") == length).select("_person"), length)
        for length in classes
    ]
    if not lists:
        lists = [model.recommendForAllUsers(top)]
    scored = reduce(DataFrame.unionByName, lists).select("_person", F.explode("recommendations").alias("r")).select(
        "_person", F.col("r._place").alias("_place"), F.col("r.rating").cast("double").alias("score")
    )
    unseen = scored.join(ratings.select("_person", "_place"), ["_person", "_place"], "left_anti")
    named = unseen.join(people, "_person").join(places, "_place")
    w = Window.partitionBy("person_id").orderBy(F.col("score").desc(), F.col("place_id").asc())
    return (
        named.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("person_id", "place_id", "score", "rank")
    )


def list_lengths(ratings: DataFrame, top: int) -> DataFrame:
    """``(_person, length)``: the smallest power of two that covers a person's places and ``top`` more."""
    visited = ratings.groupBy("_person").agg(F.count(F.lit(1)).alias("n"))
    return visited.select("_person", F.pow(F.lit(2), F.ceil(F.log2(F.col("n") + top))).cast("int").alias("length"))
