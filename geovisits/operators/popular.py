"""Filling up people's suggestions with popular places of the region they are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.place_links import merge_copies
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage


def latest_regions(positions: DataFrame) -> DataFrame:
    """``(person_id, region_id, month)`` of each person's latest position; the smallest region if several."""
    latest = F.max_by(F.col("region_id"), F.struct("ts", -F.col("region_id")))
    return positions.groupBy("person_id").agg(
        latest.alias("region_id"), F.trunc(F.max("ts").cast("date"), "MM").alias("month")
    )


def popular_places(people: DataFrame, counts: DataFrame, places: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(region_id, month, position, place_id, cluster_id)``: open places by falling number of visitors.

    Covers the regions and months that ``people`` are in. Only the first
    place of each cluster is listed, since nobody is offered a second one.
    """
    visitors = counts.groupBy("place_id").agg(F.count(F.lit(1)).alias("visitors"))
    venues = (
        merge_copies(places.select("place_id", F.col("place_id").alias("own_id"), "region_id", "month_start"), clusters)
        .select(F.col("own_id").alias("place_id"), F.col("place_id").alias("cluster_id"), "region_id", "month_start")
        .join(visitors, "place_id", "left")
        .withColumn("visitors", F.coalesce("visitors", F.lit(0)))
    )
    wanted = people.select("region_id", "month").distinct()
    best = F.min(F.struct(-F.col("visitors"), F.col("place_id"))).alias("best")
    first = (
        venues.join(wanted, "region_id")
        .where(F.col("month_start") >= F.col("month"))
        .groupBy("region_id", "month", "cluster_id")
        .agg(best)
    )
    in_order = Window.partitionBy("region_id", "month").orderBy("best")
    return first.select(
        "region_id", "month", F.row_number().over(in_order).alias("position"), "best.place_id", "cluster_id"
    )


def fill_with_popular(
    people: DataFrame, suggested: DataFrame, counts: DataFrame, places: DataFrame, clusters: DataFrame, size: int = 10
) -> DataFrame:
    """``(person_id, rank, place_id, source, score)``: up to ``size`` places for each of ``people``.

    The person's rows of ``suggested`` come first, then popular places of
    venues that they neither visited nor have on the list. Someone with f free
    ranks and e such venues finds enough among the f + e most popular places,
    so only those are looked up, by their position in the region's list.
    """
    used = counts.select("person_id", "place_id").unionByName(suggested.select("person_id", "place_id"))
    used = cut_lineage(merge_copies(used, clusters).distinct())
    taken = suggested.groupBy("person_id").agg(F.count(F.lit(1)).alias("taken"))
    known = used.groupBy("person_id").agg(F.count(F.lit(1)).alias("known"))
    looking = (
        people.join(taken, "person_id", "left")
        .join(known, "person_id", "left")
        .fillna(0, ["taken", "known"])
        .where(F.col("taken") < size)
        .withColumn("position", F.explode(F.sequence(F.lit(1), (size - F.col("taken") + F.col("known")).cast("int"))))
    )
    popular = broadcast_if_small(popular_places(people, counts, places, clusters))
    fresh = looking.join(popular, ["region_id", "month", "position"]).join(
        used.withColumnRenamed("place_id", "cluster_id"), ["person_id", "cluster_id"], "left_anti"
    )
    in_order = Window.partitionBy("person_id").orderBy("position")
    filled = fresh.withColumn("rank", (F.col("taken") + F.row_number().over(in_order)).cast("int")).where(
        F.col("rank") <= size
    )
    return suggested.select("person_id", "rank", "place_id", F.lit("similar").alias("source"), "score").unionByName(
        filled.select(
            "person_id", "rank", "place_id", F.lit("popular").alias("source"), F.lit(None).cast("double").alias("score")
        )
    )
