"""Orders in which people see several places within a week, found by pattern growth.

An itinerary that enough people followed stays so without its last place.
So itineraries grow by one place at a time: the people and weeks that follow
a known one are looked through for places that can come next, and only
extensions that enough people share are kept and extended again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.session import cut_lineage

MIN_PLACES = 3
MIN_PEOPLE = 2
MIN_SHARE = 0.05


def next_places(places: Sequence[int], stops: Sequence[set[int]]) -> set[int]:
    """Every place q for which somebody with these ``stops``, in time order, followed ``places`` and then q.

    At each of the times that count, only one place of the itinerary may be
    among the places visited.
    """
    known = set(places)
    times = _follow(places, known, stops)
    if times is None:
        return set()
    passed = set().union(*(stops[t] for t in times)) - known
    after = times[-1] + 1 if times else 0
    found = set().union(*(stop for stop in stops[after:] if not stop & known)) - known
    # The times above don't hold for a place that was visited at one of them too.
    return {q for q in found if q not in passed or _follow([*places, q], known | {q}, stops) is not None}


def _follow(places: Sequence[int], known: set[int], stops: Sequence[set[int]]) -> list[int] | None:
    """The earliest times at which ``places`` were visited one after another, or None."""
    times = []
    for t, stop in enumerate(stops):
        if len(times) < len(places) and places[len(times)] in stop and len(stop & known) == 1:
            times.append(t)
    return times if len(times) == len(places) else None


def popular_itineraries(
    visits: DataFrame, min_places: int = MIN_PLACES, min_people: int = MIN_PEOPLE, min_share: float = MIN_SHARE
) -> DataFrame:
    """``places, people, share``: lists of places that people visited in this order within a calendar week.

    ``people`` counts who followed it in any week; it is at least
    ``min_people`` and, divided by the visitors of the first place, at least
    ``min_share``. Repeated visits change nothing.
    """
    day = F.col("ts").cast("date")
    week = F.date_sub(day, F.weekday(day)).alias("week")
    visited = cut_lineage(visits.select("person_id", week, "ts", "place_id").distinct())
    visitors = cut_lineage(
        visited.groupBy(F.col("place_id").alias("first")).agg(F.countDistinct("person_id").alias("visitors"))
    )
    stops = visited.groupBy("person_id", "week", "ts").agg(F.collect_set("place_id").alias("here"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("ts", "here"))), lambda s: s["here"])
    weeks = cut_lineage(stops.groupBy("person_id", "week").agg(in_order.alias("stops")))
    followers = visited.select("person_id", "week", F.array("place_id").alias("places")).distinct()
    found, length = [], 1
    while True:
        followers = cut_lineage(_shared(followers, visitors, min_people, min_share))
        if followers.isEmpty():
            break
        if length >= min_places:
            found.append(followers.select("places", "people", "share").distinct())
        followers, length = _extend(followers.select("person_id", "week", "places").join(weeks, ["person_id", "week"])), length + 1
    if not found:
        return followers.select("places", "people", "share")
    return reduce(DataFrame.unionByName, found)


def _shared(followers: DataFrame, visitors: DataFrame, min_people: int, min_share: float) -> DataFrame:
    """``followers`` of the itineraries that enough people followed, with ``people`` and ``share``."""
    followers = cut_lineage(followers)
    people = (
        followers.groupBy("places")
        .agg(F.countDistinct("person_id").alias("people"))
        .withColumn("first", F.col("places")[0])
        .join(visitors, "first")
        .withColumn("share", F.col("people") / F.col("visitors"))
        .where((F.col("people") >= min_people) & (F.col("share") >= min_share))
    )
    return followers.join(people.select("places", "people", "share"), "places")


def _extend(followers: DataFrame) -> DataFrame:
    """Each follower's itinerary with every place that they visited next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for place in next_places(row["places"], list(map(set, row["stops"]))):
                    rows.append({"person_id": row["person_id"], "week": row["week"], "places": [*row["places"], place]})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return followers.mapInArrow(run, "person_id long, week date, places array<long>")
