"""The shortest way from where somebody is through a few places.

People have few stops, so the best order is found exactly: the shortest way
through a set of stops is built from those through the sets with one stop
less. A task does this for many people at once, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.functions.geo import coordinate_fault

MAX_STOPS = 12
NUMBERS_AT_ONCE = 4_000_000
# Ways whose lengths differ by less are equally long; rounding stays far below it.
SAME_LENGTH = 1e-12
TOUR_SCHEMA = "person_id long, stop int, place_id long, lat double, lon double, leg double"


def latest_points(positions: DataFrame) -> DataFrame:
    """``(person_id, region_id, lat, lon)`` of each person's latest position with sound coordinates.

    Of several at that time, the smallest region, then latitude, then
    longitude counts.
    """
    sound = positions.where(coordinate_fault(F.col("lat"), F.col("lon")).isNull())
    order = F.struct("ts", -F.col("region_id"), -F.col("lat"), -F.col("lon"))
    point = F.max_by(F.struct("region_id", "lat", "lon"), order)
    return sound.groupBy("person_id").agg(point.alias("point")).select("person_id", "point.*")


def day_tours(starts: DataFrame, offers: DataFrame, places: DataFrame) -> DataFrame:
    """``(person_id, stop, place_id, lat, lon, leg)``: the shortest tour from each start through all stops.

    ``starts`` comes from :func:`latest_points`, ``offers`` has ``person_id,
    place_id``, at most ``MAX_STOPS`` places a person. Only places listed in
    the region of the start are stops; of several listings there the latest
    month counts, then the smallest latitude and longitude. Tours don't
    return. Of equally short ones, the smaller ``place_id`` at the first
    difference wins. ``leg`` is the distance from the previous stop.
    """
    newest = F.max_by(F.struct("lat", "lon"), F.struct("month_start", -F.col("lat"), -F.col("lon")))
    listed = places.groupBy("region_id", "place_id").agg(newest.alias("at"))
    stops = (
        offers.select("person_id", "place_id")
        .distinct()
        .join(starts.withColumnsRenamed({"lat": "from_lat", "lon": "from_lon"}), "person_id")
        .join(listed, ["region_id", "place_id"])
        .groupBy("person_id", "from_lat", "from_lon")
        .agg(F.array_sort(F.collect_list(F.struct("place_id", "at.lat", "at.lon"))).alias("stops"))
    )
    return stops.mapInArrow(_tours, TOUR_SCHEMA)


def _tours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["person_id", "stop", "place_id", "lat", "lon", "leg"]
    for batch in batches:
        lists = batch.column("stops")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        place, lat, lon = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        person, from_lat, from_lon = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        for n in np.unique(sizes).tolist():
            if n > MAX_STOPS:
                raise ValueError(f"a tour has at most {MAX_STOPS} stops, got {n}")
            at_once = max(1, NUMBERS_AT_ONCE // (2**n * (n + 1)))
            rows = np.flatnonzero(sizes == n)
            for some in np.split(rows, range(at_once, len(rows), at_once)):
                stops = first[some][:, None] + np.arange(n)
                x = np.column_stack([lat[stops], from_lat[some]])
                y = np.column_stack([lon[stops], from_lon[some]])
                order, legs = shortest_orders(x, y)
                chosen = np.take_along_axis(stops, order, axis=1).ravel()
                number = np.tile(np.arange(1, n + 1, dtype=np.int32), len(some))
                columns = [np.repeat(person[some], n), number, place[chosen], lat[chosen], lon[chosen], legs.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def shortest_orders(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, legs)`` of the shortest way through all points of each row, from the row's last point.

    Of equally short ways, the one with the smaller number at the first
    difference is taken.
    """
    rows, n = len(x), x.shape[1] - 1
    across, up = x[:, :, None] - x[:, None, :], y[:, :, None] - y[:, None, :]
    apart = np.sqrt(across * across + up * up)
    # rest[s][:, i]: the shortest way from point i through the set of points s, one bit each.
    rest = np.zeros((2**n, rows, n + 1))
    for points in range(1, 2**n):
        rest[points] = _ways(apart, rest, points, n).min(axis=2)
    order, legs = np.empty((rows, n), np.int64), np.empty((rows, n))
    every = np.arange(rows)
    at, left = np.full(rows, n), np.full(rows, 2**n - 1)
    for step in range(n):
        ways = np.full((rows, n), np.inf)
        for stop in range(n):
            open_ = np.flatnonzero(left >> stop & 1)
            ways[open_, stop] = apart[open_, at[open_], stop] + rest[left[open_] ^ (1 << stop), open_, stop]
        order[:, step] = (ways <= ways.min(axis=1, keepdims=True) + SAME_LENGTH).argmax(axis=1)
        legs[:, step] = apart[every, at, order[:, step]]
        at = order[:, step]
        left = left ^ (1 << at)
    return order, legs


def _ways(apart: np.ndarray, rest: np.ndarray, points: int, n: int) -> np.ndarray:
    stops = [i for i in range(n) if points >> i & 1]
    after = np.stack([rest[points ^ (1 << i), :, i] for i in stops], axis=1)
    return apart[:, :, stops] + after[:, None, :]
