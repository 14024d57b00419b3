"""Tours against trying every order."""

import datetime as dt
import math
import random
from itertools import permutations

import numpy as np

from geovisits.operators import tours


def _shortest(start, stops):
    """The shortest order of ``stops`` (by id); the smaller ids first among equally short ones."""
    def length(order):
        points = [start, *(stops[i] for i in order)]
        return sum(math.dist(a, b) for a, b in zip(points, points[1:]))

    return min(permutations(sorted(stops)), key=lambda order: (round(length(order), 9), order))


def test_tours_equal_the_best_of_all_orders(spark):
    rng = random.Random(3)
    starts, offers, places, expected = [], [], [], {}
    for person in range(60):
        at = lambda: (float(rng.randrange(4)), float(rng.randrange(4)))  # few points, so many ties
        start, stops = at(), {person * 10 + i: at() for i in range(rng.randrange(1, 7))}
        starts.append((person, 1, *start))
        offers += [(person, p) for p in stops] * 2
        places += [(p, 1, *point, dt.date(2024, 2, 1)) for p, point in stops.items()]
        places += [(p, 1, 9.0, 9.0, dt.date(2024, 1, 1)) for p in stops]  # an earlier listing elsewhere
        places.append((person * 10 + 9, 2, 0.0, 0.0, dt.date(2024, 2, 1)))
        offers.append((person, person * 10 + 9))  # in another region
        expected[person] = _shortest(start, stops)
    got = tours.day_tours(
        spark.createDataFrame(starts, "person_id long, region_id long, lat double, lon double"),
        spark.createDataFrame(offers, "person_id long, place_id long"),
        spark.createDataFrame(places, "place_id long, region_id long, lat double, lon double, month_start date"),
    ).collect()
    found = {p: tuple(r.place_id for r in sorted(got, key=lambda r: r.stop) if r.person_id == p) for p in expected}
    assert found == expected
    for row in got:
        before = next((r for r in got if r.person_id == row.person_id and r.stop == row.stop - 1), None)
        point = (before.lat, before.lon) if before else starts[row.person_id][2:]
        assert row.leg == math.dist(point, (row.lat, row.lon))


def test_ten_stops_on_a_line_are_seen_in_turn():
    x = np.array([[5.0, 3, 9, 1, 7, 2, 8, 4, 6, 10, 0]])
    order, legs = tours.shortest_orders(x, np.zeros_like(x))
    assert x[0][order[0]].tolist() == list(range(1, 11)) and legs.sum() == 10


def test_start_is_the_latest_sound_position(spark):
    day = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 1, 2)
    rows = [(1, day, 5.0, 5.0, 1), (1, late, 3.0, 4.0, 7), (1, late, 2.0, 9.0, 7), (1, late, 1.0, 1.0, 8)]
    rows += [(1, dt.datetime(2024, 1, 3), *bad, 1) for bad in ((None, 1.0), (float("nan"), 1.0), (0.0, 0.0), (91.0, 0.0))]
    table = spark.createDataFrame(rows, "person_id long, ts timestamp_ntz, lat double, lon double, region_id long")
    assert [tuple(r) for r in tours.latest_points(table).collect()] == [(1, 7, 2.0, 9.0)]
