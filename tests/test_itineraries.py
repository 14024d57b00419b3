"""Itineraries against enumeration of every order of places."""

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest

from geovisits.operators.itineraries import popular_itineraries

MONDAY = dt.datetime(2024, 1, 1)


def _followed(places, stops):
    """Whether there are rising times, each with exactly one place of the list, in the list's order."""
    alone = [next(iter(s & set(places))) for _, s in sorted(stops.items()) if len(s & set(places)) == 1]
    rest = iter(alone)
    return all(p in rest for p in places)


def _plain(rows, min_share):
    weeks, visitors = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for person, ts, place in rows:
        weeks[person, (ts - MONDAY).days // 7][ts].add(place)
        visitors[place].add(person)
    found = {}
    for length in range(3, len(visitors) + 1):
        for places in permutations(sorted(visitors), length):
            people = {person for (person, _), stops in weeks.items() if _followed(places, stops)}
            share = len(people) / len(visitors[places[0]])
            if len(people) >= 2 and share >= min_share:
                found[places] = (len(people), share)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_itineraries_equal_enumeration(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(9), MONDAY + dt.timedelta(hours=rng.randrange(0, 500, 9)), rng.randrange(6)) for _ in range(170)]
    rows += rows[:40]
    table = spark.createDataFrame(rows, "person_id long, ts timestamp_ntz, place_id long")
    got = {tuple(r.places): (r.people, r.share) for r in popular_itineraries(table, min_share=0.3).collect()}
    assert got == _plain(rows, 0.3) != {}


def test_no_itinerary(spark):
    table = spark.createDataFrame([(1, MONDAY, 1)], "person_id long, ts timestamp_ntz, place_id long")
    assert popular_itineraries(table).collect() == []
