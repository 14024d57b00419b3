"""Reach within its error, hot spots against plain clustering, and versions valid at a time."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from geovisits.operators import as_of, reach
from tests.oracle import diff

MONDAY = dt.date(2024, 1, 1)


def test_every_event_meets_one_version(spark):
    versions = [(1, MONDAY, dt.date(2024, 1, 1), "never"), (1, MONDAY, dt.date(2024, 9, 1), "old"), (1, dt.date(2024, 9, 1), None, "new")]
    versions = spark.createDataFrame(versions, "place_id long, valid_from date, valid_to date, name string")
    days = {dt.datetime(2023, 1, 5): "old", dt.datetime(2024, 8, 31, 23): "old", dt.datetime(2024, 9, 1): "new", dt.datetime(2031, 1, 1): "new"}
    events = spark.createDataFrame([(1, ts) for ts in days] * 2 + [(2, dt.datetime(2024, 1, 1))], "place_id long, ts timestamp_ntz")
    for months in (1, 6, 240):
        got = as_of.versions_as_of(events, versions, months)
        assert Counter((r.ts, r.name) for r in got.collect()) == {item: 2 for item in days.items()}


def test_any_period_merges_days_without_counting_guests_twice(spark, out_dir):
    days = [dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 4), dt.datetime(2024, 2, 5)]
    rows = [(person, 1, day) for person in range(5000) for day in days]
    table = spark.createDataFrame(rows, "person_id long, place_id long, ts timestamp_ntz")
    summaries = reach.store_daily_visitors(table, f"{out_dir}/summaries")
    [row] = reach.visitors_between(summaries, dt.date(2024, 1, 31), dt.date(2024, 2, 4)).collect()
    assert row.visitors_est == pytest.approx(5000, rel=0.05)
    assert reach.visitors_between(summaries, dt.date(2024, 3, 1), dt.date(2024, 3, 9)).collect() == []


def _plain_spots(rows, radius, min_people):
    near = [[j for j, b in enumerate(rows) if a[4] == b[4] and math.dist(a[2:4], b[2:4]) <= radius] for a in rows]
    core = [len({rows[j][0] for j in js}) >= min_people for js in near]
    spots, seen = Counter(), set()
    for i in range(len(rows)):
        if core[i] and i not in seen:
            members, todo = {i}, [i]
            while todo:
                new = {j for j in near[todo.pop()] if core[j]} - members
                members |= new
                todo += new
            seen |= members
            spots[len(members), len({rows[j][0] for j in members}), rows[i][4]] += 1
    return spots
