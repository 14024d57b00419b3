"""Small tables the tests build, in the stored tables' schemas."""

from __future__ import annotations

import datetime as dt

from geovisits.schemas import PLACE_SNAPSHOTS, POSITION_HOURS

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def ts(day: int, hour: int, year: int = 2024, month: int = 2) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def pings(spark, rows):
    """Rows of (person_id, ts, lat, lon, region_id, month_start); ingested_at = ts."""
    full = [(*r, r[1]) for r in rows]
    return spark.createDataFrame(full, POSITION_HOURS)


def places(spark, rows):
    """Rows of (place_id, lat, lon, region_id, month_start[, name])."""
    full = []
    for r in rows:
        name = r[5] if len(r) > 5 else f"place {r[0]}"
        full.append((r[0], name, "Museum", f"about {name}", r[1], r[2], r[3], r[4]))
    return spark.createDataFrame(full, PLACE_SNAPSHOTS)


# Two regions laid out so that distances are sides of 3-4-5 triangles. Place 12
# is place 11 under another name, and place 13 closed before the positions' month.
TOWN_PLACES = [
    (10, 0.0, 0.0, 5, FEB, "Harbour hall"),
    (11, 0.04, 0.03, 5, FEB, "City library"),
    (12, 0.04, 0.03, 5, FEB, "City libary"),
    (13, 0.001, 0.031, 5, JAN, "Old mill"),
    (20, 1.0, 1.0, 6, FEB, "Lake museum"),
]
TOWN_PINGS = [
    (1, ts(3, 8), 0.0, 0.03, 5, FEB),
    (1, ts(3, 9), 0.04, 0.0, 5, FEB),
    (1, ts(3, 10), 1.0, 1.05, 6, FEB),
    (2, ts(4, 8), 0.08, 0.06, 5, FEB),
]
TOWN_DISTANCES = {
    (1, ts(3, 8)): {10: 0.03, 11: 0.04},
    (1, ts(3, 9)): {10: 0.04, 11: 0.03},
    (1, ts(3, 10)): {20: 0.05},
    (2, ts(4, 8)): {10: 0.1, 11: 0.05},
}

# A street of six open places and a closed one, 0.01 degrees apart. People 101
# and 102 share three of four places, 103 shares one, 104 was at a single
# place and 105 only at the closed one.
STREET_PLACES = [(21 + i, 0.01 * i, 0.0, 8, FEB) for i in range(6)] + [(27, 0.06, 0.0, 8, JAN)]
STREET_VISITS = {101: [21, 22, 23, 24], 102: [21, 22, 23, 25], 103: [21, 26], 104: [25], 105: [27]}
STREET_PINGS = [
    (person, ts(5, hour), 0.01 * (place - 21), 0.0005, 8, FEB)
    for person, visited in STREET_VISITS.items()
    for hour, place in enumerate(visited)
]


def visit_counts(spark, visits: dict[int, list[str]]):
    """Visit-count table from {person: [place name, ...]}; repeats raise m."""
    ids = {}
    rows = {}
    for person, names in visits.items():
        for name in names:
            place = ids.setdefault(name, len(ids) + 1)
            rows[(person, place)] = rows.get((person, place), 0) + 1
    data = [(p, q, m, None, None) for (p, q), m in rows.items()]
    schema = "person_id long, place_id long, m long, first_ts timestamp_ntz, last_ts timestamp_ntz"
    return spark.createDataFrame(data, schema), {v: k for k, v in ids.items()}
