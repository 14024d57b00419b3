"""Stays: a plain version, the table job and the streaming job agree, late fixes and restarts included."""

import datetime as dt
import math
import random
from collections import Counter

from geovisits.operators import stays
from geovisits.schemas import GPS_FIXES
from geovisits.sources.tables import read_table
from geovisits.streaming import jobs

START = dt.datetime(2024, 3, 30, 22)


def _plain(rows):
    """Group the fixes of each person one by one."""
    good = {r for r in rows if None not in r[2:4] and not any(map(math.isnan, r[2:4])) and r[2:4] != (0.0, 0.0) and abs(r[2]) <= 90 and abs(r[3]) <= 180}
    groups, person = [], None
    for fix in sorted(good, key=lambda r: (r[0], r[1], r[4], r[2], r[3])):
        group = groups[-1] if groups and person == fix[0] else None
        person = fix[0]
        if (
            group
            and fix[4] == group[0][4]
            and math.dist(fix[2:4], group[0][2:4]) <= 0.001
            and fix[1] - group[-1][1] <= dt.timedelta(minutes=60)
        ):
            group.append(fix)
        else:
            groups.append([fix])
    return Counter(
        (g[0][0], g[0][4], g[0][1], g[-1][1], len(g), round(sum(f[2] for f in g) / len(g), 9), round(sum(f[3] for f in g) / len(g), 9))
        for g in groups
        if g[-1][1] - g[0][1] >= dt.timedelta(minutes=10)
    )


def _rounded(df):
    return Counter((*r[:5], round(r.lat, 9), round(r.lon, 9)) for r in df.collect())


def _fixes():
    rng = random.Random(8)
    rows = []
    for person in range(6):
        ts, lat, lon = START, 10.0, 20.0
        for _ in range(120):
            ts += dt.timedelta(minutes=rng.choice([1, 5, 20, 60, 61, 400]), milliseconds=rng.choice([0, 250]))
            if rng.random() < 0.2:
                lat += rng.choice([0.0009, 0.002])
            rows.append((person, ts, lat + rng.uniform(0, 2e-4), lon, rng.choice([1, 1, 1, 1, 2])))
    rows += [(1, START, None, 1.0, 1), (1, START, math.nan, 1.0, 1), (1, START, 0.0, 0.0, 1), (1, START, 91.0, 0.0, 1)]
    return rows + rows[:50]


def test_table_job_equals_a_plain_version(spark, data_root):
    rows = _fixes()
    got = stays.find_stays(spark.createDataFrame(rows, GPS_FIXES).repartition(5))
    assert _rounded(got) == _plain(rows)
    stored = read_table(spark, f"{data_root}/sf0.001", "gps_fixes")
    assert _rounded(stays.find_stays(stored)) == _plain([tuple(r) for r in stored.collect()]) != Counter()


def test_stream_with_late_fixes_and_restarts_ends_where_the_table_job_ends(spark, out_dir):
    rows = _fixes()
    random.Random(1).shuffle(rows)  # fixes land in no order at all
    expected = _plain(rows)
    for i in range(3):
        part = rows[i::3]
        spark.createDataFrame(part, GPS_FIXES).coalesce(1).write.parquet(f"{out_dir}/in/{i:03d}")
        got = jobs.stream_stays(spark, f"{out_dir}/in/*", f"{out_dir}/state")
    assert _rounded(got) == expected
    assert _rounded(jobs.stream_stays(spark, f"{out_dir}/in/*", f"{out_dir}/state")) == expected


def test_wall_clock_doesnt_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 doesn't exist in New York on this day.
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:01.250007' AS ts")
        got = df.select(stays.wall_clock_micros(df.ts)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == int((dt.datetime(2024, 3, 10, 2, 30, 1, 250007) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
