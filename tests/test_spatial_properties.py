"""The grid and staged searches equal brute force on random inputs."""

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geovisits.operators import spatial
from tests.fixtures import pings, places

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
coord = st.integers(-40, 40).map(lambda i: i / 1000)
month = st.sampled_from([JAN, FEB, MAR])
position = st.tuples(st.integers(1, 3), coord, coord, st.integers(1, 2), month)
place = st.tuples(coord, coord, st.integers(1, 2), month)


def _inputs(spark, raw_pings, raw_places):
    p = [(pid, dt.datetime(2024, 1, 1, 0), lat, lon, region, m) for pid, lat, lon, region, m in raw_pings]
    q = [(i + 1, lat, lon, region, m) for i, (lat, lon, region, m) in enumerate(raw_places)]
    return p, q, pings(spark, p), places(spark, q)


def _candidates(p_row, q_rows):
    out = []
    for q in q_rows:
        if q[3] == p_row[4] and q[4] >= p_row[5]:
            d = math.sqrt((p_row[2] - q[1]) * (p_row[2] - q[1]) + (p_row[3] - q[2]) * (p_row[3] - q[2]))
            out.append((q[0], d))
    return out


def _brute_top_n(p, q, n):
    groups = Counter(p)
    out = Counter()
    for row, k in groups.items():
        cands = _candidates(row, q)
        for place_id, d in cands:
            rank = 1 + k * sum(1 for _, e in cands if e < d)
            if rank <= n:
                out[(row[0], row[2], row[3], place_id, rank)] += k
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(position, min_size=1, max_size=12).map(lambda xs: xs + xs[:2]),
    st.lists(place, min_size=1, max_size=12),
    st.sampled_from([1, 2, 3]),
    st.sampled_from([(), (0.005,), (0.002, 0.02)]),
)
def test_staged_nearest_equals_brute_force(spark, raw_pings, raw_places, n, radii):
    p, q, pdf, qdf = _inputs(spark, raw_pings, raw_places)
    got = Counter(
        (r.person_id, r.lat, r.lon, r.place_id, r.rank)
        for r in spatial.top_n_nearest(pdf, qdf, n, radii=radii).collect()
    )
    assert got == _brute_top_n(p, q, n)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(position, min_size=1, max_size=12).map(lambda xs: xs + xs[:1]),
    st.lists(place, min_size=1, max_size=12),
    st.sampled_from([0.0, 0.001, 0.01, 0.03]),
)
def test_grid_visits_equal_brute_force(spark, raw_pings, raw_places, radius):
    p, q, pdf, qdf = _inputs(spark, raw_pings, raw_places)
    expected = Counter()
    for row in p:
        for place_id, d in _candidates(row, q):
            if d <= radius:
                expected[(row[0], place_id)] += 1
    got = Counter((r.person_id, r.place_id) for r in spatial.detect_visits(pdf, qdf, radius).collect())
    assert got == expected
