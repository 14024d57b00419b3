import datetime as dt
import math
from itertools import combinations

from geovisits.operators import fuzzy
from geovisits.sources.tables import read_table
from tests.fixtures import places

FEB = dt.date(2024, 2, 1)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typo_chain_forms_one_cluster(spark):
    rows = [
        (1, 5.0, 5.0, 1, FEB, "oak"),
        (2, 5.0, 5.0, 1, FEB, "oakxx"),
        (3, 5.0000005, 5.0, 1, FEB, "oakxxxx"),
        (4, 5.0, 5.0, 1, FEB, "completely different"),
        (5, 5.0, 5.0, 2, FEB, "oak"),
    ]
    df = places(spark, rows)
    kept = fuzzy.dedupe_places_fuzzy(df).collect()
    assert sorted(r.place_id for r in kept) == [1, 4, 5]
    clusters = {r.place_id: r.cluster_id for r in fuzzy.place_duplicate_clusters(df).collect()}
    assert clusters == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_edits_count_characters_not_bytes(spark):
    rows = [(1, 5.0, 5.0, 1, FEB, "Большой театр"), (2, 5.0, 5.0, 1, FEB, "Болшой театр")]
    got = fuzzy.fuzzy_duplicate_pairs(places(spark, rows)).collect()
    assert [(r.id1, r.id2, r.edits) for r in got] == [(1, 2, 1)]


def test_pairs_equal_brute_force(spark, data_root):
    snaps = read_table(spark, f"{data_root}/sf0.001", "place_snapshots")
    rows = {
        (r.place_id, r.name, r.lat, r.lon, r.region_id)
        for r in snaps.collect()
        if r.name is not None and r.lat is not None and r.lon is not None
        and not math.isnan(r.lat) and not math.isnan(r.lon)
    }
    expected = {}
    for a, b in combinations(sorted(rows, key=repr), 2):
        if a[4] != b[4] or a[0] == b[0]:
            continue
        d = math.sqrt((a[2] - b[2]) * (a[2] - b[2]) + (a[3] - b[3]) * (a[3] - b[3]))
        e = _levenshtein(a[1], b[1])
        if d <= 0.001 and e <= 3:
            key = (min(a[0], b[0]), max(a[0], b[0]))
            old = expected.get(key, (math.inf, math.inf))
            expected[key] = (min(old[0], d), min(old[1], e))
    got = {(r.id1, r.id2): (r.distance, r.edits) for r in fuzzy.fuzzy_duplicate_pairs(snaps).collect()}
    assert got == expected
