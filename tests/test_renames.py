"""Similar names against plain comparison, and places that moved."""

import datetime as dt
import random

from geovisits.operators import renames
from geovisits.schemas import PLACE_SNAPSHOTS


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_within_two_edits_is_found(spark):
    rng = random.Random(2)
    bases = ["музей города", "é", "ab", "a museum with a rather long name", ""]
    names = set(bases)
    while len(names) < 250:
        name = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "й"])
        names.add("".join(name))
    left, right = sorted(names)[::2], sorted(names)[1::2] + ["ab"]
    got = renames.similar_names(
        spark.createDataFrame([(1, n) for n in left], "region_id long, old_name string"),
        spark.createDataFrame([(1, n) for n in right] + [(2, left[0])], "region_id long, new_name string"),
    )
    expected = {(1, a, b, _edits(a, b)) for a in left for b in right if _edits(a, b) <= 2}
    assert {tuple(r) for r in got.collect()} == expected


def test_moved_places(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = [
        (1, "Old  Mill", "", "", 1.0, 1.0, 7, months[0]),
        (1, "Old Mill", "", "", 1.0, 1.0, 7, months[1]),
        (2, " old Mil", "", "", 1.0, 1.5, 7, months[2]),  # moved
        (3, "Old Mill", "", "", 1.0, 1.0005, 7, months[2]),  # too near
        (4, "Old Mill", "", "", 1.0, 1.5, 8, months[2]),  # another region
        (5, "Old Mill", "", "", 1.0, 1.5, 7, months[1]),  # listed while the old one still was
        (6, "Cold Milly!", "", "", 1.0, 1.5, 7, months[2]),  # three edits
        (7, None, "", "", 1.0, 1.5, 7, months[2]),
        (8, "Old Mill", "", "", None, 1.5, 7, months[2]),
        (9, " ", "", "", 1.0, 1.5, 7, months[0]),
    ]
    got = renames.moved_places(spark.createDataFrame(rows, PLACE_SNAPSHOTS)).collect()
    found = {(r.old_id, r.new_id): r for r in got}
    assert {pair: r.edits for pair, r in found.items()} == {(1, 2): 1, (5, 3): 0}
    assert found[1, 2].distance == 0.5
    assert (found[1, 2].last_listed, found[1, 2].first_listed) == (months[1], months[2])
