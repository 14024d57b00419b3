import datetime as dt
import math
from collections import Counter

from geovisits.operators import catalog
from geovisits.plans.catalog import current_place_catalog
from geovisits.schemas import PLACE_SNAPSHOTS

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def _snap(spark, rows):
    return spark.createDataFrame(rows, PLACE_SNAPSHOTS)


def test_versions_merge_unchanged_months_and_repeats(spark):
    rows = [
        (1, "A", "c", None, 1.0, 2.0, 9, JAN),
        (1, "A", "c", None, 1.0, 2.0, 9, FEB),
        (1, "A", "c", None, 1.0, 2.0, 9, FEB),
        (1, "B", "c", None, math.nan, 2.0, 9, MAR),
        (1, "B", "c", None, math.nan, 2.0, 9, MAR),
    ]
    got = sorted((r.name, r.valid_from, r.valid_to) for r in catalog.version_history(_snap(spark, rows)).collect())
    assert got == [("A", JAN, MAR), ("B", MAR, None)]


def test_merge_is_idempotent_and_order_free(spark):
    snaps = catalog.snapshot_rows(_snap(spark, [(1, "A", "c", "d", 1.0, 2.0, 9, JAN)]))
    schema = catalog.snapshot_rows(_snap(spark, [])).schema
    feed1 = spark.createDataFrame([(1, "B", "c", "d", 1.0, 2.0, 9, FEB, "f1", 2)], schema)
    feed2 = spark.createDataFrame([(1, "C", "c", "d", 1.0, 2.0, 9, FEB, "f2", 5), (2, "N", None, None, 0.5, 0.5, 9, FEB, "f2", 6)], schema)

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    one_way = catalog.merge_catalog(catalog.merge_catalog(snaps, feed1), feed2)
    other_way = catalog.merge_catalog(catalog.merge_catalog(snaps, feed2), feed1)
    twice = catalog.merge_catalog(one_way, feed2)
    assert rows(one_way) == rows(other_way) == rows(twice)
    assert {r.place_id: r.name for r in one_way.collect()} == {1: "C", 2: "N"}


def test_catalogue_table_takes_a_rerun(spark, data_root, out_dir):
    folder = f"{out_dir}/catalog"
    first = Counter(map(str, current_place_catalog(spark, f"{data_root}/odd", folder).collect()))
    assert Counter(map(str, current_place_catalog(spark, f"{data_root}/odd", folder).collect())) == first
