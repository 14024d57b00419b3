from geovisits.schemas import PLACE_FEED, POSITION_FEED
from geovisits.sources import feeds

GOOD = ("f.csv", 2, "7", "20240702_13", "54.5", "52.25", "3", "20240701")


def _classify(spark, rows):
    df = spark.createDataFrame(rows, POSITION_FEED)
    return {r.line_no: r.status for r in feeds.classify_position_lines(df).collect()}


def test_position_rules_in_order(spark):
    # Lines are made up for the test, each breaking one rule.
    rows = [
        ("f.csv", 1, "person_id", "hour", "lat", "lon", "region_id", "month"),
        GOOD,
        ("f.csv", 3, " 7 ", "20240702_13", " 54.5 ", "52.25", "3", "20240701"),
        ("f.csv", 4, "id-7", "2024-07-02 13:00", "x", "52.25", "3", "20240701"),
        ("f.csv", 5, "7", "20240702_24", "54.5", "52.25", "3", "20240701"),
        ("f.csv", 6, "7", "20240732_01", "54.5", "52.25", "3", "20240701"),
        ("f.csv", 7, "7", "20240702_13", "54,5", "52.25", "3", "20240701"),
        ("f.csv", 8, "7", "20240702_13", "NaN", "52.25", "3", "20240701"),
        ("f.csv", 9, "7", "20240702_13", "54.5", "252.25", "3", "20240701"),
        ("f.csv", 10, "7", "20240702_13", "54.5", "52.25", "r3", "20240701"),
        ("f.csv", 11, "7", "20240702_13", "54.5", "52.25", "3", "20240702"),
        ("f.csv", 12, "7", "20240702_13", "54.5", "52.25", "3", "202407"),
        ("f.csv", 13, "7", "20240702_13", "54.5", "52.25", "3", None),
        ("f.csv", 14, None, "20240702_13", "54.5", "52.25", "3", "20240701"),
        ("f.csv", 15, "7", "20240230_01", "54.5", "52.25", "3", "20240201"),
        GOOD,
    ]
    assert _classify(spark, rows) == {
        1: "header", 2: "valid", 3: "valid", 4: "person_id", 5: "hour", 6: "hour", 7: "lat",
        8: "lat", 9: "lon", 10: "region_id", 11: "month", 12: "month", 13: "month",
        14: "person_id", 15: "hour",
    }


def test_valid_rows_are_typed_once_per_line(spark):
    df = spark.createDataFrame([GOOD, GOOD], POSITION_FEED)
    valid, rejects = feeds.ingest_positions(df)
    rows = valid.collect()
    assert len(rows) == 1 and rejects.count() == 0
    r = rows[0]
    assert (r.person_id, r.lat, r.lon, r.region_id) == (7, 54.5, 52.25, 3)
    assert str(r.ts) == "2024-07-02 13:00:00" and str(r.month_start) == "2024-07-01"


def test_place_texts_stay_as_delivered(spark):
    # Names are made up for the test: decomposed Unicode and a zero-width space.
    rows = [
        ("p.csv", 1, "place_id", "name", "category", "description", "lat", "lon", "region_id", "month"),
        ("p.csv", 2, "11", "Café ", None, 'say "hi"; ok', "1.5", "2.5", "4", "20240701"),
        ("p.csv", 3, "P12", "x​", "c", "d", "1.5", "2.5", "4", "20240701"),
    ]
    valid, rejects = feeds.ingest_places(spark.createDataFrame(rows, PLACE_FEED))
    got = valid.collect()
    assert [(r.place_id, r.name, r.category, r.description) for r in got] == [
        (11, "Café ", None, 'say "hi"; ok')
    ]
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(3, "place_id")]


def test_file_audit_counts_landings(spark):
    rows = [
        ("a.csv", 1, "person_id", "hour", "lat", "lon", "region_id", "month"),
        GOOD[:0] + ("a.csv",) + GOOD[1:],
        ("a.csv", 1, "person_id", "hour", "lat", "lon", "region_id", "month"),
        ("a_retry.csv", 1, "7", "bad", "54.5", "52.25", "3", "20240701"),
    ]
    got = {r.source_file: tuple(r)[1:] for r in feeds.file_audit(spark.createDataFrame(rows, POSITION_FEED)).collect()}
    assert got == {"a.csv": (2, 1, 1, 0, 2, False), "a_retry.csv": (1, 0, 0, 1, 1, True)}
