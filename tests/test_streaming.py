"""Streaming jobs end where the batch jobs end, across stops and repeated files."""

import datetime as dt
from collections import Counter

from geovisits.operators import catalog, recommend, spatial, text
from geovisits.operators.dedupe import dedupe_places
from geovisits.plans.recommend import place_popularity
from geovisits.schemas import POSITION_FEED
from geovisits.sources import feeds
from geovisits.sources.tables import read_table
from geovisits.streaming import jobs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_word_count_resumes_without_double_counting(spark, out_dir):
    lines = spark.createDataFrame(
        [("a.txt", i, line) for i, line in enumerate(["a b", "b  c ", "", "   ", "a"])],
        "file_name string, line_no long, line string",
    )
    _land(lines.where("line_no < 3"), f"{out_dir}/in/001")
    jobs.stream_word_count(spark, f"{out_dir}/in/*", f"{out_dir}/state")
    # Running again with nothing new changes nothing.
    jobs.stream_word_count(spark, f"{out_dir}/in/*", f"{out_dir}/state")
    _land(lines.where("line_no >= 3"), f"{out_dir}/in/002")
    got = jobs.stream_word_count(spark, f"{out_dir}/in/*", f"{out_dir}/state")
    assert _rows(got) == _rows(text.word_count(lines))


def test_catalog_upsert_ignores_order_and_repeats(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    snapshots = read_table(spark, d, "place_snapshots")
    feed = read_table(spark, d, "place_feed")
    files = sorted(r.source_file for r in feed.select("source_file").distinct().collect())
    for i, name in enumerate(reversed(files)):
        _land(feed.where(feed.source_file == name), f"{out_dir}/in/{i:03d}")
    _land(feed.where(feed.source_file == files[0]), f"{out_dir}/in/{len(files):03d}")
    got = jobs.stream_catalog_upsert(spark, f"{out_dir}/in/*", snapshots, f"{out_dir}/state", 2)
    valid, _ = feeds.ingest_places(feed)
    expected = catalog.current_catalog(snapshots, valid).select(*got.columns)
    assert _rows(got) == _rows(expected)


def test_position_ingest_loads_each_file_once(spark, out_dir):
    # Lines are made up for the test; line 2 is delivered twice in one file.
    rows = [
        ("f1.csv", 1, "person_id", "hour", "lat", "lon", "region_id", "month"),
        ("f1.csv", 2, "7", "20240702_13", "54.5", "52.25", "3", "20240701"),
        ("f1.csv", 2, "7", "20240702_13", "54.5", "52.25", "3", "20240701"),
        ("f2.csv", 1, "8", "20240702_25", "54.5", "52.25", "3", "20240701"),
        ("f2.csv", 2, "8", "20240630_23", "54.5", "52.25", "4", "20240601"),
    ]
    feed = spark.createDataFrame(rows, POSITION_FEED)
    _land(feed.where("source_file = 'f1.csv'"), f"{out_dir}/in/001")
    def run():
        return jobs.incremental_position_ingest(
            spark, f"{out_dir}/in/*", f"{out_dir}/table", f"{out_dir}/quarantine", f"{out_dir}/state"
        )

    run()
    _land(feed.where("source_file = 'f2.csv'"), f"{out_dir}/in/002")
    run()
    _land(feed, f"{out_dir}/in/003")  # both deliveries land again, in one later batch
    got = run()
    valid, rejects = feeds.ingest_positions(feed)
    assert _rows(got) == _rows(valid.select(*got.columns))
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == rejects.count()


def test_incremental_suggestions_track_batch_results(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    positions = read_table(spark, d, "position_hours")
    places = dedupe_places(read_table(spark, d, "place_snapshots"))
    cut = dt.datetime(2024, 3, 15)
    _land(positions.where(positions.ingested_at < cut), f"{out_dir}/in/001")
    first = jobs.incremental_suggestions(spark, f"{out_dir}/in/*", places, f"{out_dir}/state")
    so_far = recommend.visit_counts(spatial.detect_visits(positions.where(positions.ingested_at < cut), places))
    assert _rows(first) == _rows(recommend.suggest_unvisited(so_far))
    _land(positions.where(positions.ingested_at >= cut), f"{out_dir}/in/002")
    final = jobs.incremental_suggestions(spark, f"{out_dir}/in/*", places, f"{out_dir}/state")
    everything = recommend.visit_counts(spatial.detect_visits(positions, places))
    assert _rows(final) == _rows(recommend.suggest_unvisited(everything))


def test_place_visit_table_takes_late_positions_and_reruns(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    positions = read_table(spark, d, "position_hours")
    places = dedupe_places(read_table(spark, d, "place_snapshots"))
    late = positions.person_id % 5 == 0  # their rows of all months land last
    def run():
        return jobs.stream_place_visit_counts(spark, f"{out_dir}/in/*", places, f"{out_dir}/state")

    _land(positions.where(~late), f"{out_dir}/in/001")
    run()
    _land(positions.where(late), f"{out_dir}/in/002")
    final = _rows(run())
    assert final == _rows(place_popularity(spark, d))
    assert _rows(run()) == final
    assert _rows(spark.read.parquet(f"{out_dir}/state/place_visits").select("place_id", "month_start", "visitors", "visits")) == final


def test_nearest_places_of_streamed_positions(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    positions = read_table(spark, d, "position_hours")
    places = dedupe_places(read_table(spark, d, "place_snapshots"))
    for i in range(2):
        _land(positions.where(positions.person_id % 2 == i), f"{out_dir}/in/{i:03d}")
        got = jobs.stream_nearest_places(spark, f"{out_dir}/in/*", places, f"{out_dir}/state")
    assert _rows(got) == _rows(spatial.nearest_places(positions, places))
