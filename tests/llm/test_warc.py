"""Web archives: pages come back whole, repeated ones as revisits, and selections read little."""

import hashlib

from geovisits.llm import warc

SCHEMA = "page_id long, url string, html string, offset string"


def _pages():
    long = "<p>é\r\n\r\n</p>" * 200
    texts = [None, "", "short", "short", long, long, long, long + "!", "字" * 40_000]
    return [(i, f"http://example.com/{i} ü\r\n", t, "x") for i, t in enumerate(texts)] + [(-5, None, long, None)]


def test_round_trip_and_revisits(spark):
    index = warc.write_archives(spark.createDataFrame(_pages(), SCHEMA).repartition(4))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(_pages())
    for page_id, url, html, _ in _pages():
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.url, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        repeated = page_id in (4, 5, -5)
        assert (row.record_type, row.refers_to) == (("revisit", 6) if repeated else ("response", None))
        assert row.payload == (None if repeated else payload)


def test_selected_records_only(spark):
    index = warc.write_archives(spark.createDataFrame(_pages(), SCHEMA).coalesce(1))
    assert {r.page_id for r in warc.read_records(index.where("page_id % 4 = 3")).collect()} == {3, 7}
    near = [{"folder": "", "file": "a", "offset": o, "length": 10} for o in (0, 10, 50, 500_000)]
    assert [len(r) for r in warc._joined_ranges(near)] == [3, 1]


def test_folder_opens_in_a_new_session(spark, out_dir):
    warc.write_archives(spark.createDataFrame(_pages(), SCHEMA).repartition(3), f"{out_dir}/pages")
    index = warc.archive_index(spark.newSession(), f"{out_dir}/pages")
    assert index.count() == len(_pages())
    got = warc.read_records(index.where("url like '%/8 %'")).collect()
    assert [(r.page_id, bytes(r.payload).decode()) for r in got] == [(8, "字" * 40_000)]


def test_no_pages_and_repeated_rows(spark):
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(1, "u", "y" * 2000, ""), (1, "u", "y" * 2000, ""), (None, "u", "y" * 2000, "")]
    got = warc.read_records(warc.write_archives(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((str(r.page_id), r.record_type) for r in got) == [("1", "response"), ("1", "response"), ("None", "revisit")]
