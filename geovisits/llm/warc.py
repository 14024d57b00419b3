"""Web pages in WARC archives with an index of their records.

Pages are written as one gzip member per record. A page whose payload
another page already has is a revisit record that names that page instead
of repeating it. An index with the place, URL and digest of every record is
stored beside the archives. To read, records are selected in the index first; their byte
ranges are sorted, neighbouring ones are joined into one read, and nothing
else of the archives is touched.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geovisits.llm.store import open_folder, write_file
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import new_output_dir

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32_000_000
READ_BYTES = 8_000_000
READ_GAP = 128_000
TASK_BYTES = 16_000_000
CAPTURED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
INDEX = "index"
INDEX_SCHEMA = "page_id long, url string, digest string, file string, offset long, length long"


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured: str = CAPTURED,
) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) and return the index.

    Of the pages with equal payloads of at least ``min_revisit_bytes``
    bytes, the one with the largest ``page_id`` is the response and the
    others revisit it. A null payload is empty; a page without a URL has no
    target. The table has no capture times, so all records carry
    ``captured``. The index is stored beside the archives, so that
    ``archive_index`` opens the folder again at any time. By default a new folder beside the checkpoints is used.
    """
    folder = folder or new_output_dir(pages.sparkSession, "web-archive")
    payloads = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    repeated = (
        payloads.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1")
        .drop("_pages")
    )
    records = payloads.join(broadcast_if_small(repeated), "digest", "left").select(
        "page_id",
        "url",
        "html",
        "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("response")), None).otherwise(F.col("response")).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        rows: list[dict] = []
        size = 0

        def report() -> pa.RecordBatch:
            name = write_file(folder, ".warc.gz", b"".join(held))
            names = ["page_id", "url", "digest", "file", "offset", "length"]
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array([r.get(n, name) for r in rows], t) for n, t in zip(names, types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                page_id, url, html, digest, refers_to = (value.as_py() for value in page)
                record = _record(page_id, url, html.encode(), digest, refers_to, captured)
                rows.append({"page_id": page_id, "url": url, "digest": digest, "offset": size, "length": len(record)})
                held.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield report()
                    held, rows, size = [], [], 0
        if held:
            yield report()

    records.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/{INDEX}")
    return archive_index(pages.sparkSession, folder)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``: ``page_id, url, digest, file, offset, length, folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}").withColumn("folder", F.lit(folder))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, whole archives or any selection.

    Returns ``page_id, url, record_type`` (``response`` or ``revisit``),
    ``refers_to, payload_bytes, payload_digest, payload``. Length and digest
    are taken from the payload read; of a revisit, whose payload is null,
    they are those of the page it refers to, as its record states.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    ordered = (
        index.select("page_id", "url", "folder", "file", "offset", "length")
        .repartitionByRange(tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _joined_ranges(batch.to_pylist()):
                store, path = open_folder(rows[0]["folder"])
                start = rows[0]["offset"]
                with store.open_input_file(f"{path}/{rows[0]['file']}") as file:
                    data = file.read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start)
                found = []
                for row in rows:
                    at = row["offset"] - start
                    record = zlib.decompress(data[at : at + row["length"]], wbits=31)
                    found.append((row["page_id"], row["url"], *_parse(record)))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, re.findall(r"(\w+) \w+", schema))

    return ordered.mapInArrow(run, schema)


def _joined_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in runs to be read at once: one file, small gaps, bounded size."""
    run: list[dict] = []
    for row in rows:
        if run and (
            (row["folder"], row["file"]) != (run[0]["folder"], run[0]["file"])
            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > READ_GAP
            or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    header = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def _parse(record: bytes) -> tuple[str, int | None, int, str, bytes | None]:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload
    refers_to = int(re.search(r"-?\d+", fields["WARC-Refers-To"])[0])
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return "revisit", refers_to, length, fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
