"""Streaming jobs that keep results current as files land.

Each job reads a landing folder with Structured Streaming (files in the
order they landed, ``files_per_batch`` at a time), runs until every landed
file is processed and returns the stored result. The checkpoint under
``state_dir`` records which files are done; calling the job again with the
same ``state_dir`` resumes where the last run stopped, and output written
per batch id (see :mod:`geovisits.streaming.batches`) makes a replayed
batch replace its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geovisits.operators import catalog, spatial, stays, text
from geovisits.operators import recommend as rec
from geovisits.operators.skew import broadcast_if_small
from geovisits.operators.rollup import EXACT_COORDINATE, hour_of
from geovisits.functions.geo import usable_coordinates
from geovisits.schemas import (
    GPS_FIXES,
    GUIDE_LINES,
    PLACE_COLUMNS,
    PLACE_FEED,
    POSITION_FEED,
    POSITION_HOURS,
)
from geovisits.session import cut_lineage
from geovisits.sources import feeds
from geovisits.streaming.batches import (
    BATCH_COLUMN,
    latest_per_key,
    newest_batch,
    read_batches,
    write_batch,
)

VISIT_RADIUS = 0.001


def _source(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """The landing folder as a stream, read in a session of its own.

    A stateful streaming query fixes its number of state partitions when it
    first starts. The stream runs in a new session (same cluster, own SQL
    settings) whose shuffle partitions follow the cluster's parallelism,
    so the caller's settings neither change nor decide the state layout.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return (
        session.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(stream, state_dir: str, output_mode: str = "append") -> None:
    query = (
        stream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None]):
    return df.writeStream.foreachBatch(handler)


# Nearest open place, appended per batch.


def stream_nearest_places(
    spark: SparkSession,
    landing_dir: str,
    places: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Nearest open place of every position as position files land.

    ``places`` is the deduplicated catalogue, fixed for the run; it is
    checkpointed once so every batch matches against the same rows.
    """
    fixed = cut_lineage(places)
    sink = f"{state_dir}/nearest"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(spatial.nearest_places(batch, fixed), sink, batch_id)

    source = _source(spark, landing_dir, POSITION_HOURS, files_per_batch)
    _run(_for_each_batch(source, each), state_dir)
    schema = spatial.nearest_places(spark.createDataFrame([], POSITION_HOURS), fixed).schema
    return read_batches(spark, sink, schema).drop(BATCH_COLUMN)


# Visitors and visits per place and month.

_PERSON_VISITS = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("visits", T.LongType()),
    ]
)
_PLACE_VISITS = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("visits", T.LongType()),
    ]
)


def stream_place_visit_counts(
    spark: SparkSession,
    landing_dir: str,
    places: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Distinct visitors and visit rows per place and month, late positions included.

    A streaming aggregate keeps each (place, month, person) visit count in
    Spark's state store, and every batch writes the counts it changed. The
    table ``place_visits`` under ``state_dir`` holds the totals by month; a
    batch replaces the months it changed from the newest counts, late
    positions' months too, so a replayed batch writes the same again.
    """
    fixed = cut_lineage(places)
    updates, table = f"{state_dir}/person_visits", f"{state_dir}/place_visits"
    source = _source(spark, landing_dir, POSITION_HOURS, files_per_batch)
    per_person = (
        spatial.detect_visits(source, fixed, VISIT_RADIUS)
        .groupBy("place_id", "month_start", "person_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id, ["month_start"])
        stored = read_batches(spark, updates, _PERSON_VISITS).where(F.col(BATCH_COLUMN) <= batch_id)
        changed = stored.where(F.col(BATCH_COLUMN) == batch_id).select("month_start").distinct()
        months = stored.join(broadcast_if_small(changed), "month_start", "left_semi")
        totals = (
            latest_per_key(months, ["place_id", "month_start", "person_id"])
            .groupBy("place_id", "month_start")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("visits").alias("visits"))
        )
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(table)

    _run(_for_each_batch(per_person, each), state_dir, "update")
    return read_batches(spark, table, _PLACE_VISITS).drop(BATCH_COLUMN).select(_PLACE_VISITS.names)


# Hourly mean positions from raw fixes.

_HOUR_SUMS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat_sum", T.DecimalType(38, 12)),
        T.StructField("lon_sum", T.DecimalType(38, 12)),
        T.StructField("fixes", T.LongType()),
    ]
)


def stream_hourly_positions(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Hourly mean positions kept current as fix files land, in any time order.

    Repeated fixes are dropped by a streaming de-duplication, and the hourly
    sums and counts by a streaming aggregate, both kept in Spark's state
    store; each batch writes the hours it changed.
    """
    updates = f"{state_dir}/hour_sums"
    source = _source(spark, landing_dir, GPS_FIXES, files_per_batch)
    fixes = source.where(usable_coordinates(F.col("lat"), F.col("lon"))).dropDuplicates(
        ["person_id", "ts", "lat", "lon", "region_id"]
    )
    sums = fixes.groupBy("person_id", "region_id", hour_of(F.col("ts")).alias("ts")).agg(
        F.sum(F.col("lat").cast(EXACT_COORDINATE)).cast("decimal(38,12)").alias("lat_sum"),
        F.sum(F.col("lon").cast(EXACT_COORDINATE)).cast("decimal(38,12)").alias("lon_sum"),
        F.count(F.lit(1)).alias("fixes"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    _run(_for_each_batch(sums, each), state_dir, "update")
    current = latest_per_key(read_batches(spark, updates, _HOUR_SUMS), ["person_id", "region_id", "ts"])

    def mean(c: str):
        return (F.col(c) / F.col("fixes")).cast("double")

    return current.select(
        "person_id",
        "ts",
        mean("lat_sum").alias("lat"),
        mean("lon_sum").alias("lon"),
        "region_id",
        F.trunc(F.col("ts").cast("date"), "MM").alias("month_start"),
    )


# Stays from raw fixes.

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_stays(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    rule: stays.StayRule = stays.StayRule(),
) -> DataFrame:
    """Stays kept current as fix files land, in any time order and however late.

    Each person's fixes are kept by day in Spark's state store. A batch works
    out anew only the days its fixes touch (see ``operators.stays.StayFinder``)
    and stores their stays, which replace those of earlier batches.
    """
    updates = f"{state_dir}/stays"
    source = _source(spark, landing_dir, GPS_FIXES, files_per_batch)
    source.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    found = (
        stays.usable_fixes(source)
        .groupBy("person_id")
        .transformWithStateInPandas(stays.StayFinder(rule), stays.StayFinder.OUTPUT, "Update", "None")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    _run(_for_each_batch(found, each), state_dir, "update")
    stored = read_batches(spark, updates, T.StructType.fromDDL(stays.StayFinder.OUTPUT))
    return latest_per_key(stored, ["person_id", "day"]).where(F.col("arrived").isNotNull()).drop("day")


# Word counts of text lines.

_WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def stream_word_count(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Word counts kept current as files of guide lines land."""
    updates = f"{state_dir}/word_counts"
    source = _source(spark, landing_dir, GUIDE_LINES, files_per_batch)
    counts = text.word_count(source, "line")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    _run(_for_each_batch(counts, each), state_dir, "update")
    return latest_per_key(read_batches(spark, updates, _WORD_COUNTS), ["word"])


# Catalogue upserts, one per landed file batch.


def stream_catalog_upsert(
    spark: SparkSession,
    landing_dir: str,
    snapshots: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Apply landed catalogue files to the catalogue as they arrive, one upsert per batch.

    The catalogue starts as the latest snapshot row per place. Every batch
    validates its lines, quarantines the bad ones and writes a new catalogue
    version merged from the previous version and the valid lines. The merge
    order is total, so file order and repeated files do not change the end
    result.
    """
    versions = f"{state_dir}/catalog"
    quarantine = f"{state_dir}/quarantine"
    start = catalog.current_catalog(snapshots)
    schema = start.schema
    if read_batches(spark, versions, schema).limit(1).count() == 0:
        write_batch(start, versions, -1)

    def each(batch: DataFrame, batch_id: int) -> None:
        valid, rejects = feeds.ingest_places(batch)
        write_batch(rejects, quarantine, batch_id)
        previous = newest_batch(spark, versions, schema, batch_id)
        write_batch(catalog.merge_catalog(previous, valid), versions, batch_id)

    source = _source(spark, landing_dir, PLACE_FEED, files_per_batch)
    _run(_for_each_batch(source, each), state_dir)
    return newest_batch(spark, versions, schema, 2**62).select(*PLACE_COLUMNS)


# Position files loaded once each.

_DELIVERED = T.StructType([T.StructField("source_file", T.StringType())])
_LINES = T.StructType([*_DELIVERED.fields, T.StructField("line_no", T.LongType())])


def incremental_position_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load landed position files once each into the partitioned position table.

    The streaming checkpoint remembers landed files by their path, so a rerun
    loads only new ones. A delivery can land again under another path; a list
    of the ``source_file`` names of earlier batches shows which ones did, and
    of those only lines that aren't stored yet are taken. Valid rows go under ``month_start=/region_id=/batch_id=``
    folders and rejected lines under ``batch_id=`` folders, each written
    with dynamic partition overwrite, so a batch replayed after a stop
    replaces exactly what its first attempt wrote.
    """

    delivered = f"{state_dir}/delivered"

    def each(batch: DataFrame, batch_id: int) -> None:
        files = cut_lineage(batch.select("source_file").distinct())
        before = read_batches(spark, delivered, _DELIVERED, before=batch_id).select("source_file")
        again = cut_lineage(files.join(before.distinct(), "source_file"))
        if again.limit(1).count():
            stored, rejected = (
                read_batches(spark, folder, _LINES, before=batch_id).select("source_file", "line_no")
                for folder in (table_dir, quarantine_dir)
            )
            known = stored.unionByName(rejected).join(again, "source_file", "left_semi")
            batch = batch.join(known, ["source_file", "line_no"], "left_anti").select(batch.columns)
        valid, rejects = feeds.ingest_positions(batch)
        (
            valid.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_start", "region_id", BATCH_COLUMN)
            .parquet(table_dir)
        )
        write_batch(rejects, quarantine_dir, batch_id)
        write_batch(files, delivered, batch_id)

    source = _source(spark, landing_dir, POSITION_FEED, files_per_batch)
    _run(_for_each_batch(source, each), state_dir)
    stored = read_batches(spark, table_dir, feeds.INGESTED_POSITIONS)
    return stored.select(*[f.name for f in feeds.INGESTED_POSITIONS.fields])


# Suggestions kept current as positions arrive.

_VISITED = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("place_id", T.LongType())])
_SUGGESTIONS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)
_AFFECTED = T.StructType([T.StructField("person_id", T.LongType())])


def incremental_suggestions(
    spark: SparkSession,
    landing_dir: str,
    places: DataFrame,
    state_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Similar-people suggestions updated only for the people new positions affect.

    Suggestions depend on distinct visited places only. A batch that adds a
    new (person, place) pair changes the place sets of its people P, and
    with them the suggestions of P and of everyone who shares a place with
    someone in P. Only those receivers are recomputed, over all visits so
    far; their new rows replace their old ones, everyone else's stay.
    """
    fixed = cut_lineage(places)
    visited_root = f"{state_dir}/visited"
    affected_root = f"{state_dir}/affected"
    suggestions_root = f"{state_dir}/suggestions"

    def each(batch: DataFrame, batch_id: int) -> None:
        pairs = spatial.detect_visits(batch, fixed, VISIT_RADIUS).select("person_id", "place_id").distinct()
        known = read_batches(spark, visited_root, _VISITED, before=batch_id).drop(BATCH_COLUMN)
        new_pairs = cut_lineage(pairs.join(known, ["person_id", "place_id"], "left_anti"))
        write_batch(new_pairs, visited_root, batch_id)
        visited = read_batches(spark, visited_root, _VISITED).where(F.col(BATCH_COLUMN) <= batch_id)
        counts = visited.drop(BATCH_COLUMN).withColumn("m", F.lit(1).cast("long"))
        changed = new_pairs.select("person_id").distinct()
        their_places = counts.join(changed, "person_id", "left_semi").select("place_id").distinct()
        sharing = counts.join(their_places, "place_id", "left_semi").select("person_id")
        receivers = cut_lineage(changed.unionByName(sharing).distinct())
        fresh = rec.suggest_unvisited(counts, receivers=receivers)
        # Readers turn to a batch's suggestions once its people are listed, so the list comes last.
        write_batch(fresh, suggestions_root, batch_id)
        write_batch(receivers, affected_root, batch_id)

    source = _source(spark, landing_dir, POSITION_HOURS, files_per_batch)
    _run(_for_each_batch(source, each), state_dir)
    return current_suggestions(spark, state_dir)


def current_suggestions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each person's suggestions from the newest batch that recomputed them."""
    affected = read_batches(spark, f"{state_dir}/affected", _AFFECTED)
    newest = affected.groupBy("person_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = read_batches(spark, f"{state_dir}/suggestions", _SUGGESTIONS)
    return rows.join(newest, ["person_id", BATCH_COLUMN]).select("person_id", "place_id", "score")
