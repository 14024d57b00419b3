"""Joining events to the version of a record that was valid at their time.

Versions hold for an interval of days. Comparing every event of a place with
every version of it grows with both, so time is cut into buckets: a version
is listed once in each bucket that it reaches into, and an event meets only
the versions of its own place and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.skew import salted_join
from geovisits.session import cut_lineage

BUCKET_MONTHS = 6


def _bucket(day: Column, months: int) -> Column:
    return F.floor((F.year(day) * 12 + F.month(day) - 1) / F.lit(months)).cast("int")


def versions_as_of(events: DataFrame, versions: DataFrame, bucket_months: int = BUCKET_MONTHS) -> DataFrame:
    """Every row of ``events`` with the columns of its place's version on the day of ``ts``.

    ``events`` has ``place_id`` and ``ts``; ``versions`` has ``place_id``,
    ``valid_from``, ``valid_to`` (the first day on which it no longer holds,
    null for no end) and any other columns, none named as one of ``events``.
    Versions of a place follow one another without a gap. An event before the
    first of them gets that first one. Events of places without a version are
    left out.
    """
    events = cut_lineage(events)
    day = F.col("ts").cast("date")
    ends = events.agg(
        _bucket(F.min(day), bucket_months).alias("low"), _bucket(F.max(day), bucket_months).alias("high")
    ).first()
    first = F.min("valid_from").over(Window.partitionBy("place_id"))
    holding = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).withColumn(
        "_since", F.when(F.col("valid_from") > first, F.col("valid_from"))
    )
    low = F.greatest(F.lit(ends["low"]), _bucket(F.col("_since"), bucket_months))
    high = F.least(F.lit(ends["high"]), _bucket(F.date_sub("valid_to", 1), bucket_months))
    listed = (
        holding.withColumn("_low", low)
        .withColumn("_high", high)
        .where(F.col("_low") <= F.col("_high"))
        .withColumn("_bucket", F.explode(F.sequence("_low", "_high")))
        .drop("_low", "_high")
    )
    met = salted_join(events.withColumn("_bucket", _bucket(day, bucket_months)), cut_lineage(listed), ["place_id", "_bucket"])
    valid = (F.col("_since").isNull() | (F.col("_since") <= day)) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return met.where(valid).drop("_bucket", "_since")
