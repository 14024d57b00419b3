"""How many different people a place reaches in any period, from small stored summaries.

Adding up daily visitors counts regular guests many times. Here the visitors
of a place and day are kept as a HyperLogLog sketch, which has a bounded size
and can be merged: the sketches of any days together estimate the different
people of those days. The visits are read once, when summaries are made;
every question after that reads summaries only.

With ``SKETCH_BITS`` = 12 an estimate is usually within 1.6% of the true
number, and nearly exact for places with few visitors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_BITS = 12
DAILY_VISITORS = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("people", T.BinaryType()),
        T.StructField("month", T.StringType()),
    ]
)


def store_daily_visitors(visits: DataFrame, folder: str) -> DataFrame:
    """Write one summary per place and day with a visit, in folders by month, and return the stored table.

    Writing again with newer visits replaces the months that they contain, so
    a month is best written whole.
    """
    day = F.col("ts").cast("date").alias("day")
    summaries = visits.groupBy("place_id", day).agg(F.hll_sketch_agg("person_id", SKETCH_BITS).alias("people"))
    (
        summaries.withColumn("month", F.date_format("day", "yyyy-MM"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(folder)
    )
    return visits.sparkSession.read.schema(DAILY_VISITORS).parquet(folder)


def visitors_between(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``place_id, visitors_est``: different visitors of each place from ``first_day`` to ``last_day``, both included.

    Only the folders of the months in question are read.
    """
    months = F.col("month").between(first_day.strftime("%Y-%m"), last_day.strftime("%Y-%m"))
    return (
        summaries.where(months & F.col("day").between(first_day, last_day))
        .groupBy("place_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("visitors_est"))
    )


def weekly_reach(summaries: DataFrame, weeks: int = 4) -> DataFrame:
    """``place_id, last_day, visitors_est``: different visitors in the ``weeks`` weeks up to every Sunday.

    Sundays run from the first one on or after the earliest summarised day to
    the first one on or after the latest; places without a visitor in a
    period have no row for it.
    """
    to_sunday = F.pmod(F.lit(8) - F.dayofweek("day"), F.lit(7))
    nearest = F.date_add("day", to_sunday)
    latest = summaries.agg(F.max(nearest)).first()[0]
    sundays = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.date_add(nearest, (week * 7).cast("int")))
    return (
        summaries.select("place_id", "people", F.explode(sundays).alias("last_day"))
        .where(F.col("last_day") <= F.lit(latest))
        .groupBy("place_id", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("visitors_est"))
    )


def busy_hours(visits: DataFrame) -> DataFrame:
    """``place_id, weekday, hour, visitors, busy``: how busy each place usually is.

    ``visitors`` counts people per day in that hour of that weekday (1 = Monday);
    ``busy`` is its share of the place's busiest hour.
    """
    present = visits.select("place_id", "person_id", F.col("ts").cast("date").alias("day"), F.hour("ts").alias("hour")).distinct()
    weekday = (F.weekday("day") + 1).alias("weekday")
    counts = present.groupBy("place_id", weekday, "hour").agg(F.count(F.lit(1)).alias("visitors"))
    # A place has at most 168 rows by now, so a window over them is small.
    most = F.expr("max(visitors) OVER (PARTITION BY place_id)")
    return counts.withColumn("busy", F.col("visitors") / most)
