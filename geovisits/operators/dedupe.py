"""Removing duplicate rows from the catalogue and the position table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.functions.geo import usable_coordinates
from geovisits.schemas import PLACE_COLUMNS, POSITION_HOURS, require_columns

# Survivor order among catalogue rows that describe one place: the most
# recent snapshot, then the smallest id, then the smallest texts.
def latest_place_order() -> list:
    return [
        F.col("month_start").desc_nulls_last(),
        F.col("place_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() <= 1`` plans as a per-partition group limit before the
    shuffle, so each task ships at most one row per key it has seen.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_places(places: DataFrame, keys: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """Treat catalogue rows at exactly the same coordinates as one place.

    Rows without usable coordinates are dropped. Of each group the latest
    snapshot survives (then smallest id, name, category, description), with
    all eight columns unchanged, so applying this twice changes nothing.
    """
    require_columns(places, PLACE_COLUMNS, "places")
    usable = places.select(*PLACE_COLUMNS).where(usable_coordinates(F.col("lat"), F.col("lon")))
    return keep_first(usable, list(keys), latest_place_order())


def dedupe_position_hours(positions: DataFrame) -> DataFrame:
    """One row per distinct position row; rows equal in all columns arrived twice.

    Spark groups null with null and NaN with NaN, which is the equality
    wanted here.
    """
    columns = [f.name for f in POSITION_HOURS.fields]
    require_columns(positions, columns, "positions")
    return positions.select(*columns).dropDuplicates()
