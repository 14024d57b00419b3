"""Places that left the catalogue and were later listed elsewhere, under the same or a similar name.

Similar names are found through a deletion neighbourhood: two names at most
two edits apart become equal after up to two characters are left out of each.
This also holds for their first characters alone, so every name is indexed
under the few strings that leaving out up to two of its first ten characters
gives, however long it is. Names that meet in the index are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.functions.geo import planar_distance, usable_coordinates
from geovisits.functions.text import composed_lower
from geovisits.operators.catalog import ATTRIBUTES
from geovisits.operators.dedupe import keep_first
from geovisits.operators.skew import salted_join
from geovisits.session import cut_lineage

MAX_EDITS = 2
MIN_DISTANCE = 0.001
INDEXED_CHARACTERS = 10


def shortened(name: str, deletions: int = MAX_EDITS, length: int = INDEXED_CHARACTERS) -> set[str]:
    """The first characters of ``name`` with up to ``deletions`` of them left out."""
    start = name[:length]
    return {
        "".join(c for i, c in enumerate(start) if i not in gone)
        for n in range(deletions + 1)
        for gone in combinations(range(len(start)), n)
    }


def similar_names(left: DataFrame, right: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``region_id, old_name, new_name, edits``: names of one region at most ``max_edits`` apart.

    ``left`` has distinct ``region_id, old_name``, ``right`` distinct
    ``region_id, new_name``.
    """

    def indexed(names: DataFrame, column: str) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                frame["key"] = [sorted(shortened(name, max_edits)) for name in frame[column]]
                yield frame.explode("key")

        return cut_lineage(names.mapInPandas(run, f"region_id long, {column} string, key string"))

    met = salted_join(indexed(left, "old_name"), indexed(right, "new_name"), ["region_id", "key"])
    edits = F.levenshtein("old_name", "new_name", max_edits)
    return (
        met.withColumn("edits", edits).where(F.col("edits") >= 0).select("region_id", "old_name", "new_name", "edits").distinct()
    )


def moved_places(snapshots: DataFrame, max_edits: int = MAX_EDITS, min_distance: float = MIN_DISTANCE) -> DataFrame:
    """``old_id, new_id, edits, distance, last_listed, first_listed``: places that probably moved.

    The old place's last snapshot is older than the new one's first; both lie
    in one region, farther apart than ``min_distance`` degrees, with names at
    most ``max_edits`` edits apart whatever their case and spacing.
    """
    order = ["month_start", *ATTRIBUTES]
    rows = snapshots.select("place_id", *order)
    firsts = keep_first(rows, ["place_id"], [F.col(c).asc_nulls_last() for c in order])
    lasts = keep_first(rows, ["place_id"], [F.col(c).desc_nulls_first() for c in order])

    def side(ends: DataFrame, kind: str, month: str) -> DataFrame:
        name = F.array_join(F.filter(F.split(composed_lower("name"), r"(?U)\s+"), lambda w: w != ""), " ")
        usable = ends.where(F.col("name").isNotNull() & usable_coordinates(F.col("lat"), F.col("lon")))
        columns = [F.col(c).alias(f"{kind}_{c}") for c in ("lat", "lon")]
        chosen = usable.select(
            F.col("place_id").alias(f"{kind}_id"), "region_id", name.alias(f"{kind}_name"), *columns, F.col("month_start").alias(month)
        )
        return cut_lineage(chosen.where(F.col(f"{kind}_name") != ""))

    # Only names that stopped being listed before the newest first listing, and the reverse, can take part.
    old, new = side(lasts, "old", "last_listed"), side(firsts, "new", "first_listed")
    left = old.groupBy("region_id", "old_name").agg(F.min("last_listed").alias("_gone"))
    right = new.groupBy("region_id", "new_name").agg(F.max("first_listed").alias("_back"))
    limits = right.groupBy("region_id").agg(F.max("_back").alias("_newest"))
    left = left.join(limits, "region_id").where(F.col("_gone") < F.col("_newest"))
    names = similar_names(left.select("region_id", "old_name"), right.select("region_id", "new_name"), max_edits)
    pairs = salted_join(salted_join(old, cut_lineage(names), ["region_id", "old_name"]), new, ["region_id", "new_name"])
    distance = planar_distance(F.col("old_lat"), F.col("old_lon"), F.col("new_lat"), F.col("new_lon"))
    return (
        pairs.where(F.col("last_listed") < F.col("first_listed"))
        .withColumn("distance", distance)
        .where(F.col("distance") > min_distance)
        .select("old_id", "new_id", "edits", "distance", "last_listed", "first_listed")
    )
