"""Catalogue rows that are probably the same venue under misspelt names.

Two rows are linked when they lie in one region, at most ``radius``
degrees apart, and their names are at most ``max_edits`` single-character
insertions, deletions or substitutions apart (case-sensitive, untrimmed).
Candidates come from the same grid equi-join as visit detection, so names
are only compared between rows in neighbouring cells. Links are followed
transitively, so a chain of small typos forms one cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.functions.geo import cell_index, cell_size, neighbour_cells, planar_distance, usable_coordinates
from geovisits.operators.components import connected_components
from geovisits.operators.dedupe import keep_first, latest_place_order
from geovisits.schemas import PLACE_COLUMNS
from geovisits.session import cut_lineage

RADIUS = 0.001
MAX_EDITS = 3


def named_rows(places: DataFrame) -> DataFrame:
    """Catalogue rows that can be compared: a name and usable coordinates."""
    return places.where(F.col("name").isNotNull() & usable_coordinates(F.col("lat"), F.col("lon")))


def _linked(left: DataFrame, right: DataFrame, radius: float, max_edits: int, id_col: str) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows (columns suffixed 1 and 2) that are linked.

    Each side has ``id_col``, ``name``, ``lat``, ``lon`` and ``region_id``;
    only pairs with a smaller id on the left are kept.
    """
    size = cell_size(radius)
    a = left.select(
        F.col(id_col).alias("id1"),
        F.col("name").alias("name1"),
        F.col("lat").alias("lat1"),
        F.col("lon").alias("lon1"),
        "region_id",
        cell_index(F.col("lat"), size).alias("_cx"),
        cell_index(F.col("lon"), size).alias("_cy"),
    )
    b = right.select(
        F.col(id_col).alias("id2"),
        F.col("name").alias("name2"),
        F.col("lat").alias("lat2"),
        F.col("lon").alias("lon2"),
        "region_id",
        F.explode(neighbour_cells(size, F.col("lat"), F.col("lon"))).alias("_cell"),
    ).select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")
    distance = planar_distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    edits = F.levenshtein(F.col("name1"), F.col("name2"), max_edits)
    return (
        a.join(b, ["region_id", "_cx", "_cy"])
        .where(F.col("id1") < F.col("id2"))
        .withColumn("distance", distance)
        .where(F.col("distance") <= F.lit(radius))
        .withColumn("edits", edits)
        .where((F.col("edits") >= 0) & (F.col("edits") <= max_edits))
    )


def fuzzy_duplicate_pairs(
    places: DataFrame, radius: float = RADIUS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """``(id1, id2, distance, edits)`` for place ids with at least one linked row pair.

    ``distance`` and ``edits`` are the smallest over the linked row pairs,
    each taken separately. Snapshot rows first shrink to their distinct
    (id, name, position, region), the only values a link depends on.
    """
    rows = named_rows(places).select("place_id", "name", "lat", "lon", "region_id").distinct()
    rows = cut_lineage(rows)
    links = _linked(rows, rows, radius, max_edits, "place_id")
    return links.groupBy("id1", "id2").agg(
        F.min("distance").alias("distance"), F.min("edits").cast("int").alias("edits")
    )


def place_duplicate_clusters(
    places: DataFrame, radius: float = RADIUS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """``(place_id, cluster_id)``: clusters of linked place ids, named by the smallest id."""
    nodes = named_rows(places).select("place_id").distinct()
    pairs = fuzzy_duplicate_pairs(places, radius, max_edits)
    components = connected_components(pairs, "id1", "id2")
    return nodes.join(
        components.select(F.col("node").alias("place_id"), "component"), "place_id", "left"
    ).select("place_id", F.coalesce(F.col("component"), F.col("place_id")).alias("cluster_id"))


def dedupe_places_fuzzy(
    places: DataFrame, radius: float = RADIUS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """One row per cluster of linked catalogue rows, chosen as in coordinate dedup.

    Rows are linked by position and name alone, so rows sharing region,
    coordinates and name always fall together. Those tuples are the graph's
    nodes; their ids are fixed by a checkpoint so that every later stage
    sees the same numbering.
    """
    rows = named_rows(places).select(*PLACE_COLUMNS)
    tuple_cols = ["region_id", "lat", "lon", "name"]
    nodes = cut_lineage(
        rows.select(*tuple_cols).distinct().withColumn("node", F.monotonically_increasing_id())
    )
    links = _linked(nodes, nodes, radius, max_edits, "node")
    components = connected_components(links, "id1", "id2")
    labelled = nodes.join(components, "node", "left").select(
        *tuple_cols, F.coalesce(F.col("component"), F.col("node")).alias("_cluster")
    )
    clustered = rows.join(labelled, tuple_cols)
    return keep_first(clustered, ["_cluster"], latest_place_order()).select(*PLACE_COLUMNS)
