"""Matching positions to places: candidates, nearest places and visits.

Positions only ever meet places of their own region. A place is *open*
for a position when its snapshot month is the position's month or later
(``month_rule="active"``); the simpler ``"same_month"`` rule asks for the
same month.

Two join shapes do the work:

* The **grid join** puts points in square cells a little larger than a
  radius. A place is copied into the 3x3 block of cells around it, so a
  position meets every place within the radius through one equi-join on
  ``(region_id, cell)``, with the month and distance tests as residual
  conditions. Each (position, place) pair meets at most once, so no
  ``distinct`` is needed and the left-join form stays exact.
* The **nearest search** runs the grid join at growing radii. A position
  group whose result is already decided inside the radius is final;
  only the rest moves on, and the last stage is the plain region join.
  Work therefore follows the local density of places instead of the size
  of a region's catalogue.

Identical position rows are searched once: rows equal in all six position
columns form a group with multiplicity ``k`` and are expanded back at the
end, so every input row still yields its own output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geovisits.functions.geo import (
    cell_index,
    cell_size,
    neighbour_cells,
    planar_distance,
    usable_coordinates,
)
from geovisits.operators.skew import broadcast_if_small, deal_hot_keys, hot_keys, region_join
from geovisits.schemas import PING_COLUMNS, require_columns
from geovisits.session import cut_lineage

# Radii, in degrees, of the grid stages of the nearest search. After the
# last one the remaining positions fall back to the whole region. Finding
# several places needs a wider first stage than finding the closest one.
NEAREST_SEARCH_RADII = (0.002, 0.032)
TOP_N_SEARCH_RADII = (0.008, 0.064)


def default_radii(n: int) -> tuple[float, ...]:
    """Grid stages for a search of the ``n`` nearest places."""
    return NEAREST_SEARCH_RADII if n == 1 else TOP_N_SEARCH_RADII

MONTH_RULES = ("active", "same_month")


def _check_rule(month_rule: str) -> None:
    if month_rule not in MONTH_RULES:
        raise ValueError(f"month_rule must be one of {MONTH_RULES}, got {month_rule!r}")


def usable_positions(pings: DataFrame) -> DataFrame:
    """The six position columns of rows whose coordinates are usable."""
    require_columns(pings, PING_COLUMNS, "positions")
    return pings.select(*PING_COLUMNS).where(usable_coordinates(F.col("lat"), F.col("lon")))


def place_points(places: DataFrame) -> DataFrame:
    """Narrow place columns, renamed so they never clash with position columns."""
    require_columns(places, ["place_id", "lat", "lon", "region_id", "month_start"], "places")
    return places.where(usable_coordinates(F.col("lat"), F.col("lon"))).select(
        "place_id",
        F.col("lat").alias("p_lat"),
        F.col("lon").alias("p_lon"),
        F.col("region_id").alias("p_region_id"),
        F.col("month_start").alias("p_month_start"),
    )


# Join conditions name columns, not DataFrame attributes: position and place
# columns never share a name, and the nearest search joins the same place
# table once per stage.


def _open_condition(month_rule: str) -> list[Column]:
    cond = [F.col("region_id") == F.col("p_region_id")]
    if month_rule == "same_month":
        cond.append(F.col("month_start") == F.col("p_month_start"))
    else:
        cond.append(F.col("p_month_start") >= F.col("month_start"))
    return cond


def _distance() -> Column:
    return planar_distance(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))


def grid_pairs(
    positions: DataFrame,
    pts: DataFrame,
    radius: float,
    month_rule: str = "active",
    how: str = "inner",
    positions_per_task: int | None = None,
) -> DataFrame:
    """Every (position row, open place) pair within ``radius``, with the distance.

    ``positions`` keeps all its columns; ``how="left"`` also keeps positions
    that meet no place, with null place columns. With ``positions_per_task``,
    cells that hold more positions are counted first and cut into parts, which
    the column ``_part`` numbers.
    """
    _check_rule(month_rule)
    size = cell_size(radius)
    pos = positions.withColumn("_cx", cell_index(F.col("lat"), size)).withColumn(
        "_cy", cell_index(F.col("lon"), size)
    )
    cells = pts.select(
        "*", F.explode(neighbour_cells(size, F.col("p_lat"), F.col("p_lon"))).alias("_cell")
    ).select(
        *pts.columns,
        F.col("_cell.cx").alias("_pcx"),
        F.col("_cell.cy").alias("_pcy"),
    )
    dist = _distance()
    cond = _open_condition(month_rule) + [
        F.col("_cx") == F.col("_pcx"),
        F.col("_cy") == F.col("_pcy"),
        dist <= F.lit(radius),
    ]
    if positions_per_task:
        cell = ["region_id", "_cx", "_cy"]
        hot = broadcast_if_small(hot_keys(pos, cell, positions_per_task))
        pos, cells = deal_hot_keys(pos, cells, cell, hot, "_part", ["p_region_id", "_pcx", "_pcy"])
        cells = cells.withColumnRenamed("_part", "_ppart")
        cond.append(F.col("_part") == F.col("_ppart"))
    if how == "left":
        cond.append(usable_coordinates(F.col("lat"), F.col("lon")))
    joined = pos.join(cells, cond, how)
    return joined.withColumn("distance", dist).drop("_pcx", "_pcy", "_ppart")


def candidate_places(
    pings: DataFrame, places: DataFrame, month_rule: str = "active"
) -> DataFrame:
    """Every usable position row paired with every open place of its region.

    This is the full product within a region, the input a nearest search
    would rank; the nearest operators below avoid building it.
    """
    _check_rule(month_rule)
    pos = usable_positions(pings)
    pts = place_points(places)
    cond = _open_condition(month_rule)
    joined = region_join(pos, pts, cond[0] & cond[1], "inner")
    return joined.select(*PING_COLUMNS, "place_id", _distance().alias("distance"))


def _position_groups(pings: DataFrame, key: Sequence[str]) -> DataFrame:
    return usable_positions(pings).groupBy(*key).agg(F.count(F.lit(1)).alias("_k"))


def _rank_in_group(joined: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Adds ``_m`` (places found), ``_rank`` and ``_rn`` within each position group.

    ``_rank`` is 1 + k * (places strictly closer), the rank a candidate has
    among the k identical rows' candidates together.
    """
    ordered = Window.partitionBy(*partition).orderBy(F.col("distance").asc_nulls_last())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        joined.withColumn("_m", F.count("place_id").over(whole))
        .withColumn("_rank", F.lit(1) + F.col("_k") * (F.rank().over(ordered) - 1))
        .withColumn("_rn", F.row_number().over(ordered))
    )


# Positions of one cell that a single task of the nearest search takes.
CELL_POSITIONS_PER_TASK = 50_000

# A cell with more places than this for each place sought is searched at a
# quarter of the radius first, down to the finest radius.
CROWDED_PLACES = 8
FINEST_RADIUS = 0.0001


def _cell_columns(radius: float, lat: str, lon: str) -> dict[str, Column]:
    size = cell_size(radius)
    return {"_cx": cell_index(F.col(lat), size), "_cy": cell_index(F.col(lon), size)}


def _crowded_cells(pts: DataFrame, radius: float, n: int) -> DataFrame:
    """``(region_id, _cx, _cy)`` of the cells for ``radius`` in which a search for ``n`` places meets too many."""
    cells = pts.withColumns(_cell_columns(radius, "p_lat", "p_lon")).groupBy(F.col("p_region_id").alias("region_id"), "_cx", "_cy")
    return cells.count().where(F.col("count") > CROWDED_PLACES * n).drop("count")


def search_stages(pts: DataFrame, n: int, radii: Sequence[float]) -> list[tuple[float, DataFrame | None]]:
    """Radii of the nearest search in order, each with the cells it is limited to, if any.

    The places within a fixed radius grow with the catalogue. So ahead of each
    of ``radii``, positions in crowded cells are searched at smaller ones.
    """
    stages: list[tuple[float, DataFrame | None]] = []
    searched = 0.0
    for radius in radii:
        ahead: list[tuple[float, DataFrame | None]] = [(radius, None)]
        while (finer := ahead[0][0] / 4) > max(searched, FINEST_RADIUS):
            crowded = cut_lineage(_crowded_cells(pts, ahead[0][0], n))
            if crowded.isEmpty():
                break
            ahead.insert(0, (finer, crowded))
        stages += ahead
        searched = radius
    return stages


def ranked_nearest(
    pings: DataFrame,
    places: DataFrame,
    n: int,
    month_rule: str = "active",
    radii: Sequence[float] = NEAREST_SEARCH_RADII,
    key: Sequence[str] = tuple(PING_COLUMNS),
    positions_per_task: int = CELL_POSITIONS_PER_TASK,
) -> DataFrame:
    """The open places of rank <= ``n`` for every group of equal position rows.

    Returns one row per (group, place) with the group key, ``_k`` (how many
    input rows the group stands for), ``place_id``, ``p_lat``, ``p_lon``,
    ``distance`` and ``rank``. Ties share a rank and leave a gap. The rows are
    stored, so reading them twice does not search twice.

    A group is settled in a grid stage of radius r once k * m >= n, where m
    is the number of open places within r: any place outside r then has at
    least m places strictly closer, so its rank exceeds n. Ranks inside r
    are exact because every closer place is inside r too.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    _check_rule(month_rule)
    key = list(key)
    pts = place_points(places)
    stages = search_stages(pts, n, radii)
    pending = cut_lineage(_position_groups(pings, key))
    # _rank stays a long until rows above n are gone: k can be very large.
    out_cols = key + ["_k", "place_id", "p_lat", "p_lon", "distance", F.col("_rank").cast("int").alias("rank")]
    settled = []
    for stage, (radius, crowded) in enumerate(stages):
        later = None
        if crowded is not None:
            cell = ["region_id", "_cx", "_cy"]
            crowded = broadcast_if_small(crowded)
            placed = pending.withColumns(_cell_columns(stages[stage + 1][0], "lat", "lon"))
            later = placed.join(crowded, cell, "left_anti").select(*key, "_k")
            pending = placed.join(crowded, cell, "left_semi").select(*key, "_k")
        joined = grid_pairs(pending, pts, radius, month_rule, "left", positions_per_task)
        ranked = _rank_in_group(joined, ["_cx", "_cy", "_part"] + key)
        done = F.col("_k") * F.col("_m") >= F.lit(n)
        # A group that goes on to the next stage needs one row and none of the places found so far.
        found = F.when(done, F.col("place_id").isNotNull() & (F.col("_rank") <= n)).otherwise(F.col("_rn") == 1)
        ranked = cut_lineage(ranked.where(found).select(*out_cols, done.alias("_done")))
        settled.append(ranked.where("_done").drop("_done"))
        pending = ranked.where(~F.col("_done")).select(*key, "_k")
        if later is not None:
            pending = pending.unionByName(later)
    # What is left lies far from all places, much of it at the same few faulty
    # points. Each point is searched once, whoever was there.
    point = ["region_id", "month_start", "lat", "lon"]
    cond = _open_condition(month_rule)
    joined = region_join(pending.select(*point).distinct(), pts, cond[0] & cond[1], "inner")
    nearest_first = Window.partitionBy(*point).orderBy("distance")
    closest = joined.withColumn("distance", _distance()).withColumn("_closer", F.rank().over(nearest_first))
    closest = closest.where(F.col("_closer") <= n).drop("p_region_id", "p_month_start")
    ranked = pending.join(closest, point).withColumn("_rank", F.lit(1) + F.col("_k") * (F.col("_closer") - 1))
    settled.append(cut_lineage(ranked.where(F.col("_rank") <= n).select(*out_cols)))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


# Copies of one group row that a single task writes out; larger groups are
# cut into pieces of this size and the pieces are spread over tasks first.
COPY_CHUNK = 1_000_000


def expand_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each group row ``_k`` times, once per input row it stands for.

    A group of identical positions can hold a large share of all rows. Such
    a group is first cut into pieces of at most ``chunk`` copies, the pieces
    are spread over tasks by their number, and only then expanded, so no
    task writes more than ``chunk`` copies of one row. ``df`` is read twice, so
    costly steps should be stored first.
    """
    columns = [c for c in df.columns if c != "_k"]
    small = df.where(F.col("_k") <= chunk).withColumn("_n", F.col("_k"))
    pieces = (
        df.where(F.col("_k") > chunk)
        .withColumn(
            "_piece",
            F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_k") - 1) / F.lit(chunk)).cast("long"))),
        )
        .withColumn("_n", F.least(F.lit(chunk).cast("long"), F.col("_k") - F.col("_piece") * F.lit(chunk)))
        .repartition("_piece")
        .drop("_piece")
    )
    both = small.unionByName(pieces)
    return both.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int")))).select(
        *columns
    )


def top_n_nearest(
    pings: DataFrame,
    places: DataFrame,
    n: int = 5,
    month_rule: str = "active",
    radii: Sequence[float] | None = None,
) -> DataFrame:
    """The ``n`` closest open places of each position row, with distance and rank.

    rank = 1 + number of candidate rows of the position's group (rows equal
    in all six columns) with strictly smaller distance; ties keep equal
    ranks, so several rows can share rank 1.
    """
    stages = default_radii(n) if radii is None else radii
    ranked = ranked_nearest(pings, places, n, month_rule, stages)
    return expand_copies(ranked).select(*PING_COLUMNS, "place_id", "distance", "rank")


NEAREST_REPORT_COLUMNS = [
    "person_id",
    "place_id",
    "name",
    "description",
    "lat",
    "lon",
    "region_id",
    "month_start",
]


def nearest_places(
    pings: DataFrame,
    places: DataFrame,
    month_rule: str = "active",
    radii: Sequence[float] = NEAREST_SEARCH_RADII,
) -> DataFrame:
    """For each usable position row, every open place at the smallest distance.

    Returns the person and the place's own id, name, description, position,
    region and month. Positions without an open place give no row; ties give
    several. The search runs on narrow columns and place texts are attached
    only to the winners, by the place's coordinates (the key of a
    deduplicated catalogue).
    """
    key = ["person_id", "lat", "lon", "region_id", "month_start"]
    winners = ranked_nearest(pings, places, 1, month_rule, radii, key=key).select(
        "person_id", "_k", "place_id", "p_lat", "p_lon"
    )
    details = places.select(
        "place_id",
        F.col("lat").alias("p_lat"),
        F.col("lon").alias("p_lon"),
        "name",
        "description",
        "region_id",
        "month_start",
    )
    report = winners.join(details, ["place_id", "p_lat", "p_lon"], "inner")
    return expand_copies(cut_lineage(report)).select(
        "person_id",
        "place_id",
        "name",
        "description",
        F.col("p_lat").alias("lat"),
        F.col("p_lon").alias("lon"),
        "region_id",
        "month_start",
    )


def nearest_places_with_distance(
    pings: DataFrame,
    places: DataFrame,
    month_rule: str = "active",
    radii: Sequence[float] = NEAREST_SEARCH_RADII,
) -> DataFrame:
    """Each usable position row with its nearest open places, their names and distances.

    Columns: the position's six columns, ``place_id``, ``name`` and
    ``distance``; ties give several rows, repeated positions repeat.
    """
    winners = ranked_nearest(pings, places, 1, month_rule, radii)
    names = places.select(
        "place_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "name"
    )
    joined = winners.join(names, ["place_id", "p_lat", "p_lon"], "inner")
    return expand_copies(cut_lineage(joined)).select(*PING_COLUMNS, "place_id", "name", "distance")


def nearest_distances(
    pings: DataFrame,
    places: DataFrame,
    month_rule: str = "active",
    radii: Sequence[float] = NEAREST_SEARCH_RADII,
) -> DataFrame:
    """Each usable position row with a candidate and its smallest candidate distance."""
    key = ["region_id", "lat", "lon", "month_start"]
    winners = ranked_nearest(pings, places, 1, month_rule, radii, key=key)
    one_per_group = winners.groupBy(*key, "_k").agg(F.min("distance").alias("distance"))
    return expand_copies(cut_lineage(one_per_group)).select("region_id", "distance")


def detect_visits(
    pings: DataFrame,
    places: DataFrame,
    radius: float = 0.001,
    month_rule: str = "active",
) -> DataFrame:
    """Every (position row, open place) pair within ``radius`` degrees, inclusive.

    A position near two places visits both and repeated position rows give
    repeated visits. Columns: ``person_id``, ``place_id``, ``ts`` and the
    position's ``month_start``.
    """
    pairs = grid_pairs(usable_positions(pings), place_points(places), radius, month_rule)
    return pairs.select("person_id", "place_id", "ts", "month_start")


def label_pings(
    pings: DataFrame,
    places: DataFrame,
    radius: float = 0.001,
    month_rule: str = "active",
) -> DataFrame:
    """Every position row with each place it visits, or once with a null place.

    Rows with unusable coordinates are kept, always without a place.
    """
    require_columns(pings, PING_COLUMNS, "positions")
    rows = pings.select(*PING_COLUMNS)
    usable = usable_coordinates(F.col("lat"), F.col("lon"))
    # Rows without usable coordinates cannot match; they bypass the join so
    # their null or constant cell keys never pile up in one shuffle partition.
    pairs = grid_pairs(rows.where(usable), place_points(places), radius, month_rule, "left")
    unusable = rows.where(~F.coalesce(usable, F.lit(False))).withColumn(
        "place_id", F.lit(None).cast("long")
    )
    return pairs.select(*PING_COLUMNS, "place_id").unionByName(unusable)


def unmatched_pings(pings: DataFrame, places: DataFrame) -> DataFrame:
    """Usable position rows whose region has no place open in or after their month.

    Only the latest catalogue month per region matters, so places shrink to
    one row per region before they meet the positions.
    """
    pos = usable_positions(pings)
    latest = place_points(places).groupBy("p_region_id").agg(
        F.max("p_month_start").alias("_latest")
    )
    joined = pos.join(latest, F.col("region_id") == F.col("p_region_id"), "left")
    open_exists = F.col("_latest").isNotNull() & (F.col("_latest") >= F.col("month_start"))
    return joined.where(~open_exists).select(*PING_COLUMNS)


HEATMAP_CELL = 0.01


def visit_heatmap(
    pings: DataFrame,
    places: DataFrame,
    radius: float = 0.001,
    cell: float = HEATMAP_CELL,
) -> DataFrame:
    """Positions, visits and visitors per region, month and square map cell.

    ``lat_cell`` and ``lon_cell`` are ``floor(coordinate / cell)``. A cell
    with many positions and few visits is a place the catalogue may lack.
    Both counts are plain aggregates keyed by the cell, so each task sums
    its own rows before the shuffle.
    """
    pos = usable_positions(pings)
    keys = [
        "region_id",
        "month_start",
        cell_index(F.col("lat"), cell).alias("lat_cell"),
        cell_index(F.col("lon"), cell).alias("lon_cell"),
    ]
    key_names = ["region_id", "month_start", "lat_cell", "lon_cell"]
    positions = pos.groupBy(*keys).agg(F.count(F.lit(1)).alias("positions"))
    visits = (
        grid_pairs(pos, place_points(places), radius)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("person_id").alias("visitors"))
    )
    return positions.join(visits, key_names, "left").select(
        *key_names,
        "positions",
        F.coalesce(F.col("visits"), F.lit(0)).alias("visits"),
        F.coalesce(F.col("visitors"), F.lit(0)).alias("visitors"),
    )
