"""Column expressions for planar geometry on raw degrees.

Distances are Euclidean on latitude and longitude degrees, the way the
jobs compare places within one city: close enough to flat that the map is
treated as an x-y plane. Nothing wraps at 180 degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid cells are a hair larger than the search radius so that rounding in
# lat / cell never moves a point within the radius two cells away.
CELL_MARGIN = 1.001

# The 3x3 block of cells around a cell, as (row, column) offsets.
NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """sqrt(dlat^2 + dlon^2) in degrees; products, not pow or hypot, for exact repeatability."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def usable_coordinates(lat: Column, lon: Column) -> Column:
    """True where both coordinates are present and are numbers."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def cell_size(radius: float) -> float:
    """Grid cell edge for a search radius; a zero radius still needs positive cells."""
    if radius < 0:
        raise ValueError(f"radius must not be negative, got {radius}")
    return max(radius, 1e-9) * CELL_MARGIN


def cell_index(coord: Column, size: float) -> Column:
    """Index of the grid cell holding a coordinate."""
    return F.floor(coord / F.lit(size)).cast("long")


def neighbour_cells(size: float, lat: Column, lon: Column) -> Column:
    """Array of the nine (cx, cy) cells around a point, for exploding one join side."""
    cx = cell_index(lat, size)
    cy = cell_index(lon, size)
    return F.array(
        *[
            F.struct((cx + F.lit(dx)).alias("cx"), (cy + F.lit(dy)).alias("cy"))
            for dx, dy in NEIGHBOUR_OFFSETS
        ]
    )


def coordinate_fault(lat: Column, lon: Column) -> Column:
    """First fault of a coordinate pair: null, nan, range or zero; null if usable."""
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("range"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
    )
