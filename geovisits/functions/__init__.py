"""Column expressions shared by the operators."""

from geovisits.functions.geo import (
    cell_index,
    cell_size,
    coordinate_fault,
    neighbour_cells,
    planar_distance,
    usable_coordinates,
)
from geovisits.functions.parsing import (
    parse_coordinate,
    parse_hour,
    parse_integer,
    parse_month,
)
from geovisits.functions.text import space_tokens

__all__ = [
    "cell_index",
    "cell_size",
    "coordinate_fault",
    "neighbour_cells",
    "parse_coordinate",
    "parse_hour",
    "parse_integer",
    "parse_month",
    "planar_distance",
    "space_tokens",
    "usable_coordinates",
]
