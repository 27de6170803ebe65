"""Cell IDs, tiles and distances in planar lon/lat coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One kilometre of latitude and the 10 m width of a satellite pixel, in degrees.
DEGREES_PER_KM = 0.009
PIXEL_DEGREES = 0.00009

# Size of the regions used to partition growing tables: about 1,000 km per side.
REGION_DEGREES = 10
_REGION_CELLS = 200

# Pixels can be much denser than weather points or cells, so their region sizes start at 50 km.
PIXEL_REGION_DEGREES = (0.5, 2, 8, 32)

_GRID_CELL_ID = r"^cell_(0|[1-9][0-9]{0,8})_(0|[1-9][0-9]{0,8})\z"


def format_cell_id(row: Column | str, col: Column | str) -> Column:
    """Format a grid row and column as ``cell_<row>_<col>``."""
    return F.concat_ws("_", F.lit("cell"), row, col)


def parse_cell_id(cell_id: Column | str) -> tuple[Column, Column]:
    """Parse ``cell_<row>_<col>`` into row and column. Both are null for any other format."""
    row, col = (
        F.regexp_extract(cell_id, _GRID_CELL_ID, group).try_cast("int")
        for group in (1, 2)
    )
    return row, col


def tile_index(coordinate: Column | str, tile_size: Column | float) -> Column:
    """Return the index of the tile of width ``tile_size`` that contains the coordinate."""
    return F.floor(F.try_divide(coordinate, F.lit(tile_size)))


def point_region(lon: Column, lat: Column, degrees: float = REGION_DEGREES) -> Column:
    """Return the region partition key for a point."""
    return F.concat_ws(
        "_", *(F.round(coord / degrees).cast("long") for coord in (lon, lat))
    )


def cell_region(cell_id: Column | str) -> Column:
    """Return the region partition key for a cell ID. Non-grid IDs share one fallback region."""
    row, col = (
        tile_index(grid_index, _REGION_CELLS) for grid_index in parse_cell_id(cell_id)
    )
    return F.coalesce(F.concat(row, F.lit("_"), col), F.lit("elsewhere"))


def distance(delta_lon: Column, delta_lat: Column) -> Column:
    """Return the Euclidean distance in degrees."""
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def bounding_box(lon: str = "lon", lat: str = "lat") -> list[Column]:
    """Return aggregate expressions for a group's west, east, south and north bounds."""
    return [
        F.min(lon).alias("west"),
        F.max(lon).alias("east"),
        F.min(lat).alias("south"),
        F.max(lat).alias("north"),
    ]
