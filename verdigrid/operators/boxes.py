"""Point-in-box spatial join, implemented as an equi-join on tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.geometry import tile_index
from verdigrid.operators import skew

_MIN_EXTENT = 2.0**-9


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, distinct: bool = False
) -> DataFrame:
    """Join each ``lon``, ``lat`` to every box (``west`` .. ``north``, inclusive) that contains it.

    Each box is covered with tiles whose size is a power of eight chosen from its extent, so any
    box, from a field to a continent, needs at most 9 by 9 tiles. Each point is looked up once per
    tile size in use. With ``distinct``, duplicate rows of ``points`` count once. Skewed tiles are
    salted, so each task holds a bounded number of points.
    """
    extent = f"greatest(east - west, north - south, {_MIN_EXTENT}D)"
    boxes_with_level = boxes.filter("west <= east AND south <= north").selectExpr(
        "*", f"ceil(log2({extent}) / 3) - 1 AS tile_level"
    )
    tile_size = F.expr("pow(8, tile_level)")
    x_indices = F.sequence(tile_index("west", tile_size), tile_index("east", tile_size))
    y_indices = F.sequence(
        tile_index("south", tile_size), tile_index("north", tile_size)
    )
    stats = boxes_with_level.agg(
        F.collect_set("tile_level").alias("levels"),
        F.sum(F.size(x_indices) * F.size(y_indices)).alias("tiles"),
        *(F.min(edge).alias(edge) for edge in ("west", "south")),
        *(F.max(edge).alias(edge) for edge in ("east", "north")),
    ).first()
    tiles = boxes_with_level.withColumn("tile_x", F.explode(x_indices)).withColumn(
        "tile_y", F.explode(y_indices)
    )

    point_tiles = (
        points.filter(F.col("lon").between(stats.west, stats.east))
        .filter(F.col("lat").between(stats.south, stats.north))
        .withColumn("tile_level", F.explode(F.lit(stats.levels).cast("array<bigint>")))
        .withColumns(
            {
                "tile_x": tile_index("lon", tile_size),
                "tile_y": tile_index("lat", tile_size),
            }
        )
    )
    tile_keys = ["tile_level", "tile_x", "tile_y"]
    can_broadcast = (stats.tiles or 0) <= skew.BROADCAST_ROWS
    if can_broadcast:
        point_tiles = point_tiles.join(
            F.broadcast(tiles.select(*tile_keys)), tile_keys, "left_semi"
        )
    partitioner = skew.AdaptivePartitioner(point_tiles, tile_keys)
    point_tiles = partitioner.deal(point_tiles, *points.columns)
    if distinct:
        point_tiles = point_tiles.distinct()
    if can_broadcast:
        candidates = point_tiles.join(F.broadcast(tiles), tile_keys)
    else:
        candidates = point_tiles.join(
            partitioner.repeat(tiles).hint("merge"), partitioner.keys
        )
    matches = candidates.filter(
        "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    )
    return matches.drop(*partitioner.keys)
