"""Planar proximity joins, implemented as equi-joins on tiles with salting for skewed tiles.

Both sides of a join are read more than once and must not share column names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Point
from dwellgrid.functions.polygons import is_usable, polygon_edges
from dwellgrid.operators import tiles
from dwellgrid.operators.partitioning import salted_join, repartition_rows
from dwellgrid.sources.scratch import materialise

# The search radius is scaled by this factor so that no candidate is missed due to rounding.
TOLERANCE_FACTOR = 1 + 1e-9

# Outlines are searched in chunks of this many edges.
EDGES_PER_CHUNK = 16

# Ratio of tile size to chunk width at which most chunks fit in a single tile.
_CHUNKS_PER_TILE = 4


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    left_point: tuple[str, str],
    right_point: tuple[str, str],
    radius: float,
    tile_size: float | None = None,
) -> DataFrame:
    """Join rows whose points are at most ``radius`` apart, adding ``squared_distance``.

    Each left row is replicated to nearby tiles (nine by default), so put the smaller table on the
    left. A ``tile_size`` larger than the radius reduces replication but compares more pairs.
    """
    centre = Point.at(*left_point)
    size = tile_size or radius
    replicated_left = tiles.explode_box(
        left, Box.around(centre, radius * TOLERANCE_FACTOR), size
    )
    return (
        salted_join(
            tiles.with_tile(right, *right_point, size), replicated_left, tiles.TILE_KEY
        )
        .withColumn("squared_distance", centre.squared_distance(Point.at(*right_point)))
        .filter(F.col("squared_distance") <= radius * radius)
        .drop(*tiles.TILE_KEY)
    )


def join_intersecting_boxes(
    left: DataFrame, right: DataFrame, left_box: Box, right_box: Box, tile_size: float
) -> DataFrame:
    """Join rows whose bounding boxes share at least one point.

    To deduplicate without another shuffle, a pair is kept only in the tile containing the overlap's
    lower-left corner: at least one box starts in that tile's column and at least one in its row.
    """
    left, right = tiles.pair_levels(
        left.withColumn("level", tiles.level_of(left_box, tile_size)),
        right.withColumn("level", tiles.level_of(right_box, tile_size)),
    )
    size = tiles.tile_size_at("level", tile_size)
    keys = tiles.TILE_KEY + tiles.LEVEL_PAIR

    def explode_to_tiles(df: DataFrame, box: Box, flags_column: str) -> DataFrame:
        start_flags = F.struct(
            (F.col("tile_x") == tiles.tile_of(box.min_x, size)).alias("x"),
            (F.col("tile_y") == tiles.tile_of(box.min_y, size)).alias("y"),
        )
        return (
            tiles.explode_box(df, box, size)
            .withColumn(flags_column, start_flags)
            .drop("level")
        )

    pairs = salted_join(
        explode_to_tiles(left, left_box, "left_starts"),
        explode_to_tiles(right, right_box, "right_starts"),
        keys,
    )
    return (
        pairs.filter(
            "(left_starts.x OR right_starts.x) AND (left_starts.y OR right_starts.y)"
        )
        .filter(left_box.meets(right_box))
        .drop(*keys, "left_starts", "right_starts")
    )


def choose_tile_size(min_size: float, *layers: DataFrame) -> float:
    """Choose a tile size at which few chunks of the finest layer are replicated across tiles."""
    box = Box.of("box")
    width = F.greatest(box.max_x - box.min_x, box.max_y - box.min_y) * _CHUNKS_PER_TILE
    median_width = F.percentile_approx(
        F.when(tiles.level_of(box, min_size) == 0, width), 0.5, accuracy=100
    )
    return max(
        min_size,
        min(chunks.agg(median_width).first()[0] or min_size for chunks in layers),
    )


def chunk_polygon_outlines(polygons: DataFrame) -> DataFrame:
    """Split the outlines of usable polygons into edge chunks."""
    valid_polygons = repartition_rows(polygons.filter(is_usable("rings")))
    return split_into_edge_chunks(
        valid_polygons.withColumn("outline", polygon_edges("rings")).drop("rings")
    )


def split_into_edge_chunks(shapes: DataFrame) -> DataFrame:
    """Split each ``outline`` into rows holding a chunk of consecutive ``edges`` and their ``box``.

    There are far fewer chunks than edges, and their boxes are much tighter than a whole shape's.
    """
    starts = F.sequence(F.lit(1), F.size("outline"), F.lit(EDGES_PER_CHUNK))
    chunks = F.transform(
        starts, lambda start: F.slice("outline", start, EDGES_PER_CHUNK)
    )
    box = Box.around_arrays(
        F.concat("edges.x1", "edges.x2"), F.concat("edges.y1", "edges.y2")
    )
    chunked_shapes = shapes.withColumn("edges", F.explode(chunks))
    return materialise(chunked_shapes.withColumn("box", box.struct()).drop("outline"))
