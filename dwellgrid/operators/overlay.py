"""Overlay of two polygon layers, each a DataFrame of ID columns and ``rings``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Edge
from dwellgrid.functions.numbers import clamp, sum_if, zero_below
from dwellgrid.functions.polygons import is_usable
from dwellgrid.operators import tiles
from dwellgrid.operators.partitioning import salted_join
from dwellgrid.operators.pieces import split_by_tile, filter_valid_shapes
from dwellgrid.operators.point_in_polygon import DEFAULT_TILE_SIZE, PolygonIndex
from dwellgrid.operators.proximity import (
    choose_tile_size,
    join_intersecting_boxes,
    chunk_polygon_outlines,
)
from dwellgrid.sources.scratch import materialise

# Slivers narrower than this, in the layers' unit, are rounding artefacts and count as zero area.
_MIN_THICKNESS = 1e-7

# Composite key identifying one tile of one subject.
_SUBJECT_TILE_KEY = ["subject", "size", *tiles.TILE_KEY]

# Approximate maximum number of slabs or non-vertical edges per salt in joins on a subject tile.
_ROWS_PER_SALT = 500


def find_intersecting_pairs(
    left: DataFrame, right: DataFrame, tile_size: float = DEFAULT_TILE_SIZE
) -> DataFrame:
    """Return the IDs of all polygon pairs that share at least one point.

    Either their outlines intersect, or one contains a whole ring of the other, which is detected
    by testing the ring's first vertex. Outlines are joined as edge chunks, never as whole polygons.
    """
    id_columns = [
        name for df in (left, right) for name in df.columns if name != "rings"
    ]

    def find_contained_rings(inner: DataFrame, outer: DataFrame) -> DataFrame:
        first_vertices = F.inline(F.transform("rings", lambda ring: ring[0]))
        points = (
            inner.filter(is_usable("rings")).select("*", first_vertices).drop("rings")
        )
        return PolygonIndex(outer, tile_size).join(points).select(id_columns)

    left_edge = Edge.of("one")
    right_box = Box.of("other_box")
    left_chunks = chunk_polygon_outlines(left)
    right_chunks = chunk_polygon_outlines(right)
    chunk_tile_size = choose_tile_size(tile_size, left_chunks, right_chunks)
    right_chunks = right_chunks.withColumnsRenamed(
        {"edges": "others", "box": "other_box"}
    )
    outline_pairs = (
        join_intersecting_boxes(
            left_chunks, right_chunks, Box.of("box"), right_box, chunk_tile_size
        )
        .withColumn("one", F.explode("edges"))
        .filter(left_edge.box().meets(right_box))
        .withColumn("other", F.explode("others"))
        .filter(left_edge.meets(Edge.of("other")))
        .select(id_columns)
    )
    return (
        outline_pairs.union(find_contained_rings(left, right))
        .union(find_contained_rings(right, left))
        .distinct()
    )


def covered_area(
    subjects: DataFrame, covers: DataFrame, tile_size: float = DEFAULT_TILE_SIZE / 2
) -> DataFrame:
    """Compute, per ``subject``, its ``area`` and the ``covered_area`` under at least one ``cover``.

    Zero-area subjects may be omitted. Each subject tile is split into horizontal slabs at every y
    where an edge ends or crosses another. Within a slab all shapes are trapezoids, so a single
    scanline through its middle gives the exact area.
    """
    edges = materialise(_edges_by_subject_tile(subjects, covers, tile_size))
    tile = _tile_box()
    crossings = (
        salted_join(
            materialise(_compute_slabs(edges)), edges, _SUBJECT_TILE_KEY, _ROWS_PER_SALT
        )
        .filter("edge.y1 <= middle AND middle < edge.y2")
        .withColumn(
            "x", clamp(Edge.of("edge").x_at(F.col("middle")), tile.min_x, tile.max_x)
        )
    )

    # Even-odd rule: scanning right to left, crossings alternately enter and exit a polygon.
    scanline_key = [*_SUBJECT_TILE_KEY, "middle", "height"]
    crossing_number = F.row_number().over(
        Window.partitionBy(*scanline_key, "cover").orderBy(F.desc("x"))
    )
    scanline_window = Window.partitionBy(*scanline_key).orderBy(F.desc("x"))
    running_window = scanline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = (
        crossings.withColumn("step", F.when(crossing_number % 2 == 1, 1).otherwise(-1))
        .withColumns(
            {
                "width": F.col("x")
                - F.coalesce(F.lead("x").over(scanline_window), tile.min_x),
                "in_subject": sum_if(F.isnull("cover"), "step").over(running_window)
                > 0,
                "in_cover": sum_if(F.isnotnull("cover"), "step").over(running_window)
                > 0,
            }
        )
        .filter("in_subject")
    )
    area = F.col("height") * zero_below("width", _MIN_THICKNESS)
    return intervals.groupBy("subject").agg(
        F.sum(area).alias("area"), sum_if(F.col("in_cover"), area).alias("covered_area")
    )


def _tile_box() -> Box:
    tile_x = F.col("tile_x")
    tile_y = F.col("tile_y")
    size = F.col("size")
    return Box(tile_x * size, tile_y * size, (tile_x + 1) * size, (tile_y + 1) * size)


def _edges_by_subject_tile(
    subjects: DataFrame, covers: DataFrame, tile_size: float
) -> DataFrame:
    """Return the subject edges (null ``cover``) and cover edges for each subject tile."""
    tile, box = _tile_box(), Box.of("box")
    subject_tiles = materialise(
        split_by_tile(filter_valid_shapes(subjects, tile_size), tile_size)
    )

    # A cover's piece on a coarse tile is also valid for every finer tile nested inside it.
    probes, cover_shapes = tiles.pair_levels(
        subject_tiles.select(*_SUBJECT_TILE_KEY, "level"),
        filter_valid_shapes(covers, tile_size),
    )
    midpoint = tile.midpoint()
    coarse_size = tiles.tile_size_at("level", tile_size)
    coarse_tile = {
        "coarse_x": tiles.tile_of(midpoint.x, coarse_size),
        "coarse_y": tiles.tile_of(midpoint.y, coarse_size),
    }
    cover_pieces = (
        split_by_tile(cover_shapes, tile_size)
        .withColumnsRenamed({"tile_x": "coarse_x", "tile_y": "coarse_y"})
        .drop("level", "size")
    )
    matched_covers = (
        probes.withColumns(coarse_tile)
        .join(cover_pieces.hint("merge"), [*coarse_tile, *tiles.LEVEL_PAIR])
        .filter((box.max_x > tile.min_x) & (box.max_y > tile.min_y))
    )
    box_sides = F.array(
        *(Edge(x, box.min_y, x, box.max_y).struct() for x in (box.min_x, box.max_x))
    )
    return (
        matched_covers.unionByName(subject_tiles, allowMissingColumns=True)
        .select(
            *_SUBJECT_TILE_KEY,
            "cover",
            F.explode(F.coalesce("edges", box_sides)).alias("edge")
        )
        .filter("edge.y1 < edge.y2")
    )


def _compute_slabs(edges: DataFrame) -> DataFrame:
    """Compute the ``middle`` and ``height`` of the horizontal slabs in each subject tile."""
    tile = _tile_box()
    edge = Edge.of("edge")
    other = Edge.of("other")
    tile_exit_ys = [
        clamp(
            edge.crossing_height(Edge(x, tile.min_y, x, tile.max_y)), edge.y1, edge.y2
        )
        for x in (tile.min_x, tile.max_x)
    ]
    endpoints = edges.select(
        *_SUBJECT_TILE_KEY,
        F.explode(F.array(edge.y1, edge.y2, *tile_exit_ys)).alias("y")
    )
    other_edges = edges.select(*_SUBJECT_TILE_KEY, F.col("edge").alias("other"))
    # Vertical edges cannot cross each other, so rectangles are never paired, however many overlap.
    crossings = (
        salted_join(
            edges.filter(edge.x1 != edge.x2),
            other_edges,
            _SUBJECT_TILE_KEY,
            _ROWS_PER_SALT,
        )
        .filter(((edge.y1 <= other.y1) | (other.x1 == other.x2)) & (other.y1 < edge.y2))
        .filter(edge.meets(other))
        .select(*_SUBJECT_TILE_KEY, edge.crossing_height(other).alias("y"))
    )
    y, height = F.col("y"), F.col("height")
    return (
        endpoints.union(crossings)
        .withColumn("y", clamp(y, tile.min_y, tile.max_y))
        .distinct()
        .withColumn(
            "height",
            F.lead(y).over(Window.partitionBy(*_SUBJECT_TILE_KEY).orderBy(y)) - y,
        )
        .filter(height > 0)
        .select(*_SUBJECT_TILE_KEY, (y + height / 2).alias("middle"), height)
    )
