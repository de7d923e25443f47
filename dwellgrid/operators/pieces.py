"""Split polygons along the tile grid so that joins never process a whole large polygon.

A piece represents a polygon within one tile. Its ``edges`` are null if the polygon covers the whole
intersection of the tile and its ``box``. Otherwise they are the edges touching the tile, plus
vertical proxy edges just right of it that replace the outline further right. Ray casting against
these few edges from any point in the tile gives the same result as against the entire polygon.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Edge
from dwellgrid.functions.numbers import clamp
from dwellgrid.functions.polygons import (
    bounding_box,
    is_rectangle,
    is_usable,
    polygon_edges,
)
from dwellgrid.operators.partitioning import repartition_rows
from dwellgrid.operators.tiles import (
    explode_box,
    level_of,
    tile_size_at,
    tile_of,
    tile_range,
)

# Edges are padded by this fraction of a tile so that no tile they touch is missed due to rounding.
_MARGIN = 1e-6


def filter_valid_shapes(polygons: DataFrame, tile_size: float) -> DataFrame:
    """Keep rows whose ``rings`` form a usable polygon, adding its bounding ``box`` and ``level``."""
    valid_shapes = polygons.filter(is_usable("rings")).withColumn(
        "box", bounding_box("rings")
    )
    return valid_shapes.withColumn("level", level_of(Box.of("box"), tile_size))


def split_by_tile(shapes: DataFrame, tile_size: float) -> DataFrame:
    """Split each shape from ``filter_valid_shapes`` into one piece per tile it intersects.

    A piece has the shape's columns except ``rings``, plus its tile, the tile's ``size`` and its
    ``edges``. Rectangles, which include most grid cells, need no edges. ``shapes`` is read twice.
    """
    sized_shapes = shapes.withColumn("size", tile_size_at("level", tile_size))
    rectangles = sized_shapes.filter(is_rectangle("rings")).drop("rings")
    non_rectangles = repartition_rows(sized_shapes.filter(~is_rectangle("rings")))
    return _split_outlines_by_tile(non_rectangles).unionByName(
        explode_box(rectangles, Box.of("box"), F.col("size")), allowMissingColumns=True
    )


def _split_outlines_by_tile(shapes: DataFrame) -> DataFrame:
    """Split outlines by tile row first, so that each tile scans only the edges in its own row."""
    tile_ys = tile_range("box.min_y", "box.max_y", F.col("size"))
    tile_xs = F.sequence(F.array_min("spans.first_x"), F.array_max("spans.last_x"))
    return (
        shapes.withColumn("outline", polygon_edges("rings"))
        .withColumn("tile_y", F.explode(tile_ys))
        .withColumn("spans", _spans_in_row())
        .withColumn("tile_x", F.explode(tile_xs))
        .select("*", F.inline(F.array(_classify_tile_edges())))
        .filter("size(touching) > 0 OR is_odd")
        .withColumn("edges", _with_proxy_edges())
        .drop("rings", "outline", "spans", "touching", "is_odd")
    )


@cache
def _spans_in_row() -> Column:
    """Return the edges in the tile row, each with the first and last tile it touches in that row."""
    size, tile_y = F.col("size"), F.col("tile_y")

    def intersects_row(edge_struct: Column) -> Column:
        return tile_y.between(
            tile_of(edge_struct["y1"], size), tile_of(edge_struct["y2"], size)
        )

    def to_span(edge_struct: Column) -> Column:
        edge = Edge.of(edge_struct)
        box = edge.box()
        entry_x = F.coalesce(
            edge.x_at(F.greatest(edge.y1, (tile_y - _MARGIN) * size)), edge.x1
        )
        exit_x = F.coalesce(
            edge.x_at(F.least(edge.y2, (tile_y + 1 + _MARGIN) * size)), edge.x2
        )
        min_x = clamp(F.least(entry_x, exit_x) - _MARGIN * size, box.min_x, box.max_x)
        max_x = clamp(
            F.greatest(entry_x, exit_x) + _MARGIN * size, box.min_x, box.max_x
        )
        return F.struct(
            edge_struct.alias("edge"),
            tile_of(min_x, size).alias("first_x"),
            tile_of(max_x, size).alias("last_x"),
            (tile_of(edge.y2, size) > tile_y).alias("passes_top"),
        )

    return F.transform(F.filter("outline", intersects_row), to_span)


@cache
def _classify_tile_edges() -> Column:
    """Return the ``touching`` edges and the parity of edges crossing the row's top further right."""
    tile_x = F.col("tile_x")
    touching = F.filter(
        "spans", lambda span: tile_x.between(span["first_x"], span["last_x"])
    )
    right_crossings = F.filter(
        "spans", lambda span: span["passes_top"] & (span["first_x"] > tile_x)
    )
    return F.struct(
        touching["edge"].alias("touching"),
        (F.size(right_crossings) % 2 == 1).alias("is_odd"),
    )


@cache
def _with_proxy_edges() -> Column:
    """Return the touching edges plus proxy edges, or null if no edge touches the tile.

    For edges further right, only the ray-crossing parity matters. It is known at the top of the
    tile and, moving down, flips at each y where a touching edge ends to the right of the tile.
    """
    size = F.col("size")
    tile_x = F.col("tile_x")
    tile_y = F.col("tile_y")

    def get_right_endpoint_ys(x: str, y: str) -> Column:
        def is_right_of_tile(edge: Column) -> Column:
            return (tile_of(edge[x], size) > tile_x) & (
                tile_of(edge[y], size) == tile_y
            )

        return F.filter("touching", is_right_of_tile)[y]

    proxy_x = (tile_x + 2) * size
    y_below = (tile_y - 1) * size
    y_above = (tile_y + 2) * size
    top_flip = F.array_repeat(y_above, F.col("is_odd").cast("int"))
    parity_flips = F.concat(
        get_right_endpoint_ys("x1", "y1"), get_right_endpoint_ys("x2", "y2"), top_flip
    )
    proxy_edges = F.transform(
        parity_flips, lambda y: Edge(proxy_x, y_below, proxy_x, y).struct()
    )
    return F.when(F.size("touching") > 0, F.concat("touching", proxy_edges))
