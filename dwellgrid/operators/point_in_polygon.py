"""Point-in-polygon spatial join."""

from functools import cache, partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Point
from dwellgrid.functions.numbers import clamp
from dwellgrid.functions.polygons import edges_cover
from dwellgrid.operators.pieces import split_by_tile, filter_valid_shapes
from dwellgrid.operators.tile_lookup import BROADCAST_LIMIT_BYTES, TileLookup
from dwellgrid.operators.tiles import tile_of

DEFAULT_TILE_SIZE = 1000.0

# Estimated memory per piece (excluding attributes), per attribute (excluding content) and per edge.
_PIECE_BYTES = 160
_ATTRIBUTE_BYTES = 16
_EDGE_BYTES = 72


class PolygonIndex:
    """A materialised spatial index of polygons split by tile, reusable across point joins.

    Each point maps to one tile, so points are never replicated and each pair is tested only once.
    A point is tested only against the few edges in its horizontal strip of the tile. The edge test
    is skipped for rectangles and for tiles that the polygon fully covers.

    ``polygons`` has ``rings`` and attribute columns that together identify a row. Unusable
    polygons cover nothing. ``tile_size`` only affects performance; about the width of a small
    polygon is best. Points and polygons must use the same planar coordinate system.
    """

    def __init__(
        self,
        polygons: DataFrame,
        tile_size: float = DEFAULT_TILE_SIZE,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self._attributes = [name for name in polygons.columns if name != "rings"]
        pieces = split_by_tile(filter_valid_shapes(polygons, tile_size), tile_size)
        attributes = F.struct(*self._attributes).alias("attributes")
        piece = F.struct("box", "size", _edges_by_strip().alias("strips"), attributes)
        items = pieces.withColumn("item", piece)
        self._lookup = TileLookup(
            items, tile_size, self._piece_bytes(), broadcast_limit
        )

    def join(
        self,
        points: DataFrame,
        x: str = "x",
        y: str = "y",
        how: Literal["inner", "left", "left_anti"] = "inner",
    ) -> DataFrame:
        """Join each point to the attributes of every polygon that covers it, boundary included.

        ``how="left"`` keeps unmatched points with null attributes; ``"left_anti"`` returns only
        the unmatched points. ``points`` is read once for every join type.
        """
        point = Point.at(x, y)
        if len(self._lookup.levels) == 1:
            joined = self._lookup.join_items(points, point, _item_covers(x, y), how)
            attribute_columns = [] if how == "left_anti" else ["item.attributes.*"]
            return joined.select(*points.columns, *attribute_columns)

        # Very wide polygons are indexed on coarser tiles, so collect matches across all levels.
        with_matches = self._lookup.with_items(
            points, point, narrow=partial(_matching_attributes, x, y)
        )
        if how == "left_anti":
            return with_matches.filter(F.size("items") == 0).select(points.columns)
        inline_fn = F.inline if how == "inner" else F.inline_outer
        return with_matches.select(*points.columns, inline_fn("items"))

    def label(
        self, points: DataFrame, attribute: str, name: str, stored: bool = False
    ) -> DataFrame:
        """Add array column ``name`` with the ``attribute`` of each polygon covering ``x``, ``y``.

        Values are distinct, sorted and non-null. Each point stays one row, so overlapping polygons
        do not inflate downstream shuffles. If ``stored`` is set, ``points`` may be read twice.
        """
        match_fn = partial(_matching_attributes, "x", "y")
        with_matches = self._lookup.with_items(
            points, Point.at("x", "y"), stored, match_fn
        )
        values = F.sort_array(
            F.array_distinct(F.array_compact(F.col("items")[attribute]))
        )
        # Wrap in a generator so that filters on the array do not repeat the point-in-polygon test.
        return with_matches.select(
            *points.columns, F.explode(F.array(values)).alias(name)
        )

    def _piece_bytes(self) -> Column:
        fixed_bytes = _PIECE_BYTES + _ATTRIBUTE_BYTES * len(self._attributes)
        content_bytes = F.octet_length(F.col("item.attributes").cast("string"))
        n_edges = F.zeroifnull(F.array_size(F.flatten("item.strips"))).cast("bigint")
        return n_edges * _EDGE_BYTES + content_bytes + fixed_bytes


def _piece_covers(piece: Column, point: Point) -> Column:
    """Check whether a piece covers a point in its tile; pieces without edges skip the edge test."""
    strips, size = piece["strips"], piece["size"]
    edges = strips[_strip_of(point.y, tile_of(point.y, size), size, F.size(strips))]
    return Box.of(piece["box"]).covers(point) & (
        strips.isNull() | edges_cover(edges, point)
    )


@cache
def _item_covers(x: str, y: str) -> Column:
    return _piece_covers(F.col("item"), Point.at(x, y))


@cache
def _matching_attributes(x: str, y: str, pieces: str) -> Column:
    return F.filter(pieces, lambda piece: _piece_covers(piece, Point.at(x, y)))[
        "attributes"
    ]


@cache
def _edges_by_strip() -> Column:
    """Bucket a piece's edges by horizontal tile strip; the strip count grows with the edge count."""
    tile_y, size = F.col("tile_y"), F.col("size")
    n_strips = F.ceil(F.sqrt(F.array_size("edges"))).cast("int")

    def get_strip_edges(strip: Column) -> Column:
        def intersects_strip(edge: Column) -> Column:
            min_strip, max_strip = (
                _strip_of(edge[y], tile_y, size, n_strips) for y in ("y1", "y2")
            )
            return strip.between(min_strip, max_strip)

        return F.filter("edges", intersects_strip)

    return F.transform(F.sequence(F.lit(0), n_strips - 1), get_strip_edges)


def _strip_of(y: Column, tile_y: Column, size: Column, n_strips: Column) -> Column:
    return clamp((y / size - tile_y) * n_strips, 0, n_strips - 1).cast("int")
