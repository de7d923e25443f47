"""Column expressions for polygons stored as arrays of rings, each an array of ``struct<x, y>``.

Rings are implicitly closed and winding order is ignored. Containment follows the even-odd rule: a
polygon covers points on any ring or inside an odd number of rings. This handles holes, islands and
disjoint parts uniformly.

Functions that operate on a whole polygon take its column name. Their large expressions are cached
because building one takes hundreds of JVM calls.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName
from dwellgrid.functions.geometry import Box, Edge, Point
from dwellgrid.functions.numbers import is_finite


def from_wkt(wkt: ColumnOrName) -> Column:
    """Parse a WKT polygon or multipolygon into rings; unparseable coordinates become null."""

    def parse_vertex(pair: Column) -> Column:
        coords = F.regexp_extract_all(pair, F.lit(r"(\S+)"))
        x, y = (F.get(coords, i).try_cast("double") for i in (0, 1))
        return F.struct(x.alias("x"), y.alias("y"))

    rings = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"))
    return F.transform(
        rings, lambda ring: F.transform(F.split(ring, ","), parse_vertex)
    )


def point_wkt(x_col: str, y_col: str) -> Column:
    """Format two coordinate columns as a WKT point."""
    return F.concat(
        F.lit("POINT ("), F.col(x_col), F.lit(" "), F.col(y_col), F.lit(")")
    )


@cache
def to_wkt(rings: str) -> Column:
    """Serialise a polygon as a WKT multipolygon with closed rings; null if it fails ``is_usable``.

    A ring whose first vertex is strictly inside an odd number of other rings is a hole in the
    innermost enclosing shell. Every other ring is a shell. Coordinates round-trip exactly.
    """

    def format_list(items: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(items, ", "), F.lit(")"))

    def build_ring_info(ring: Column, idx: Column) -> Column:
        def index_if_enclosing(other: Column, i: Column) -> Column:
            return F.when(
                (i != idx) & _is_inside(_ring_edges(other), Point.of(ring[0])), i
            )

        is_open = (ring[0] != F.element_at(ring, -1)) | (F.size(ring) < 4)
        closed_ring = F.when(is_open, F.array_append(ring, ring[0])).otherwise(ring)
        ring_wkt = format_list(
            F.transform(closed_ring, lambda v: F.concat_ws(" ", v["x"], v["y"]))
        )
        enclosing_indices = F.array_compact(F.transform(rings, index_if_enclosing))
        return F.struct(ring_wkt.alias("text"), enclosing_indices.alias("around"))

    def format_parts(ring_infos: Column) -> Column:
        def assign_shell(ring: Column, idx: Column) -> Column:
            def shell_candidate(i: Column) -> Column:
                depth = F.size(ring_infos[i]["around"])
                return F.when(depth % 2 == 0, F.struct(depth, i.alias("number")))

            # If rings cross, a hole may have no enclosing shell, so it is treated as a shell.
            innermost = F.array_max(F.transform(ring["around"], shell_candidate))[
                "number"
            ]
            shell = F.coalesce(F.when(F.size(ring["around"]) % 2 == 1, innermost), idx)
            return F.struct(
                shell, (shell != idx).alias("is_hole"), ring["text"].alias("text")
            )

        def delimit(ring: Column, position: Column) -> Column:
            separator = (
                F.when(position == 0, "").when(ring["is_hole"], ", ").otherwise("), (")
            )
            return F.concat(separator, ring["text"])

        return F.array_join(
            F.transform(F.sort_array(F.transform(ring_infos, assign_shell)), delimit),
            "",
        )

    # Bind the ring info through a single-element array so that it is evaluated only once.
    parts = F.transform(F.array(F.transform(rings, build_ring_info)), format_parts)[0]
    return F.when(
        is_usable(rings), F.concat(F.lit("MULTIPOLYGON (("), parts, F.lit("))"))
    )


def count_wkt_parts(wkt_col: str) -> tuple[Column, Column]:
    """Count the parts (``n_pieces``) and holes (``n_holes``) of a WKT multipolygon."""
    n_parts = F.regexp_count(wkt_col, F.lit(r"\(\s*\(\s*[^\s(]"))
    n_rings = F.regexp_count(wkt_col, F.lit(r"\(\s*[^\s(]"))
    return n_parts.alias("n_pieces"), (n_rings - n_parts).alias("n_holes")


@cache
def is_usable(rings: str, min_vertices: int = 3) -> Column:
    """Check whether a polygon has rings, each with enough vertices, all non-null and finite."""

    def is_valid_ring(ring: Column) -> Column:
        all_finite = F.forall(ring, lambda v: is_finite(v["x"]) & is_finite(v["y"]))
        return (F.size(ring) >= min_vertices) & all_finite

    return F.coalesce(
        (F.size(rings) > 0) & F.forall(rings, is_valid_ring), F.lit(False)
    )


def is_closed(rings: str) -> Column:
    """Check whether every ring of a usable polygon ends with its first vertex."""
    return F.forall(rings, lambda ring: ring[0] == F.element_at(ring, -1))


@cache
def is_rectangle(rings: str) -> Column:
    """Check whether a usable polygon is one axis-aligned rectangle, equal to its bounding box."""
    ring = F.get(rings, 0)
    n_vertices = F.size(ring)
    has_four_corners = (n_vertices == 4) | (
        (n_vertices == 5) & (F.get(ring, 4) == F.get(ring, 0))
    )
    a, b, c, d = (Point.of(F.get(ring, i)) for i in range(4))
    starts_vertical = (a.x == b.x) & (b.y == c.y) & (c.x == d.x) & (d.y == a.y)
    starts_horizontal = (a.y == b.y) & (b.x == c.x) & (c.y == d.y) & (d.x == a.x)
    return (
        (F.size(rings) == 1) & has_four_corners & (starts_vertical | starts_horizontal)
    )


@cache
def bounding_box(rings: str) -> Column:
    """Return a polygon's bounding box as a struct."""
    vertices = F.flatten(rings)
    return Box.around_arrays(vertices["x"], vertices["y"]).struct()


@cache
def polygon_edges(rings: str) -> Column:
    """Return all edges of a polygon, ordered by ring and then by position within the ring."""
    return F.flatten(F.transform(rings, _ring_edges))


def path_edges(path: Column) -> Column:
    """Return the edges between consecutive vertices of an open polyline, in order."""
    n_edges = F.greatest(F.size(path) - 1, F.lit(0))
    return F.zip_with(
        F.slice(path, 1, n_edges), F.slice(path, 2, n_edges), _orient_edge_upward
    )


def perimeter(rings: str) -> Column:
    """Return the total length of a polygon's rings."""
    return _array_sum(
        F.transform(polygon_edges(rings), lambda e: Point.distance(*Edge.of(e).ends()))
    )


def polygon_area(rings: str) -> Column:
    """Sum the ring areas, subtracting holes (rings starting inside an odd number of others)."""

    def signed_area(ring: Column) -> Column:
        start = Point.of(ring[0])
        enclosing_rings = F.filter(
            rings, lambda other: _is_inside(_ring_edges(other), start)
        )
        is_hole = (F.size(rings) > 1) & (F.size(enclosing_rings) % 2 == 1)
        return F.when(is_hole, -1).otherwise(1) * _ring_area(ring)

    return _array_sum(F.transform(rings, signed_area))


def edges_cover(edges: ColumnOrName, point: Point) -> Column:
    """Check whether a point is on an edge or enclosed by the edges under the even-odd rule."""
    return F.coalesce(_is_inside(edges, point), F.lit(True))


def _is_inside(edges: ColumnOrName, point: Point) -> Column:
    """Run a ray-casting point-in-polygon test; return null for a point on an edge."""
    crossings = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + Edge.of(e).ray_crossings(point)
    )
    return crossings % 2 == 1


def _next_vertices(ring: Column) -> Column:
    return F.array_append(F.slice(ring, 2, F.size(ring)), ring[0])


def _orient_edge_upward(vertex: Column, successor: Column) -> Column:
    a, b = Point.of(vertex), Point.of(successor)
    is_upward = (a.y < b.y) | ((a.y == b.y) & (a.x <= b.x))
    return F.when(is_upward, Edge(*a, *b).struct()).otherwise(Edge(*b, *a).struct())


def _ring_edges(ring: Column) -> Column:
    return F.zip_with(ring, _next_vertices(ring), _orient_edge_upward)


def _ring_area(ring: Column) -> Column:
    """Compute the absolute shoelace area relative to the first vertex to avoid precision loss."""
    origin = Point.of(ring[0])
    cross_products = F.zip_with(
        ring,
        _next_vertices(ring),
        lambda a, b: Edge(*origin, *Point.of(a)).side(Point.of(b)),
    )
    return F.abs(_array_sum(cross_products)) / 2


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
