"""Planar geometry primitives: points, bounding boxes and edges.

Each class wraps a geometry's coordinate columns and builds expressions on them. In a DataFrame, a
geometry is a struct with the same field names; ``of`` unpacks it and ``struct`` packs it.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column
from dwellgrid.functions.numbers import clamp


class Point(NamedTuple):
    """A 2D point."""

    x: Column
    y: Column

    @classmethod
    def at(cls, x_col: str, y_col: str) -> "Point":
        """Create a point from two coordinate column names."""
        return cls(F.col(x_col), F.col(y_col))

    @classmethod
    def of(cls, struct: ColumnOrName) -> "Point":
        return cls(*_unpack_struct(struct, cls._fields))

    def squared_distance(self, other: "Point") -> Column:
        dx, dy = other.x - self.x, other.y - self.y
        return dx * dx + dy * dy

    def distance(self, other: "Point") -> Column:
        return F.sqrt(self.squared_distance(other))


class Box(NamedTuple):
    """An axis-aligned rectangle, including its boundary."""

    min_x: Column
    min_y: Column
    max_x: Column
    max_y: Column

    @classmethod
    def of(cls, struct: ColumnOrName) -> "Box":
        return cls(*_unpack_struct(struct, cls._fields))

    @classmethod
    def around(cls, point: Point, radius: Column | float) -> "Box":
        """Create a square extending ``radius`` from a point in all four directions."""
        return cls(
            point.x - radius, point.y - radius, point.x + radius, point.y + radius
        )

    @classmethod
    def around_group(cls, x: ColumnOrName, y: ColumnOrName) -> "Box":
        """Aggregate a group's points into a bounding box."""
        return cls(F.min(x), F.min(y), F.max(x), F.max(y))

    @classmethod
    def around_arrays(cls, xs: Column, ys: Column) -> "Box":
        """Return the bounding box of the given coordinate arrays."""
        return cls(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))

    def struct(self) -> Column:
        return _pack_struct(self._asdict())

    def midpoint(self) -> Point:
        return Point((self.min_x + self.max_x) / 2, (self.min_y + self.max_y) / 2)

    def covers(self, point: Point) -> Column:
        return point.x.between(self.min_x, self.max_x) & point.y.between(
            self.min_y, self.max_y
        )

    def meets(self, other: "Box") -> Column:
        """Check whether the boxes intersect or touch."""
        overlaps_x = (self.min_x <= other.max_x) & (other.min_x <= self.max_x)
        return overlaps_x & (self.min_y <= other.max_y) & (other.min_y <= self.max_y)

    def squared_gap(self, other: "Box | Point") -> Column:
        """Return the minimum squared distance to another box or point."""
        other = Box(*other, *other) if isinstance(other, Point) else other
        dx = F.greatest(self.min_x - other.max_x, other.min_x - self.max_x, F.lit(0.0))
        dy = F.greatest(self.min_y - other.max_y, other.min_y - self.max_y, F.lit(0.0))
        return dx * dx + dy * dy


class Edge(NamedTuple):
    """A line segment directed from its lower endpoint to its upper endpoint.

    This canonical orientation makes floating-point rounding independent of ring winding order.
    """

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, struct: ColumnOrName) -> "Edge":
        return cls(*_unpack_struct(struct, cls._fields))

    def struct(self) -> Column:
        return _pack_struct(self._asdict())

    def ends(self) -> tuple[Point, Point]:
        return Point(self.x1, self.y1), Point(self.x2, self.y2)

    def box(self) -> Box:
        return Box(
            F.least(self.x1, self.x2), self.y1, F.greatest(self.x1, self.x2), self.y2
        )

    def side(self, point: Point) -> Column:
        """Return the cross product: > 0 if the point is to the left, < 0 right, 0 if collinear."""
        return (self.x2 - self.x1) * (point.y - self.y1) - (self.y2 - self.y1) * (
            point.x - self.x1
        )

    def x_at(self, y: Column) -> Column:
        """Return the x coordinate of the edge's line at ``y``, or null for a horizontal edge."""
        return self.x1 + (self.x2 - self.x1) * F.try_divide(
            y - self.y1, self.y2 - self.y1
        )

    def meets(self, other: "Edge") -> Column:
        """Check whether the edges intersect or touch."""
        return (
            self.box().meets(other.box()) & self._reaches(other) & other._reaches(self)
        )

    def crossing_height(self, other: "Edge") -> Column:
        """Return the y coordinate where the edges' lines intersect, or null if parallel."""
        start_side, end_side = map(other.side, self.ends())
        return self.y1 + (self.y2 - self.y1) * F.try_divide(
            start_side, start_side - end_side
        )

    def at_share(self, t: Column) -> Point:
        """The point that lies this share of the way along the edge."""
        return Point(
            self.x1 + t * (self.x2 - self.x1), self.y1 + t * (self.y2 - self.y1)
        )

    def nearest_share(self, point: Point) -> Column:
        """How far along the edge, from 0 to 1, it comes nearest to a point."""
        dx, dy = self.x2 - self.x1, self.y2 - self.y1
        dot_product = (point.x - self.x1) * dx + (point.y - self.y1) * dy
        return clamp(F.try_divide(dot_product, dx * dx + dy * dy), 0.0, 1.0)

    def distance(self, point: Point) -> Column:
        """Return the minimum distance from a point to the edge."""
        t = self.nearest_share(point)
        offset = Point(point.x - self.x1, point.y - self.y1)
        return offset.distance(Point(t * (self.x2 - self.x1), t * (self.y2 - self.y1)))

    def ray_crossings(self, point: Point) -> Column:
        """Return 1 if a ray cast rightward from the point crosses the edge, otherwise 0.

        Returns null if the point is on the edge. The upper endpoint is excluded from crossings to
        avoid double-counting a ray that passes through a vertex.
        """
        side, box = self.side(point), self.box()
        return (
            F.when((point.y < self.y1) | (point.y > self.y2) | (point.x > box.max_x), 0)
            .when((point.x < box.min_x) | (side > 0), (point.y < self.y2).cast("int"))
            .when(side < 0, 0)
        )

    def _reaches(self, other: "Edge") -> Column:
        start_sign, end_sign = (F.signum(other.side(point)) for point in self.ends())
        return start_sign * end_sign <= 0


def _unpack_struct(struct: ColumnOrName, field_names: tuple[str, ...]) -> list[Column]:
    struct = as_column(struct)
    return [struct[name] for name in field_names]


def _pack_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
