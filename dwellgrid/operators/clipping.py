"""Clip line segments against polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Edge, Point
from dwellgrid.functions.numbers import clamp
from dwellgrid.operators.point_in_polygon import DEFAULT_TILE_SIZE, PolygonIndex
from dwellgrid.operators.proximity import (
    join_intersecting_boxes,
    chunk_polygon_outlines,
)
from dwellgrid.sources.scratch import materialise


def covered_parts(edges: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the parts of each ``edge`` covered by any polygon, as fractions ``low`` to ``high``.

    Both inputs are read multiple times and must be deduplicated, and edges must have non-zero
    length. Each edge is split wherever it intersects a polygon outline. Every part then lies fully
    inside or outside each polygon, so a point-in-polygon test on its midpoint is enough, unless it
    lies on the outline. The parts of an edge never overlap.
    """
    line = Edge.of("edge")
    polygon_edge = Edge.of("side")
    edge_chunks = chunk_polygon_outlines(polygons).select("edges", "box")
    candidates = join_intersecting_boxes(
        edges, edge_chunks, line.box(), Box.of("box"), 2 * DEFAULT_TILE_SIZE
    )
    intersecting_pairs = candidates.withColumn("side", F.explode("edges")).filter(
        line.meets(polygon_edge)
    )

    start_side, end_side = map(polygon_edge.side, line.ends())
    crossing = F.array(clamp(F.try_divide(start_side, start_side - end_side), 0.0, 1.0))
    overlap = F.sort_array(F.array(*map(line.nearest_share, polygon_edge.ends())))
    intersection = F.when(start_side == end_side, overlap).otherwise(crossing)
    intersections = intersecting_pairs.select(*edges.columns, intersection.alias("at"))
    edges_with_cuts = (
        intersections.unionByName(edges, allowMissingColumns=True)
        .groupBy(*edges.columns)
        .agg(F.collect_set("at").alias("contacts"))
        .withColumn(
            "cuts",
            F.sort_array(F.array_union(F.flatten("contacts"), F.lit([0.0, 1.0]))),
        )
    )
    low = F.col("cuts")[F.col("pos")]
    high = F.col("col")
    midpoint = (low + high) / 2

    def contains_midpoint(interval: Column) -> Column:
        return midpoint.between(interval[0], F.get(interval, 1)).eqNullSafe(True)

    parts = materialise(
        edges_with_cuts.select(
            "*", F.posexplode(F.slice("cuts", 2, F.size("cuts")))
        ).select(
            F.struct(*edges.columns, low.alias("low"), high.alias("high")).alias(
                "part"
            ),
            F.exists("contacts", contains_midpoint).alias("is_on_outline"),
            *(
                value.alias(name)
                for name, value in zip(Point._fields, line.at_share(midpoint))
            ),
        )
    )
    interior_parts = PolygonIndex(polygons).join(parts).select("part")
    return (
        interior_parts.union(parts.filter("is_on_outline").select("part"))
        .distinct()
        .select("part.*")
    )
