"""Snap points to the nearest edge or place within a maximum distance."""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Edge, Point
from dwellgrid.functions.numbers import clamp
from dwellgrid.operators.proximity import TOLERANCE_FACTOR, join_within_radius
from dwellgrid.operators.tile_lookup import BROADCAST_LIMIT_BYTES, TileLookup
from dwellgrid.operators.tiles import explode_box, level_of, tile_size_at
from dwellgrid.sources.scratch import materialise

# Distances within this tolerance are treated as ties, which are broken by the smallest id.
TIE_TOLERANCE_M = 1e-6

_EDGE_BYTES = 120
# Search radius for each pass over the places, as a fraction of the maximum distance.
_RADIUS_STEPS = (1 / 8, 1)


def snap_to_edges(
    points: DataFrame,
    edges: DataFrame,
    max_distance: float,
    how: Literal["inner", "left"] = "inner",
    stored: bool = False,
) -> DataFrame:
    """Add the ``id`` of the nearest ``edge`` within ``max_distance`` to each ``x``, ``y`` point.

    With ``how="left"``, unmatched points are kept with a null ``id``. Set ``stored`` if the points
    are cheap to scan twice. Each edge is indexed under every nearby tile, so a point is compared
    only with the edges in its own tile and the join never duplicates points.
    """
    tile_size = 2 * max(max_distance, 1.0)
    search_radius = max_distance * TOLERANCE_FACTOR + TIE_TOLERANCE_M
    edge = Edge.of("edge")
    size = tile_size_at("level", tile_size)
    bbox = edge.box()
    search_box = Box(
        bbox.min_x - search_radius,
        bbox.min_y - search_radius,
        bbox.max_x + search_radius,
        bbox.max_y + search_radius,
    )
    tile_centre = Point((F.col("tile_x") + 0.5) * size, (F.col("tile_y") + 0.5) * size)
    edge_tiles = explode_box(
        edges.withColumn("level", level_of(search_box, tile_size)), search_box, size
    )
    nearby_tiles = edge_tiles.filter(
        edge.distance(tile_centre) <= search_radius + 0.75 * size
    )
    dx = (edge.x2 - edge.x1).alias("dx")
    dy = (edge.y2 - edge.y1).alias("dy")
    item = F.struct(
        "id", "edge.x1", "edge.y1", dx, dy, (dx * dx + dy * dy).alias("squared_length")
    )
    items = nearby_tiles.withColumn("item", item)
    lookup = TileLookup(items, tile_size, F.lit(_EDGE_BYTES), BROADCAST_LIMIT_BYTES)

    point = Point.at("x", "y")
    distance_limit = F.least(
        F.array_min("distances") + TIE_TOLERANCE_M, F.lit(max_distance)
    )
    nearest_ids = F.zip_with(
        "ids",
        "distances",
        lambda id_, distance: F.when(distance <= F.col("limit"), id_),
    )
    candidates = F.struct(
        F.col("items.id").alias("ids"), _edge_distances(point).alias("distances")
    )
    # Wrap each step in a generator so that Spark evaluates it only once per point.
    snapped = (
        lookup.with_items(points, point, stored)
        .select(*points.columns, F.inline(F.array(candidates)))
        .withColumn("limit", F.explode(F.array(distance_limit)))
        .select(
            *points.columns, F.explode(F.array(F.array_min(nearest_ids))).alias("id")
        )
    )
    return snapped if how == "left" else snapped.filter(F.isnotnull("id"))


def _edge_distances(point: Point) -> Column:
    """Compute ``Edge.distance`` for each edge in ``items``, avoiding repeated subexpressions.

    Spark interprets higher-order array functions without subexpression elimination.
    """

    def projection_fraction(edge: Column) -> Column:
        dot_product = (point.x - edge["x1"]) * edge["dx"] + (
            point.y - edge["y1"]
        ) * edge["dy"]
        return clamp(F.try_divide(dot_product, edge["squared_length"]), 0.0, 1.0)

    def distance(edge: Column, fraction: Column) -> Column:
        offset_x = fraction * edge["dx"] - (point.x - edge["x1"])
        offset_y = fraction * edge["dy"] - (point.y - edge["y1"])
        return F.sqrt(offset_x**2 + offset_y**2)

    return F.zip_with("items", F.transform("items", projection_fraction), distance)


def snap_to_places(
    points: DataFrame, places: DataFrame, max_distance: float
) -> DataFrame:
    """Return the nearest place ``id`` for each distinct ``x``, ``y`` with a place in range.

    A small radius is searched first to limit the number of candidate pairs in dense areas.
    """
    unique_places = materialise(
        places.groupBy("x", "y").agg(F.min("id")).toDF("place_x", "place_y", "id")
    )
    unmatched = points.select("x", "y").distinct()
    distance = F.sqrt("squared_distance")
    min_distance = F.col("least")
    matches = []
    for step in _RADIUS_STEPS:
        unmatched = materialise(unmatched)
        radius = step * max_distance
        search_radius = radius + 2 * TIE_TOLERANCE_M
        pairs = join_within_radius(
            unmatched, unique_places, ("x", "y"), ("place_x", "place_y"), search_radius
        )
        nearest = (
            pairs.withColumn(
                "least", F.min(distance).over(Window.partitionBy("x", "y"))
            )
            .filter(
                (min_distance <= radius)
                & (
                    distance
                    <= F.least(min_distance + TIE_TOLERANCE_M, F.lit(max_distance))
                )
            )
            .groupBy("x", "y")
            .agg(F.min("id").alias("id"))
        )
        matches.append(materialise(nearest))
        unmatched = unmatched.join(matches[-1], ["x", "y"], "left_anti")
    return reduce(DataFrame.union, matches)
