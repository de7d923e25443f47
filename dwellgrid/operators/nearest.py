"""Exact nearest-neighbour search over points and polygon outlines using branch and bound."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Edge, Point
from dwellgrid.operators.proximity import (
    TOLERANCE_FACTOR,
    join_intersecting_boxes,
    join_within_radius,
    chunk_polygon_outlines,
)
from dwellgrid.operators.tiles import tile_of
from dwellgrid.operators.totals import with_global_aggregates
from dwellgrid.sources.scratch import materialise, materialise_with_metric

# Each level of the search for distant targets splits a square into this many columns and rows.
_FAN_OUT = 8

# Tile width as a multiple of ``usual_distance``, so that a search overlaps about two tiles.
_DISTANCES_PER_TILE = 4

_TARGET = ("target_x", "target_y")


def find_nearest_outlines(
    points: DataFrame, polygons: DataFrame, max_distance: float, tie_tolerance: float
) -> DataFrame:
    """Find the nearest polygon outline and its ``distance`` for each distinct point ``x``, ``y``.

    Returns all polygons within ``tie_tolerance`` of the minimum distance, up to ``max_distance``.
    The first join measures one edge per outline chunk to get an upper bound. That bound limits the
    search radius of the second join, which measures every edge.
    """
    id_cols = [name for name in polygons.columns if name != "rings"]
    edge_chunks = chunk_polygon_outlines(polygons)
    point = Point.at("x", "y")
    radius = F.col("reach")
    distance = F.col("distance")
    search_box = Box.around(point, radius)
    box = Box.of("box")

    def join_nearby_chunks(query_points: DataFrame, limit: Column) -> DataFrame:
        query_points = query_points.withColumn(
            "reach", (limit + tie_tolerance) * TOLERANCE_FACTOR + tie_tolerance
        )
        pairs = join_intersecting_boxes(
            query_points, edge_chunks, search_box, box, tile_size=max_distance
        )
        return pairs.filter(box.squared_gap(point) <= radius * radius)

    upper_bounds = materialise(
        join_nearby_chunks(points, F.lit(max_distance))
        .groupBy("x", "y")
        .agg(F.min(Edge.of(F.get("edges", 0)).distance(point)).alias("at_most"))
    )
    return (
        join_nearby_chunks(upper_bounds, F.least("at_most", F.lit(max_distance)))
        .withColumn("edge", F.explode("edges"))
        .groupBy("x", "y", *id_cols)
        .agg(F.min(Edge.of("edge").distance(point)).alias("distance"))
        .filter(distance <= max_distance)
        .withColumn("least", F.min(distance).over(Window.partitionBy("x", "y")))
        .filter(distance <= F.col("least") + tie_tolerance)
        .drop("least")
    )


def distance_to_edge_chunks(
    points: DataFrame, edge_chunks: DataFrame, usual_distance: float
) -> DataFrame:
    """Compute the ``distance`` from each distinct point ``x``, ``y`` to the nearest edge.

    There is no maximum distance; the nearest chunk start point bounds the search radius. The
    distance is null if there are no chunks.
    """
    points = materialise(points.select(F.struct("x", "y").alias("origin"), "x", "y"))
    start, _ = Edge.of(F.get("edges", 0)).ends()
    chunk_starts = edge_chunks.select(
        F.lit(0).alias("target"), start.x.alias("x"), start.y.alias("y")
    )
    nearest_starts = find_nearest_target(points, chunk_starts, usual_distance)
    upper_bounds = materialise(nearest_starts.select("origin.*", "distance"))

    point = Point.at("x", "y")
    box = Box.of("box")
    radius = F.col("distance")
    search_box = Box.around(point, radius)
    tile_size = _DISTANCES_PER_TILE * usual_distance
    edge_chunks = edge_chunks.select("edges", "box")
    pairs = join_intersecting_boxes(
        upper_bounds.dropna(), edge_chunks, search_box, box, tile_size
    )
    edge_distances = (
        pairs.filter(box.squared_gap(point) < radius * radius)
        .withColumn("edge", F.explode("edges"))
        .select("x", "y", Edge.of("edge").distance(point).alias("distance"))
    )
    return (
        upper_bounds.union(edge_distances)
        .groupBy("x", "y")
        .agg(F.min("distance").alias("distance"))
    )


def find_nearest_target(
    origins: DataFrame, targets: DataFrame, usual_distance: float
) -> DataFrame:
    """Find each origin's nearest target at any distance, breaking ties by smallest ``target``.

    Takes ``origin``, ``x``, ``y`` and ``target``, ``x``, ``y``, and reads both multiple times.
    Returns ``origin``, ``target`` and ``distance``; the last two are null if there are no targets.
    Origins with a target within ``usual_distance`` are resolved in a single join, so that
    parameter only affects performance.
    """
    target_locations = (
        targets.groupBy("x", "y").agg(F.min("target")).toDF(*_TARGET, "target")
    )
    tile_size = _DISTANCES_PER_TILE * usual_distance
    nearby_pairs = join_within_radius(
        origins, target_locations, ("x", "y"), _TARGET, usual_distance, tile_size
    )
    is_unmatched = F.isnull("distance")
    first_pass, n_unmatched = materialise_with_metric(
        origins.join(_keep_nearest(nearby_pairs), "origin", "left"),
        F.count_if(is_unmatched),
    )
    if not n_unmatched or target_locations.isEmpty():
        return first_pass.drop("x", "y")
    unmatched = first_pass.filter(is_unmatched).select("origin", "x", "y")
    distant_matches = _keep_nearest(
        _search_grid_hierarchy(unmatched, target_locations, usual_distance)
    )
    return first_pass.filter(~is_unmatched).drop("x", "y").unionByName(distant_matches)


def _keep_nearest(candidates: DataFrame) -> DataFrame:
    nearest = F.min(F.struct("squared_distance", "target"))
    return candidates.groupBy("origin").agg(
        nearest["target"].alias("target"),
        F.sqrt(nearest["squared_distance"]).alias("distance"),
    )


def _search_grid_hierarchy(
    origins: DataFrame, targets: DataFrame, leaf_size: float
) -> DataFrame:
    """Return candidate pairs guaranteed to include each origin's nearest targets.

    Targets are indexed in a hierarchical grid. At each level, squares beyond an origin's upper
    bound on the nearest distance are pruned, so each origin visits only a few squares per level.
    """
    bounding_box = Box.around_group(*_TARGET).struct()
    targets, extent = materialise_with_metric(targets, bounding_box)
    width = max(extent.max_x - extent.min_x, extent.max_y - extent.min_y, leaf_size)
    top_level = math.ceil(math.log(2 * width / leaf_size, _FAN_OUT))
    origin = Point.at("x", "y")
    target = Point.at(*_TARGET)
    box = Box.of("box")
    upper_bound = F.min(_squared_distance_upper_bound(box, origin)).over(
        Window.partitionBy("origin")
    )
    may_be_nearest = box.squared_gap(origin) <= F.col("bound")

    def square_key(level: int) -> Column:
        size = leaf_size * float(_FAN_OUT) ** level
        return F.array(
            tile_of(target.x - extent.min_x, size),
            tile_of(target.y - extent.min_y, size),
        )

    def compute_child_boxes(level: int) -> DataFrame:
        children = targets.groupBy(
            square_key(level).alias("square"), square_key(level - 1).alias("part")
        )
        return children.agg(bounding_box.alias("box"))

    def prune_squares(pairs: DataFrame) -> DataFrame:
        remaining = pairs.withColumn("bound", upper_bound).filter(may_be_nearest)
        return remaining.select(*origins.columns, F.col("part").alias("square"))

    # The root square has at most 64 children, so attach them to every origin as an array.
    root_children = F.collect_list(F.struct("part", "box")).alias("tops")
    origins_with_children = with_global_aggregates(
        origins, compute_child_boxes(top_level), root_children
    )
    frontier = prune_squares(origins_with_children.select("*", F.inline("tops")))
    for level in range(top_level - 1, 0, -1):
        frontier = prune_squares(frontier.join(compute_child_boxes(level), "square"))
    candidates = frontier.join(targets.withColumn("square", square_key(0)), "square")
    return candidates.withColumn("squared_distance", origin.squared_distance(target))


def _squared_distance_upper_bound(box: Box, origin: Point) -> Column:
    """Return an upper bound on the squared distance to the nearest target in ``box``.

    Requires a minimum bounding box, which has at least one target on each of its sides.
    """
    bottom_left, top_left, bottom_right, top_right = (
        origin.squared_distance(Point(x, y))
        for x in (box.min_x, box.max_x)
        for y in (box.min_y, box.max_y)
    )
    return F.least(
        F.greatest(bottom_left, top_left),
        F.greatest(bottom_right, top_right),
        F.greatest(bottom_left, bottom_right),
        F.greatest(top_left, top_right),
    )
