"""Exact density-based clustering (DBSCAN) that avoids all-pairs comparisons in dense regions.

The plane is partitioned into grid squares so small that any two points in a square are neighbours.
A square with enough points therefore contains only core points, and the core points of a square
always share a cluster. What remains is to count neighbours for points in sparse squares and to find
one neighbouring pair between nearby squares (Gan and Tao, "DBSCAN revisited", 2015).
"""

from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Box, Point
from dwellgrid.operators.components import connected_components
from dwellgrid.operators.proximity import join_within_radius
from dwellgrid.operators.tiles import tile_of
from dwellgrid.sources.scratch import materialise, materialise_with_metric

# A square's side as a fraction of the radius, and the resulting neighbour search range in squares.
_GRID_SIDE_RATIO = 2 / 3
_NEIGHBOUR_RANGE = 2

# Two groups with more point pairs than this are subdivided instead of compared pairwise.
_MAX_DIRECT_PAIRS = 4096
_SPLIT_FACTOR = 4


def cluster_by_density(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Assign a DBSCAN ``role`` and ``cluster`` to each point (``id``, ``x``, ``y``).

    A 'core' point has at least ``min_points`` within ``radius``, including itself. Connected core
    points form a cluster, identified by its minimum core ID. A 'border' point takes the minimum
    cluster ID among its neighbouring core points. All other points are 'noise', with a null
    cluster. The input is read twice.
    """
    locations = materialise(_flag_core_points(points, radius, min_points))
    core_points = _cluster_core_points(locations.filter("is_core"), radius)
    core_clusters = core_points.toDF("core_x", "core_y", "cluster")
    border_points = (
        join_within_radius(
            locations.filter("NOT is_core"),
            core_clusters,
            ("x", "y"),
            ("core_x", "core_y"),
            radius,
        )
        .groupBy("x", "y")
        .agg(F.min("cluster").alias("cluster"), F.lit("border").alias("role"))
    )
    clustered = core_points.withColumn("role", F.lit("core")).unionByName(border_points)
    labelled = points.join(clustered, ["x", "y"], "left").fillna({"role": "noise"})
    return labelled.select("id", "role", "cluster")


def _square_key(radius: float, depth: int = 0) -> Column:
    square_size = radius * _GRID_SIDE_RATIO / _SPLIT_FACTOR**depth
    return F.array(tile_of("x", square_size), tile_of("y", square_size))


def _flag_core_points(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return each distinct location with its minimum ``id``, ``square`` and ``is_core`` flag."""
    locations = materialise(
        points.groupBy("x", "y")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .withColumn("square", _square_key(radius))
    )
    sparse_squares = (
        locations.groupBy("square")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") < min_points)
    )
    sparse_locations = locations.join(sparse_squares, "square", "left_semi")
    neighbours = locations.select("x", "y", "n").toDF("other_x", "other_y", "other_n")
    core_flags = (
        join_within_radius(
            sparse_locations, neighbours, ("x", "y"), ("other_x", "other_y"), radius
        )
        .groupBy("x", "y")
        .agg((F.sum("other_n") >= min_points).alias("is_core"))
    )
    return locations.join(core_flags, ["x", "y"], "left").fillna({"is_core": True})


def _cluster_core_points(core_points: DataFrame, radius: float) -> DataFrame:
    """Return the ``x``, ``y`` and ``cluster`` of each core location."""
    components = connected_components(_link_squares(core_points, radius))
    members = materialise(
        core_points.join(
            components.withColumnRenamed("node", "square"), "square", "left"
        ).select("x", "y", "id", F.coalesce("component", "square").alias("component"))
    )
    cluster_ids = members.groupBy("component").agg(F.min("id").alias("cluster"))
    return members.join(cluster_ids, "component").select("x", "y", "cluster")


def _link_squares(core_points: DataFrame, radius: float) -> DataFrame:
    """Return pairs of squares (``src``, ``dst``) with core points within ``radius`` of each other.

    Most pairs are resolved by their bounding boxes or by one representative point from each. Of
    the rest, small pairs are compared point by point and large ones are subdivided recursively.
    """
    squared_radius = radius * radius
    boxes_in_range = Box.of("box_a").squared_gap(Box.of("box_b")) <= squared_radius
    points_in_range = (
        Point.of("point_a").squared_distance(Point.of("point_b")) <= squared_radius
    )
    is_small = F.col("n_a") <= _MAX_DIRECT_PAIRS / F.col("n_b")
    pair_status = (
        F.when(points_in_range, "linked").when(is_small, "compare").otherwise("split")
    )
    unresolved = _find_neighbour_squares(core_points).selectExpr(
        "*", "src AS whole_a", "dst AS whole_b"
    )
    links = []
    for depth in count():
        members = core_points.select(
            _square_key(radius, max(depth - 1, 0)).alias("whole"),
            _square_key(radius, depth).alias("part"),
            F.struct("x", "y").alias("point"),
        )
        child_squares = members.groupBy("whole", "part").agg(
            F.count("*").alias("n"),
            Box.around_group("point.x", "point.y").struct().alias("box"),
            F.min("point").alias("point"),
        )
        classified, n_split = materialise_with_metric(
            _join_both_sides(unresolved, child_squares, "whole")
            .filter(boxes_in_range)
            .select("src", "dst", "part_a", "part_b", pair_status.alias("verdict")),
            F.count_if(F.col("verdict") == "split"),
        )
        point_pairs = _join_both_sides(
            classified.filter("verdict = 'compare'"), members, "part"
        )
        confirmed_links = classified.filter("verdict = 'linked'").select("src", "dst")
        links.append(
            point_pairs.filter(points_in_range)
            .select("src", "dst")
            .union(confirmed_links)
            .distinct()
        )
        if not n_split:
            return reduce(DataFrame.union, links)
        unresolved = (
            classified.filter("verdict = 'split'")
            .join(links[-1], ["src", "dst"], "left_anti")
            .selectExpr("src", "dst", "part_a AS whole_a", "part_b AS whole_b")
        )


def _find_neighbour_squares(core_points: DataFrame) -> DataFrame:
    """Pair each square with those in search range, using forward offsets to avoid duplicates."""
    offsets = [
        offset
        for offset in product(range(-_NEIGHBOUR_RANGE, _NEIGHBOUR_RANGE + 1), repeat=2)
        if offset > (0, 0)
    ]
    return (
        core_points.select(F.col("square").alias("src"))
        .distinct()
        .withColumn("step", F.explode(F.lit([list(offset) for offset in offsets])))
        .select(
            "src",
            F.array(*(F.get("src", i) + F.get("step", i) for i in (0, 1))).alias("dst"),
        )
    )


def _join_both_sides(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            df.toDF(*(f"{name}_{side}" for name in df.columns)), f"{key}_{side}"
        )
    return pairs
