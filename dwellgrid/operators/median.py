"""Weighted geometric medians for groups of points of any size.

Small groups are solved directly. Larger groups are first aggregated into the bin centroids of a
polar grid around a candidate centre. The mean distance to the centroids never exceeds the mean
distance to the points, so solving the aggregated group gives both a better candidate and a lower
bound on the true minimum. This repeats until a candidate is within tolerance of that bound.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Point
from dwellgrid.operators.centres import weighted_mean, weighted_mean_centre
from dwellgrid.sources.scratch import materialise, materialise_with_metric

# Maximum number of points collected for one group without pre-aggregation.
MAX_DIRECT_POINTS = 20_000

_SECTORS = 256
_RING_GROWTH = 1.1
_INNERMOST_RING = 1e-9
_MAX_TRIALS = 50
_MAX_ELLIPSOID_ITERATIONS = 1_000


def compute_geometric_medians(
    points: DataFrame, tolerance: float = 5e-4, direct_points: int = MAX_DIRECT_POINTS
) -> DataFrame:
    """Find the point that minimises the weighted mean distance to the points of each ``key``.

    Takes ``key``, ``x``, ``y`` and ``weight``. Returns ``key``, ``x``, ``y``, ``mean_distance`` and
    ``sum_weight``. The mean distance is measured from the returned point and is within a relative
    ``tolerance`` of the minimum.
    """
    points = materialise(points)
    mean_centres = weighted_mean_centre(
        points, ["key"], "weight", F.count("*").alias("n")
    )
    candidates, n_unconverged = materialise_with_metric(
        mean_centres.filter(F.col("n") > direct_points).select("key", "cx", "cy"),
        F.count("*"),
    )
    direct_medians = _solve_medians(
        points.join(candidates, "key", "left_anti"), tolerance / 10
    )
    results = [
        direct_medians.select(
            "key", "best.x", "best.y", "best.mean_distance", "sum_weight"
        )
    ]
    is_converged = F.col("mean_distance") <= (1 + tolerance) * F.col("best.lower_limit")
    while n_unconverged:
        if len(results) > _MAX_TRIALS:
            raise RuntimeError(
                f"{n_unconverged} median centres did not settle within {tolerance}"
            )
        binned_medians = _solve_medians(
            _aggregate_polar_bins(points.join(candidates, "key")),
            tolerance / 10,
            F.min("cx").alias("x"),
            F.min("cy").alias("y"),
            (F.sum("total_distance") / F.sum("weight")).alias("mean_distance"),
        )
        evaluated, n_unconverged = materialise_with_metric(
            binned_medians, F.count_if(~is_converged)
        )
        results.append(evaluated.filter(is_converged).select(results[0].columns))
        candidates = (
            evaluated.filter(~is_converged)
            .select("key", "best.x", "best.y")
            .toDF(*candidates.columns)
        )
    return reduce(DataFrame.union, results)


def _aggregate_polar_bins(points: DataFrame) -> DataFrame:
    """Aggregate points into polar bin centroids around ``cx``, ``cy``, with exact distance sums."""
    centre = Point.at("cx", "cy")
    point = Point.at("x", "y")
    radius = F.hypot(point.x - centre.x, point.y - centre.y)
    sector = F.floor(
        F.atan2(point.y - centre.y, point.x - centre.x) * (_SECTORS / math.tau)
    )
    ring = F.floor(F.log(_RING_GROWTH, F.greatest(radius, F.lit(_INNERMOST_RING))))
    return points.groupBy(
        "key", "cx", "cy", sector.alias("sector"), ring.alias("ring")
    ).agg(
        weighted_mean("x", "weight").alias("x"),
        weighted_mean("y", "weight").alias("y"),
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * radius).alias("total_distance"),
    )


def _solve_medians(
    points: DataFrame, tolerance: float, *extra_aggs: Column
) -> DataFrame:
    groups = points.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("weight", "x", "y"))).alias("points"),
        F.sum("weight").alias("sum_weight"),
        *extra_aggs,
    )
    return groups.withColumn("best", _geometric_median("points", tolerance)).drop(
        "points"
    )


def _geometric_median(points_col: str, tolerance: float) -> Column:
    """Compute the geometric median of an array of weighted points using the ellipsoid method.

    Each iteration halves an ellipse containing the median, perpendicular to the gradient at its
    centre, and fits a new ellipse around the remaining half. Unlike Weiszfeld's algorithm, this
    does not slow down when a subscriber's weight is split evenly between two locations, and the
    gradient gives a lower bound (``lower_limit``) for the stopping criterion. A group that fails
    to converge raises an error.
    """
    max_iterations = _MAX_ELLIPSOID_ITERATIONS

    @F.arrow_udf("x double, y double, mean_distance double, lower_limit double")
    def median_udf(groups: pa.Array) -> pa.Array:
        sizes = groups.value_lengths().to_numpy()
        weight, x, y = (field.to_numpy() for field in groups.flatten().flatten())
        starts = np.cumsum(sizes) - sizes
        relative_weight = weight / np.add.reduceat(weight, starts).repeat(sizes)

        def weighted_mean_norm(vectors: np.ndarray) -> np.ndarray:
            return np.add.reduceat(relative_weight * np.hypot(*vectors), starts)

        # Centre each group on its highest-weight point (the initial candidate) and scale by the
        # mean distance from it. The median then lies within 2 of the origin at any input scale.
        origin = np.stack([x, y])[:, starts + sizes - 1]
        coords = np.stack([x, y]) - origin.repeat(sizes, axis=1)
        scale = weighted_mean_norm(coords)
        coords /= np.where(scale > 0, scale, 1).repeat(sizes)

        # The ellipse is the unit disc transformed by ``axes`` and translated to ``centre``.
        centre = np.zeros_like(origin)
        axes = np.eye(2)[:, :, None] * np.full(len(sizes), 2)
        best = centre
        best_mean = weighted_mean_norm(coords)
        lower_bound = np.zeros(len(sizes))
        for iteration in count():
            is_unconverged = ~(best_mean <= (1 + tolerance) * lower_bound)
            if not is_unconverged.any():
                break
            if iteration == max_iterations:
                raise ArithmeticError(
                    f"{is_unconverged.sum()} median centres did not settle"
                )
            deltas = centre.repeat(sizes, axis=1) - coords
            distances = np.hypot(*deltas)
            mean = np.add.reduceat(relative_weight * distances, starts)
            gradient = np.add.reduceat(
                deltas * (relative_weight / np.maximum(distances, 1e-300)),
                starts,
                axis=1,
            )
            scaled_gradient = np.einsum("ijn,in->jn", axes, gradient)
            max_decrease = np.hypot(*scaled_gradient)

            improved = is_unconverged & (mean < best_mean)
            best = np.where(improved, centre, best)
            best_mean = np.where(improved, mean, best_mean)
            lower_bound = np.where(
                is_unconverged, np.fmax(lower_bound, mean - max_decrease), lower_bound
            )

            scaled_gradient /= np.maximum(max_decrease, 1e-300)
            step = np.einsum("ijn,jn->in", axes, scaled_gradient)
            centre = centre - step / 3
            axes = (
                math.sqrt(4 / 3) * axes
                + (2 / 3 - math.sqrt(4 / 3)) * step[:, None] * scaled_gradient
            )

        best = origin + best * scale
        mean = weighted_mean_norm(np.stack([x, y]) - best.repeat(sizes, axis=1))
        field_names = ["x", "y", "mean_distance", "lower_limit"]
        return pa.StructArray.from_arrays(
            [*best, mean, lower_bound * scale], field_names
        )

    return median_udf(points_col)
