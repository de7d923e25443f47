"""Weighted mean centres of groups of points."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column
from dwellgrid.functions.numbers import clamp


def weighted_mean(
    value: ColumnOrName, weight: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Return a weighted mean aggregate, optionally over ``window``; null without positive weight.

    The result is clamped to the range of the positively weighted values, so rounding error cannot
    move the mean off a cell's edge when all the points lie on that edge.
    """
    value = as_column(value)
    weight = as_column(weight)
    contributing_value = F.when(weight > 0, value)
    aggs = [
        F.sum(value * weight),
        F.sum(weight),
        F.min(contributing_value),
        F.max(contributing_value),
    ]
    weighted_sum, total_weight, low, high = (
        aggs if window is None else [agg.over(window) for agg in aggs]
    )
    return clamp(F.try_divide(weighted_sum, total_weight), low, high)


def weighted_mean_centre(
    points: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    *extra_aggs: Column,
    zero_weight: Literal["drop", "null", "mean"] = "drop",
) -> DataFrame:
    """Compute each group's weighted centre (``cx``, ``cy``) of ``x``, ``y`` and its ``sum_weight``.

    ``extra_aggs`` are additional aggregate expressions. ``zero_weight`` controls whether a group
    whose weights sum to 0 is dropped, gets a null centre or falls back to the unweighted mean.
    """
    if zero_weight not in ("drop", "null", "mean"):
        raise ValueError(
            f"zero_weight must be 'drop', 'null' or 'mean', not {zero_weight!r}"
        )

    def mean_coordinate(axis: str) -> Column:
        mean = weighted_mean(axis, weight_col)
        return F.coalesce(mean, F.avg(axis)) if zero_weight == "mean" else mean

    centres = points.groupBy(*keys).agg(
        mean_coordinate("x").alias("cx"),
        mean_coordinate("y").alias("cy"),
        F.sum(weight_col).alias("sum_weight"),
        *extra_aggs,
    )
    return centres.filter("sum_weight > 0") if zero_weight == "drop" else centres
