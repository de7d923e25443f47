"""Column expressions for scaling, weighting and binning scores."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column
from dwellgrid.functions.numbers import finite_or_null


def min_max_scale(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Rescale a value from ``[low, high]`` to [0, 1]; return null if the bounds are equal."""
    return F.try_divide(as_column(value) - low, high - low)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns named in ``weights``."""
    return reduce(
        operator.add, (F.col(name) * weight for name, weight in weights.items())
    )


def weighted_index(weights: Mapping[str, float], digits: int) -> Column:
    """Return the weighted sum rounded half up, or null if any term is null or non-finite."""
    return F.round(finite_or_null(weighted_sum(weights)), digits)


def classify(
    value: ColumnOrName, breaks: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bin. Bins include their lower bound; null stays null."""
    if len(labels) != len(breaks) + 1 or list(breaks) != sorted(breaks):
        raise ValueError("classes need ascending breaks and one more label than breaks")
    value = as_column(value)
    bin_index = sum((value >= threshold).cast("int") for threshold in breaks)
    return F.get(F.lit(list(labels)), bin_index)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a non-empty array, averaging the middle two values for even lengths."""
    sorted_values = F.sort_array(values)
    n = F.size(values)
    return (
        sorted_values[((n - 1) / 2).cast("int")] + sorted_values[(n / 2).cast("int")]
    ) / 2
