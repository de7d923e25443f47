"""Numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column

_HASH_RANGE = 2**52


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite; null, NaN and infinities yield false, never null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def zero_below(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values with magnitude below ``tolerance`` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum a value over the rows matching a condition; return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def hash_to_unit_interval(seed: int, *cols: ColumnOrName) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_HASH_RANGE)) / _HASH_RANGE
