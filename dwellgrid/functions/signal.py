"""Signal strength, signal class and blank-spot label expressions for the unified signal schema."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName, as_column

HOME_OPERATOR = "OwnNet"

# Signal classes, from strongest to weakest.
SIGNAL_CLASSES = ("P1", "P2", "P3", "P4")
STRONG_CLASSES = SIGNAL_CLASSES[:2]
WEAKEST_CLASS = SIGNAL_CLASSES[-1]

# Demand clusters that get a blank-spot label, and the prefix added to the cluster name.
DEMAND_CLUSTERS = ("High-High", "High-Low", "Low-High", "Low-Low", "Insignificant")
BLANK_SPOT_PREFIX = "Blank Spot in "

# Signal strengths outside this range, such as -9999, are sentinel values.
MIN_DBM, MAX_DBM = -150.0, 0.0


def is_measured() -> Column:
    """Check whether a row's signal strength is within the valid measurement range."""
    return F.col("signal_strength_dbm").between(MIN_DBM, MAX_DBM)


def has_signal_class(classes: Sequence[str]) -> Column:
    """Check whether a row's signal class exactly matches one of ``classes``."""
    return F.col("signal_strength_category").isin(*classes)


def is_weakest_class() -> Column:
    """Check whether a row's signal class exactly matches ``WEAKEST_CLASS``."""
    return has_signal_class([WEAKEST_CLASS])


def blank_spot_label(cluster: ColumnOrName) -> Column:
    """Return the blank-spot label for a demand cluster, or null for an unknown cluster."""
    is_known = as_column(cluster).isin(*DEMAND_CLUSTERS)
    return F.when(is_known, F.concat(F.lit(BLANK_SPOT_PREFIX), cluster))
