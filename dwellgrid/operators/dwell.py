"""Dwell time: the estimated time a subscriber spent at each location fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.clock import HOUR, floor_seconds
from dwellgrid.operators.pings import (
    fix_order_window,
    filter_valid_pings,
    last_fix_per_second,
    to_fixes,
)


def with_dwell(fixes: DataFrame) -> DataFrame:
    """Add ``hour_start`` and ``duration``, the seconds until the next fix in the same clock hour.

    The last fix in each hour has duration 0. Fixes in the same second are ordered by x, then y.
    Grouping the result by ``hour_start`` and ``imsi`` needs no further shuffle.
    """
    second = F.col("second")
    next_second = F.lead(second).over(fix_order_window("hour_start", "imsi"))
    return (
        fixes.withColumn("hour_start", floor_seconds(second, HOUR))
        .repartition("hour_start", "imsi")
        .withColumn("duration", F.zeroifnull(next_second - second))
    )


def compute_dwell_fixes(pings: DataFrame) -> DataFrame:
    """Convert raw pings to fixes, preserving total dwell time and per-second ping counts.

    Pings are first deduplicated to one fix per subscriber per second. This bounds the size of each
    subscriber-hour, even for a test device with a stuck clock. The input is read once.
    """
    return with_dwell(last_fix_per_second(to_fixes(filter_valid_pings(pings))))
