"""Validate raw pings and aggregate them into position fixes.

A fix is a row of ``imsi``, ``second`` (local time), ``x``, ``y`` and ``n_pings``, the number of
valid pings it represents.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellgrid.functions.clock import parse_timestamp, to_seconds
from dwellgrid.functions.numbers import is_finite
from dwellgrid.sources.scratch import materialise_with_metric

# Deduplication key for valid pings.
PING_KEY = ["ping_time", "imsi", "x", "y"]

# Reasons for rejecting a ping, in order of precedence.
REJECT_REASONS = NO_IMSI, BAD_TIME, BAD_POSITION = "no_imsi", "bad_time", "bad_position"


def validate_pings(pings: DataFrame) -> DataFrame:
    """Add ``ping_time`` and ``reason``, the first failed check (null for a valid ping)."""
    reason = (
        F.when(F.isnull("imsi"), NO_IMSI)
        .when(F.isnull("ping_time"), BAD_TIME)
        .when(~_has_position(), BAD_POSITION)
    )
    return pings.withColumn("ping_time", _ping_time()).withColumn("reason", reason)


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep pings that have an IMSI, finite coordinates and a parseable ``ping_time``."""
    located_pings = pings.filter(F.isnotnull("imsi") & _has_position())
    return located_pings.withColumn("ping_time", _ping_time()).filter(
        F.isnotnull("ping_time")
    )


def to_fixes(valid_pings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each valid ping to a fix, keeping any ``extra_columns``."""
    second = to_seconds("ping_time").alias("second")
    return valid_pings.select(
        "imsi", second, "x", "y", F.lit(1).alias("n_pings"), *extra_columns
    )


def fix_order_window(*keys: str) -> WindowSpec:
    """Return a window that partitions fixes by ``keys`` and orders them by second, x and y."""
    # Lead with a hash: Spark sorts fastest on an 8-byte key prefix, which nearly all IMSIs share.
    return Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("second", "x", "y")


def last_fix_per_second(fixes: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the last fix by x and y per subscriber and second, as only that one has dwell time.

    Partial aggregation runs before the shuffle and leaves at most 3,600 rows per subscriber-hour.
    Any additional ``aggregates`` are computed over the same groups.
    """
    per_second = fixes.groupBy("second", "imsi").agg(
        F.max(F.struct("x", "y")).alias("last"),
        F.sum("n_pings").alias("n_pings"),
        *aggregates
    )
    return per_second.select("*", "last.*").drop("last")


def to_counted_fixes(pings: DataFrame) -> DataFrame:
    """Convert each raw ping to a fix, nulling all columns except ``n_pings`` for invalid pings."""
    fixes = to_fixes(validate_pings(pings), "reason")
    is_valid = F.isnull("reason")
    masked_columns = {
        name: F.when(is_valid, F.col(name)) for name in ("imsi", "second", "x", "y")
    }
    return fixes.withColumns(masked_columns).drop("reason")


def split_skewed_fixes(
    pings: DataFrame, min_pings: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the fixes of regular subscribers and of skewed ones (``None`` if there are none).

    Skewed subscribers, such as test rigs, have at least ``min_pings`` pings. They are found by
    counting rows per IMSI and joined as a DataFrame, so there is no limit on their number.
    """
    counts = pings.select("imsi").dropna().groupBy("imsi").count()
    skewed_imsis = counts.filter(F.col("count") >= min_pings).select("imsi")
    skewed_imsis, n_skewed = materialise_with_metric(skewed_imsis, F.count("*"))
    if not n_skewed:
        return to_fixes(filter_valid_pings(pings)), None
    regular_pings, skewed_pings = (
        pings.join(skewed_imsis, "imsi", how) for how in ("left_anti", "left_semi")
    )
    return to_fixes(filter_valid_pings(regular_pings)), to_fixes(
        filter_valid_pings(skewed_pings)
    )


@cache
def _has_position() -> Column:
    return is_finite("x") & is_finite("y")


@cache
def _ping_time() -> Column:
    # Predicate pushdown inlines a column's expression into every filter on it. Wrapping it in a
    # generator ensures the timestamp is parsed only once.
    return F.explode(F.array(parse_timestamp("date_time")))
