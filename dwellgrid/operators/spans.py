"""Sessionise location fixes into activity spans separated by long gaps.

A span has ``first_second``, ``last_second`` and the caller's aggregate ``measures``. Spans are
mergeable, so late-arriving fixes can be added to stored spans without rereading the original fixes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import floor_seconds


def to_spans(
    fixes: DataFrame, keys: Sequence[str], max_gap: int, *measures: Column
) -> DataFrame:
    """Pre-aggregate fixes map-side into one span per key and time bucket too short for a gap."""
    period = floor_seconds("second", max_gap + 1).alias("period")
    spans = fixes.groupBy(period, *keys).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *measures,
    )
    return spans.drop("period")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *measures: Column
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("first_second")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("first_second") - F.max("last_second").over(preceding_window)
    return (
        spans.withColumn("after_gap", gap > max_gap)
        .withColumn("span_no", F.count_if("after_gap").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *measures,
        )
        .drop("span_no")
    )
