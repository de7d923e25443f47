"""Dwell time per ping and its distribution per cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import from_seconds
from dwellgrid.operators.dwell import compute_dwell_fixes
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.traces import link_fixes
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.store import Table, TableStore

TRACES = Table(
    "ping_dwell",
    "imsi string, seq bigint, ping_time timestamp_ntz, x double, y double, duration bigint",
)

PERCENTILES = (50, 90, 99)


def number_pings(linked_fixes: DataFrame) -> DataFrame:
    """Explode linked fixes into one row per ping, numbered by ``seq``, preserving order."""
    last_seq = F.col("pings_before") + F.col("n_pings")
    seq = F.explode(F.sequence(F.col("pings_before") + 1, last_seq))
    return linked_fixes.withColumn("seq", seq).select(
        "imsi",
        "seq",
        from_seconds("second").alias("ping_time"),
        "x",
        "y",
        F.when(F.col("seq") == last_seq, F.col("duration"))
        .otherwise(0)
        .alias("duration"),
    )


def find_dwell_quantiles(weighted_fixes: DataFrame, cells: PolygonIndex) -> DataFrame:
    """Compute percentiles of positive dwell times per cell.

    Dwell time is an integer number of seconds under an hour, so the histogram has at most 3,599
    rows per cell. It is as compact as a quantile sketch and gives exact results.
    """
    cell_window = Window.partitionBy("grid_id")
    dwell_fixes = weighted_fixes.filter("duration > 0").select("x", "y", "duration")
    histogram = (
        cells.label(dwell_fixes, "grid_id", "grid_ids")
        .withColumn("grid_id", F.explode("grid_ids"))
        .groupBy("grid_id", "duration")
        .count()
        .withColumn("so_far", F.sum("count").over(cell_window.orderBy("duration")))
        .withColumn("n_pings", F.sum("count").over(cell_window))
    )
    duration = F.col("duration")
    cumulative_count = F.col("so_far")
    n_pings = F.col("n_pings")
    percentiles = [
        F.min(F.when(100 * cumulative_count >= percent * n_pings, duration)).alias(
            f"p{percent}"
        )
        for percent in PERCENTILES
    ]
    return histogram.groupBy("grid_id", "n_pings").agg(*percentiles)


def ping_dwell(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export every valid ping with its dwell time, sorted by subscriber and time across all files.

    ``seq`` numbers a subscriber's pings from 1. ``duration`` is the seconds until the next ping,
    or 0 for the last ping of a clock hour.
    """
    linked_fixes = link_fixes(read_layer(spark, inputs, "pings"), in_order=True)
    with TableStore(spark, output_dir).update() as update:
        return update.replace(TRACES, number_pings(linked_fixes))


def approx_dwell_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the median and upper quantiles of ping dwell time per cell, in seconds."""
    cells = cell_index(spark, inputs)
    return find_dwell_quantiles(
        compute_dwell_fixes(read_layer(spark, inputs, "pings")), cells
    )
