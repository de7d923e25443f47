"""Zone footfall and visits, computed from all raw pings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import from_seconds
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.traces import link_fixes
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

# About the width of a venue, the smallest kind of zone.
ZONE_TILE_SIZE = 500.0

MAX_GAP_SECONDS = 1800

_ZONE_SLICE_KEY = ["zone_id", "imsi", "slice"]


def build_zone_index(spark: SparkSession, inputs: Inputs) -> PolygonIndex:
    """Build a spatial index of the study zones for looking up a point's ``zone_id``."""
    zones = read_layer(spark, inputs, "study_zones")
    return PolygonIndex(zones.select("zone_id", "rings"), ZONE_TILE_SIZE)


def match_fixes_to_zones(pings: DataFrame, zones: PolygonIndex) -> DataFrame:
    """Convert raw pings to linked fixes, with one row per fix and covering ``zone_id``.

    Fixes are exploded only after their last shuffle and keep the partitioning of ``link_fixes``.
    """
    label = partial(zones.label, attribute="zone_id", name="zone_id", stored=True)
    return link_fixes(pings, label=label).withColumn("zone_id", F.explode("zone_id"))


def count_footfall(pings: DataFrame, zones: PolygonIndex) -> DataFrame:
    """Aggregate valid pings, distinct subscribers and dwell time per zone and date."""
    return (
        match_fixes_to_zones(pings, zones)
        .withColumn("date", F.to_date(from_seconds("second")))
        .groupBy("zone_id", "date")
        .agg(
            F.sum("n_pings").alias("n_pings"),
            F.count_distinct("imsi").alias("n_subscribers"),
            F.sum("duration").alias("dwell_seconds"),
        )
    )


def sessionise_visits(zone_fixes: DataFrame, max_gap: int) -> DataFrame:
    """Group consecutive pings in a zone into visits with no gap above ``max_gap`` seconds.

    A fix continues a visit if the previous ping is within ``max_gap`` and is the subscriber's
    last one in the zone.
    """
    pings_before = F.col("pings_before")
    fixes = zone_fixes.withColumns(
        {
            "last_ping": pings_before + F.col("n_pings"),
            "follows_ping": F.when(
                F.col("gap_seconds") <= max_gap, pings_before
            ).otherwise(-1),
        }
    )
    slice_window = Window.partitionBy(*_ZONE_SLICE_KEY).orderBy("last_ping")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    visits = materialise(
        fixes.withColumn(
            "enters",
            ~F.equal_null("follows_ping", F.lag("last_ping").over(slice_window)),
        )
        .withColumn("visit_no", F.count_if("enters").over(running_window))
        .groupBy(*_ZONE_SLICE_KEY, "visit_no")
        .agg(
            from_seconds(F.min("second")).alias("enter_time"),
            from_seconds(F.max("second")).alias("exit_time"),
            F.sum("n_pings").alias("n_pings"),
            F.min_by("follows_ping", "last_ping").alias("follows_ping"),
            F.max("last_ping").alias("last_ping"),
        )
    )
    merged = _merge_sliced_visits(visits.filter(F.isnotnull("slice")))
    return visits.filter(F.isnull("slice")).select(merged.columns).union(merged)


def _merge_sliced_visits(visits: DataFrame) -> DataFrame:
    """Merge visits that span slice boundaries in a large trace and renumber them across slices."""
    trace_window = Window.partitionBy("zone_id", "imsi").orderBy("slice")
    is_continuation = F.equal_null(
        "follows_ping", F.lag("last_ping").over(trace_window)
    )
    n_runs = F.col("n_runs")
    offsets = (
        visits.groupBy(*_ZONE_SLICE_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by("follows_ping", "visit_no").alias("follows_ping"),
            F.max("last_ping").alias("last_ping"),
        )
        .withColumn("n_new", n_runs - is_continuation.cast("int"))
        .select(
            *_ZONE_SLICE_KEY,
            (F.sum("n_new").over(trace_window) - n_runs).alias("offset")
        )
    )
    return (
        visits.join(offsets, _ZONE_SLICE_KEY)
        .groupBy(
            "zone_id", "imsi", (F.col("offset") + F.col("visit_no")).alias("visit_no")
        )
        .agg(
            F.min("enter_time").alias("enter_time"),
            F.max("exit_time").alias("exit_time"),
            F.sum("n_pings").alias("n_pings"),
        )
    )


def zone_daily_footfall(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily ping counts, subscriber counts and dwell seconds for each zone.

    Uses individual pings because an hourly centroid would miss a short visit to a small zone.
    """
    return count_footfall(
        read_layer(spark, inputs, "pings"), build_zone_index(spark, inputs)
    )


def zone_visits(
    spark: SparkSession, inputs: Inputs, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """List when each subscriber entered and left each zone.

    A visit ends at a ping outside the zone, or after ``max_gap`` seconds without a ping.
    """
    zones = build_zone_index(spark, inputs)
    return sessionise_visits(
        match_fixes_to_zones(read_layer(spark, inputs, "pings"), zones), max_gap
    )
