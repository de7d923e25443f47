"""Subscriber mobility profiles, combining reports derived from the saved location table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.plans.mobility.locations import (
    LOCATIONS,
    load_hourly_locations,
    subscriber_location,
)
from dwellgrid.plans.movement.anchors import find_anchors
from dwellgrid.plans.movement.stays import find_stays
from dwellgrid.plans.movement.track import build_cell_track
from dwellgrid.plans.traces.spread import fit_ellipses, measure_daily_travel
from dwellgrid.sources.addresses import SAVED_RESULT, Inputs, Layers
from dwellgrid.sources.store import Table, TableStore


def build_subscriber_profiles(
    track: DataFrame,
    anchors: DataFrame,
    stays: DataFrame,
    daily_travel: DataFrame,
    ellipses: DataFrame,
) -> DataFrame:
    """Join the report metrics into one row per subscriber that has an activity ellipse."""
    share = F.col("count") / F.sum("count").over(Window.partitionBy("imsi"))
    shares = track.groupBy("imsi", "grid_id").count().withColumn("share", share)
    entropy = F.sum(F.col("share") * F.log2(1 / F.col("share"))).alias("cell_entropy")
    median_path = F.median("path_m").alias("median_path_m")
    return (
        ellipses.join(
            daily_travel.groupBy("imsi").agg(F.count("*").alias("n_days"), median_path),
            "imsi",
        )
        .join(anchors, "imsi", "left")
        .join(stays.groupBy("imsi").agg(F.count("*").alias("n_stays")), "imsi", "left")
        .join(
            shares.groupBy("imsi").agg(F.count("*").alias("n_cells"), entropy),
            "imsi",
            "left",
        )
        .fillna({"n_stays": 0, "n_cells": 0})
        .select(
            *("imsi", "n_hours", "n_days", "major_m", "median_path_m"),
            *("home_grid_id", "work_grid_id", "n_stays", "n_cells", "cell_entropy"),
        )
    )


def subscriber_profiles(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Summarise each subscriber's travel range, frequency and diversity, and save all reports used.

    The pings are read once to build the location table, or not at all if ``inputs`` has an address
    for ``subscriber_location``. ``cell_entropy`` is in bits. A rerun overwrites the tables.
    """
    cells = cell_index(spark, inputs)
    store = TableStore(spark, output_dir)
    if LOCATIONS.name not in Layers.of(inputs).addresses:
        subscriber_location(spark, inputs, store.folder.path)
        inputs = Layers.of(
            inputs, subscriber_location=f"{SAVED_RESULT}:{store.folder.path}"
        )
    locations = load_hourly_locations(spark, inputs)

    with store.update() as update:

        def save_table(name: str, df: DataFrame) -> DataFrame:
            return update.replace(Table(name, df.schema.toNullable().toDDL()), df)

        track = save_table("hourly_cell_track", build_cell_track(locations, cells))
        profiles = build_subscriber_profiles(
            track,
            save_table("home_work_cells", find_anchors(track)),
            save_table("subscriber_stays", find_stays(track)),
            save_table("daily_travel_range", measure_daily_travel(locations)),
            save_table("activity_ellipse", fit_ellipses(locations)),
        )
        return save_table("subscriber_profiles", profiles)
