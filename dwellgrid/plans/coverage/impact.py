"""Blank spot impact: totals by area, ranking by presence and exposure per subscriber."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.signal import HOME_OPERATOR, blank_spot_label, is_weakest_class
from dwellgrid.operators.places import roll_up_places
from dwellgrid.operators.ranking import with_global_row_number
from dwellgrid.plans.coverage.holes import load_blank_cell_ids
from dwellgrid.plans.coverage.job import load_unified_signal
from dwellgrid.plans.mobility.attractiveness import score_presence
from dwellgrid.plans.mobility.counts import load_presence_counts
from dwellgrid.plans.movement.anchors import value_at_top_cell, count_hours_per_cell
from dwellgrid.plans.movement.track import hourly_cell_track, with_run_id
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise


def count_labels(demand: DataFrame) -> DataFrame:
    """Count demand rows by cell and the ``blank_spot_status`` they would assign to a blank spot.

    The result has at most five rows per cell, which limits join fan-out from duplicate keys.
    """
    status = blank_spot_label("local_moransi_categ").alias("blank_spot_status")
    return (
        demand.select("grid_id", status)
        .dropna()
        .groupBy("grid_id", "blank_spot_status")
        .count()
    )


def roll_up_blank_spots(demand: DataFrame, coverage: DataFrame) -> DataFrame:
    """Count labelled rows and cells per operator and status at each administrative level."""
    return roll_up_places(
        coverage.filter(is_weakest_class()).join(count_labels(demand), "grid_id"),
        ["operator", "blank_spot_status"],
        F.sum("count").alias("n_rows"),
        F.count_distinct("grid_id").alias("n_cells"),
    )


def prioritise_blank_cells(
    blank_cells: DataFrame, demand: DataFrame, presence_counts: DataFrame
) -> DataFrame:
    """Rank labelled blank cells by presence, then by peak attractiveness."""
    presence = materialise(
        presence_counts.groupBy("grid_id").agg(
            F.sum("sum_device").alias("device_hours"),
            F.array(F.min("sum_device"), F.max("sum_device")).alias("extremes"),
        )
    )
    # The index increases with the count, so each cell's min and max determine the scale and peak.
    min_max_counts = presence.select(
        "grid_id", F.explode("extremes").alias("sum_device")
    )
    peak_scores = (
        score_presence(min_max_counts, demand)
        .groupBy("grid_id")
        .agg(F.max("poi_attractiveness").alias("peak_index"))
    )
    blank_spots = (
        count_labels(demand)
        .groupBy("grid_id")
        .agg(F.min("blank_spot_status").alias("blank_spot_status"))
        .join(blank_cells, "grid_id")
        .join(presence.drop("extremes"), "grid_id", "left")
        .join(peak_scores, "grid_id", "left")
        .fillna({"device_hours": 0})
    )
    sort_order = (
        F.desc("device_hours"),
        F.desc_nulls_last("peak_index"),
        F.asc("grid_id"),
    )
    return with_global_row_number(blank_spots, "priority", *sort_order)


def measure_exposure(track: DataFrame, blank_cells: DataFrame) -> DataFrame:
    """Compute each subscriber's blank-cell hours, longest blank run and ``home_is_blank`` flag."""
    flagged_track = (
        track.join(blank_cells.withColumn("is_blank", F.lit(True)), "grid_id", "left")
        .fillna({"is_blank": False})
        .repartition("imsi")
    )
    run_hours = F.count_if("is_blank").over(
        Window.partitionBy("imsi", "is_blank", "run")
    )
    cell_hours = count_hours_per_cell(
        with_run_id(flagged_track, "is_blank").withColumn("run_hours", run_hours),
        F.count_if("is_blank").alias("blank_hours"),
        F.max("run_hours").alias("run_hours"),
    )
    return cell_hours.groupBy("imsi").agg(
        F.sum("total_hours").alias("total_hours"),
        F.sum("blank_hours").alias("blank_hours"),
        (F.sum("blank_hours") / F.sum("total_hours")).alias("blank_share"),
        F.max("run_hours").cast("int").alias("longest_run"),
        value_at_top_cell(F.col("blank_hours") > 0, "home_hours").alias(
            "home_is_blank"
        ),
    )


def blank_spot_rollup(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Roll up each operator's labelled blank spots from village level to the grand total.

    ``n_rows`` counts the rows of ``blank_spot_categories``; ``n_cells`` counts distinct cells.
    """
    demand = read_layer(spark, inputs, "demand_grid")
    return roll_up_blank_spots(
        demand, load_unified_signal(spark, inputs, home_operator)
    )


def blank_spot_priority(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Rank the home operator's blank spots by remediation priority.

    Cells with more subscriber-hours rank first, with ties broken by higher attractiveness.
    """
    blank_cells = load_blank_cell_ids(spark, inputs, home_operator)
    demand = read_layer(spark, inputs, "demand_grid")
    return prioritise_blank_cells(
        blank_cells, demand, load_presence_counts(spark, inputs)
    )


def subscriber_blank_exposure(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Measure each subscriber's exposure to blank cells as an indicator of churn risk."""
    blank_cells = materialise(load_blank_cell_ids(spark, inputs, home_operator))
    return measure_exposure(hourly_cell_track(spark, inputs), blank_cells)
