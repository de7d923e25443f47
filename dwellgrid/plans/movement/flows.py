"""Flows and routes between cells, and analysis of the resulting movement graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.clock import hours_interval
from dwellgrid.functions.dayparts import hour_class
from dwellgrid.operators.communities import modularity_communities
from dwellgrid.operators.components import add_group_stats
from dwellgrid.operators.pagerank import page_rank
from dwellgrid.plans.movement.track import (
    hourly_cell_track,
    track_order_window,
    with_next_cell,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

MIN_ROUTE_DAYS = 3
DAMPING = 0.85

ENDPOINT_COLUMNS = ("from_grid_id", "to_grid_id")
ROUTE_COLUMNS = ("first_grid_id", "second_grid_id", "third_grid_id")


def list_moves(track: DataFrame) -> DataFrame:
    """Return each cell change between consecutive hours, labelled with the arrival day part."""
    moves = with_next_cell(track).filter("next_grid_id != grid_id")
    return moves.select(
        "imsi",
        F.col("grid_id").alias("from_grid_id"),
        F.col("next_grid_id").alias("to_grid_id"),
        hour_class(F.col("hour_ts") + hours_interval(1)).alias("hour_class"),
    )


def count_flows(track: DataFrame) -> DataFrame:
    """Count moves, distinct subscribers and net flow per origin, destination and day part."""
    pair_window = Window.partitionBy(
        F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS), "hour_class"
    )
    return (
        list_moves(track)
        .groupBy(*ENDPOINT_COLUMNS, "hour_class")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("imsi").alias("n_subscribers"),
        )
        .withColumn(
            "net_moves", 2 * F.col("n_moves") - F.sum("n_moves").over(pair_window)
        )
    )


def count_routes(track: DataFrame, min_days: int) -> DataFrame:
    """Count the three-cell sequences that occur on at least ``min_days`` subscriber-days."""
    window = track_order_window("date")
    stops = [
        F.lead("grid_id", i).over(window).alias(name)
        for i, name in enumerate(ROUTE_COLUMNS)
    ]
    return (
        track.withColumn("date", F.to_date("hour_ts"))
        .withColumn("stayed", F.equal_null("grid_id", F.lag("grid_id").over(window)))
        .filter("NOT stayed")
        .select("imsi", "date", *stops)
        .filter(F.isnotnull(ROUTE_COLUMNS[-1]))
        .distinct()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("n_days"),
            F.count_distinct("imsi").alias("n_subscribers"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def build_move_graph(track: DataFrame) -> DataFrame:
    """Build the directed cell graph, weighted by move count and materialised for reuse."""
    return materialise(
        list_moves(track)
        .groupBy(*ENDPOINT_COLUMNS)
        .count()
        .toDF("src", "dst", "weight")
    )


def cell_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count moves per origin cell, destination cell and arrival day part.

    A move requires locations in two consecutive hours; cell changes across a gap are excluded.
    """
    return count_flows(hourly_cell_track(spark, inputs))


def frequent_cell_routes(
    spark: SparkSession, inputs: Inputs, min_days: int = MIN_ROUTE_DAYS
) -> DataFrame:
    """Find frequently travelled three-cell routes.

    Dwell time in each cell is ignored, and a route counts once per subscriber and day.
    """
    return count_routes(hourly_cell_track(spark, inputs), min_days)


def cell_flow_rank(
    spark: SparkSession, inputs: Inputs, damping: float = DAMPING
) -> DataFrame:
    """Rank cells by PageRank on the movement graph to identify the main destinations."""
    ranks = page_rank(build_move_graph(hourly_cell_track(spark, inputs)), damping)
    return ranks.toDF("grid_id", "score", "moves_in", "moves_out")


def mobility_communities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect communities of cells with mostly internal moves, ignoring administrative boundaries.

    Each community is connected by its internal moves and identified by its smallest ``grid_id``.
    """
    members = modularity_communities(build_move_graph(hourly_cell_track(spark, inputs)))
    labelled = add_group_stats(members, "community").select(
        "node", "least_node", "n_nodes", "degree"
    )
    return labelled.toDF("grid_id", "community_id", "community_cells", "degree")
