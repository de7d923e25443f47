"""Traffic per road, computed from all raw pings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import from_seconds
from dwellgrid.functions.dayparts import hour_class
from dwellgrid.operators.snapping import snap_to_edges
from dwellgrid.operators.traces import link_fixes
from dwellgrid.plans.roads.network import road_edges
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer

MAX_ROAD_DISTANCE_M = 100.0


def count_traffic(pings: DataFrame, roads: DataFrame, max_distance: float) -> DataFrame:
    """Aggregate pings, subscribers and dwell time by nearest road, date and day part."""
    edges = road_edges(roads).withColumnRenamed("road_id", "id")
    snap = partial(
        snap_to_edges, edges=edges, max_distance=max_distance, how="left", stored=True
    )
    linked_fixes = link_fixes(pings, label=snap)
    snapped = linked_fixes.filter(F.isnotnull("id")).withColumn(
        "time", from_seconds("second")
    )
    keys = {
        "road_id": F.col("id"),
        "date": F.to_date("time"),
        "hour_class": hour_class("time"),
    }
    measures = {
        "n_pings": F.sum("n_pings"),
        "n_subscribers": F.count_distinct("imsi"),
        "dwell_seconds": F.sum("duration"),
    }
    totals = snapped.withColumns(keys).groupBy(*keys)
    totals = totals.agg(*(measure.alias(name) for name, measure in measures.items()))
    return totals.join(roads, "road_id").select(*keys, "road_class", *measures)


def road_traffic_volumes(
    spark: SparkSession, inputs: Inputs, max_distance: float = MAX_ROAD_DISTANCE_M
) -> DataFrame:
    """Count subscribers on or near each road, per date and day part.

    Each ping, moving or stationary, is assigned only to its nearest road within ``max_distance``.
    """
    roads = read_layer(spark, inputs, "roads")
    return count_traffic(read_layer(spark, inputs, "pings"), roads, max_distance)
