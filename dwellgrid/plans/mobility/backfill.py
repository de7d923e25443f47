"""Point-in-time backfill of the attractiveness index, using the demand model as of each day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.plans.layers.demand import EDIT_COLUMNS, build_daily_history
from dwellgrid.plans.mobility.attractiveness import (
    DEMAND_FACTORS,
    add_attractiveness_index,
    normalise_presence,
)
from dwellgrid.plans.mobility.counts import COUNT_KEY, load_presence_counts
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise


def score_as_of(counts: DataFrame, demand: DataFrame, edits: DataFrame) -> DataFrame:
    """Score each count using its cell's demand rows as of the end of the count's date."""
    columns = ["objectid", "grid_id", *DEMAND_FACTORS]
    versions = build_daily_history(
        demand.select(columns), edits.select(*EDIT_COLUMNS, *columns)
    )
    joined = (
        counts.join(versions, "grid_id")
        .filter("valid_from IS NULL OR valid_from <= date")
        .filter("valid_to IS NULL OR date < valid_to")
    )
    return add_attractiveness_index(normalise_presence(materialise(joined))).select(
        "objectid",
        *COUNT_KEY,
        F.col("last_edit_id").alias("edit_id"),
        "sum_device",
        "poi_attractiveness",
        "poi_attractiveness_class",
    )


def index_as_of_demand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each past day using the demand model as of the end of that day.

    Later edits to the model therefore do not change earlier scores. ``edit_id`` identifies the
    edit used for each score, and is null for an unedited demand row.
    """
    demand = read_layer(spark, inputs, "demand_grid")
    edits = read_layer(spark, inputs, "demand_edits")
    return score_as_of(load_presence_counts(spark, inputs), demand, edits)
