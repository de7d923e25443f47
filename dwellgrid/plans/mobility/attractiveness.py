"""The attractiveness index: a weighted sum of each cell's observed presence and demand factors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dwellgrid.functions.scoring import classify, weighted_index
from dwellgrid.operators.totals import min_max_normalise
from dwellgrid.plans.mobility.counts import load_presence_counts
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import ADMIN_AREA_FIELDS
from dwellgrid.sources.scratch import materialise

# Weights for presence, points of interest, proximity to built-up land and proximity to roads.
INDEX_WEIGHTS = {
    "norm_sum_device": 0.5,
    "norm_poi_minmaxdefault": 0.45,
    "norm_distbuiltup_invminmax": 0.03,
    "norm_distroad_invminmax": 0.02,
}
INDEX_DIGITS = 3
DEMAND_FACTORS = tuple(term for term in INDEX_WEIGHTS if term != "norm_sum_device")

# Index class labels and the thresholds between consecutive classes.
CLASS_LABELS = ("Low", "Moderate", "High", "Very High")
CLASS_BREAKS = (0.25, 0.5, 0.75)

INDEX_FIELDS = f"""
    {ADMIN_AREA_FIELDS}, grid_id string, hour_class string, datetime_class string,
    start_date_time_utc string, end_date_time_utc string, sum_device bigint, relative_value int,
    poi_domcategory string, poi_attractiveness double, poi_attractiveness_class string,
    shape__area double, shape__length double"""


def normalise_presence(counts_with_demand: DataFrame) -> DataFrame:
    """Add ``norm_sum_device``, min-max normalised across all joined count and demand rows."""
    return min_max_normalise(counts_with_demand, {"sum_device": "norm_sum_device"})


def add_attractiveness_index(
    normalised: DataFrame, weights: Mapping[str, float] = INDEX_WEIGHTS
) -> DataFrame:
    """Add ``poi_attractiveness`` and its class; both are null if a weighted term is missing."""
    if not weights or not weights.keys() <= INDEX_WEIGHTS.keys():
        raise ValueError(
            f"weights must be given for some of {', '.join(INDEX_WEIGHTS)}"
        )
    scored = normalised.withColumn(
        "poi_attractiveness", weighted_index(weights, INDEX_DIGITS)
    )
    label = classify("poi_attractiveness", CLASS_BREAKS, CLASS_LABELS)
    return scored.withColumn("poi_attractiveness_class", label)


def score_presence(counts: DataFrame, demand: DataFrame) -> DataFrame:
    """Join counts to demand rows on ``grid_id`` and score each row. Scans both inputs twice."""
    return add_attractiveness_index(normalise_presence(counts.join(demand, "grid_id")))


def scored_presence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ``attractiveness_index`` scores and all their terms for downstream reports."""
    demand = read_layer(spark, inputs, "demand_grid")
    return score_presence(materialise(load_presence_counts(spark, inputs)), demand)
