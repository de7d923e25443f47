"""Regression of observed presence on the demand factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators.regression import fit_linear
from dwellgrid.plans.mobility.attractiveness import scored_presence
from dwellgrid.sources.addresses import Inputs

# Maps each demand factor to the output column for its fitted weight.
FITTED_WEIGHTS = {
    "norm_poi_minmaxdefault": "w_poi",
    "norm_distbuiltup_invminmax": "w_builtup",
    "norm_distroad_invminmax": "w_road",
}


def fit_weights(scores: DataFrame) -> DataFrame:
    """Regress normalised presence on the demand factors for each day part."""
    complete_rows = scores.filter(F.isnotnull("poi_attractiveness"))
    models = fit_linear(
        complete_rows, ["hour_class"], list(FITTED_WEIGHTS), "norm_sum_device"
    )
    weights = [
        F.col(f"slope_{factor}").alias(name) for factor, name in FITTED_WEIGHTS.items()
    ]
    return models.select("hour_class", "n_rows", "intercept", *weights, "r_squared")


def index_weight_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate demand factor weights from observed presence, to calibrate the manually set ones.

    Returns one least-squares fit per day part, null where the fit is underdetermined.
    """
    return fit_weights(scored_presence(spark, inputs))
