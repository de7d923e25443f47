"""Prediction of crowdsourced signal per cell from the coverage model and demand factors.

Cells are split into folds, and each is scored by a model fitted to the other folds. A cell's own
measurements never leak into its score, so the out-of-fold errors on measured cells estimate the
error on unmeasured ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import clamp, finite_or_null
from dwellgrid.functions.signal import (
    HOME_OPERATOR,
    MAX_DBM,
    MIN_DBM,
    SIGNAL_CLASSES,
    has_signal_class,
    is_weakest_class,
)
from dwellgrid.operators.partitioning import salted_join
from dwellgrid.operators.regression import fit_linear, prediction
from dwellgrid.operators.tiles import TILE_KEY, with_tile
from dwellgrid.plans.coverage.interpolation import compute_mean_levels
from dwellgrid.plans.coverage.job import load_crowd_signal, load_modelled_signal
from dwellgrid.plans.layers.directory import MIDPOINT, build_cell_directory
from dwellgrid.plans.mobility.attractiveness import DEMAND_FACTORS
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

N_FOLDS = 5
FEATURES = ("modelled_dbm", *DEMAND_FACTORS)

# Cells missing from the coverage model fall back to the mean of a tile this wide, then to a default.
BLOCK_SIZE_M = 3000.0
TYPICAL_DBM = -100.0
TYPICAL_FACTOR = 0.5

# An operator's offset from the pooled model is shrunk by half when estimated from this many cells.
SHRINKAGE_CELLS = 5

_RIDGE = 0.1
_MIN_UNEXPLAINED_VARIANCE = 1e-3


def build_cell_features(demand: DataFrame, modelled: DataFrame) -> DataFrame:
    """Return the ``fold`` and ``FEATURES`` of each directory cell, with missing values imputed."""
    levels = build_cell_directory(demand, *DEMAND_FACTORS).join(
        compute_mean_levels(modelled), "grid_id", "left"
    )
    tiled = with_tile(levels, *MIDPOINT, BLOCK_SIZE_M)
    cells = materialise(
        tiled.select("grid_id", "measured_dbm", *DEMAND_FACTORS, *TILE_KEY)
    )
    tile_means = cells.groupBy(*TILE_KEY).agg(F.avg("measured_dbm").alias("block_dbm"))
    factors = [
        clamp(F.coalesce(finite_or_null(name), F.lit(TYPICAL_FACTOR)), 0.0, 1.0).alias(
            name
        )
        for name in DEMAND_FACTORS
    ]
    return cells.join(tile_means, TILE_KEY).select(
        "grid_id",
        F.pmod(F.hash("grid_id"), F.lit(N_FOLDS)).alias("fold"),
        F.coalesce("measured_dbm", "block_dbm", F.lit(TYPICAL_DBM)).alias(
            "modelled_dbm"
        ),
        *factors,
    )


def explode_folds(cells: DataFrame) -> DataFrame:
    """Replicate each row per ``fold``, marked for training (``is_example``) in all but its own."""
    return (
        cells.withColumnRenamed("fold", "own_fold")
        .withColumn("fold", F.explode(F.lit(list(range(N_FOLDS)))))
        .withColumn("is_example", F.col("fold") != F.col("own_fold"))
    )


def cross_fit(cells: DataFrame, target: str) -> DataFrame:
    """Return one model row per ``fold``, fitted to the other folds' cells with a non-null target."""
    training = explode_folds(cells.filter(F.isnotnull(target))).filter("is_example")
    return F.broadcast(
        materialise(fit_linear(training, ["fold"], FEATURES, target, _RIDGE))
    )


def predict_levels(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Predict each measured operator's level in every cell: a pooled fit plus an operator offset."""
    measured = materialise(cells.join(levels, "grid_id"))
    models = cross_fit(measured, "measured_dbm")
    pooled_prediction = prediction(FEATURES)
    residual = F.when(F.col("is_example"), F.col("measured_dbm") - pooled_prediction)
    offsets = materialise(
        explode_folds(measured)
        .join(models, "fold", "left")
        .groupBy("fold", "operator")
        .agg(
            (F.sum(residual) / (F.count(residual) + SHRINKAGE_CELLS)).alias("offset_db")
        )
    )
    baseline = F.coalesce(pooled_prediction, "modelled_dbm").alias("base_dbm")
    baselines = materialise(
        cells.join(models, "fold", "left").select("grid_id", "fold", baseline)
    )
    level = F.col("base_dbm") + F.zeroifnull("offset_db")
    join_keys = ["grid_id", "operator"]
    return (
        salted_join(baselines, offsets, ["fold"])
        .join(measured.select(*join_keys, "measured_dbm"), join_keys, "left")
        .select(
            *join_keys,
            "measured_dbm",
            clamp(level, MIN_DBM, MAX_DBM).alias("predicted_dbm"),
        )
    )


def label_observed_blanks(crowd: DataFrame, home_operator: str) -> DataFrame:
    """Label each cell with classified home-operator readings by whether any is the weakest class."""
    readings = crowd.filter(
        (F.col("operator") == home_operator) & has_signal_class(SIGNAL_CLASSES)
    )
    return readings.groupBy("grid_id").agg(
        F.bool_or(is_weakest_class()).alias("observed_blank")
    )


def estimate_blank_probability(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate each cell's blank spot probability using linear discriminant analysis.

    The discriminant's log-odds are a rescaled least-squares fit of the binary outcome, so one
    pass fits all folds (Hastie, Tibshirani and Friedman, "The Elements of Statistical Learning").
    """
    outcome = F.col("observed_blank").cast("int")
    labelled = materialise(
        cells.join(labels, "grid_id", "left").withColumn("outcome", outcome)
    )
    prior = F.col("mean_target")
    r_squared = F.col("r_squared")
    unexplained_variance = F.greatest(1 - r_squared, F.lit(_MIN_UNEXPLAINED_VARIANCE))
    class_midpoint = prior * unexplained_variance + r_squared / 2
    log_odds = F.log(F.try_divide(prior, 1 - prior)) + F.try_divide(
        prediction(FEATURES) - class_midpoint,
        prior * (1 - prior) * unexplained_variance,
    )
    # Fall back to the prior (0 or 1) for single-class training data, and to 0.5 if there is none.
    risk = F.coalesce(1 / (1 + F.exp(-log_odds)), prior, F.lit(0.5))
    scored = labelled.join(cross_fit(labelled, "outcome"), "fold", "left")
    return scored.select("grid_id", "observed_blank", risk.alias("risk"))


def _load_cell_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    demand = read_layer(spark, inputs, "demand_grid")
    return build_cell_features(demand, load_modelled_signal(spark, inputs))


def crowd_signal_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict the crowdsourced signal level per operator and cell, including unmeasured cells."""
    levels = compute_mean_levels(load_crowd_signal(spark, inputs))
    return predict_levels(_load_cell_features(spark, inputs), levels)


def blank_spot_risk_model(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Estimate each cell's probability of a home-operator reading in the weakest signal class.

    Unmeasured cells with a high ``risk`` are candidates for a drive test.
    """
    labels = label_observed_blanks(load_crowd_signal(spark, inputs), home_operator)
    return estimate_blank_probability(_load_cell_features(spark, inputs), labels)
