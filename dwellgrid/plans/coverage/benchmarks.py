"""Benchmark operators against each other and validate the coverage model against measurements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import zero_below
from dwellgrid.functions.signal import (
    HOME_OPERATOR,
    SIGNAL_CLASSES,
    has_signal_class,
    is_measured,
    is_weakest_class,
)
from dwellgrid.plans.coverage.job import load_crowd_signal, load_modelled_signal
from dwellgrid.sources.addresses import Inputs

# Errors below this are reported as 0.
MIN_ERROR_DB = 1e-6


def summarise_signal_classes(crowd: DataFrame) -> DataFrame:
    """Aggregate class counts, weakest-class share and mean signal level by regency and operator."""
    n_classified = F.count_if(has_signal_class(SIGNAL_CLASSES))
    return crowd.groupBy("wadmpr", "wadmkk", "operator").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("grid_id").alias("n_cells"),
        *(
            F.count_if(has_signal_class([name])).alias(f"n_{name.lower()}")
            for name in SIGNAL_CLASSES
        ),
        (F.count("*") - n_classified).alias("n_other"),
        F.try_divide(F.count_if(is_weakest_class()), n_classified).alias("weak_share"),
        F.avg(F.when(is_measured(), F.col("signal_strength_dbm"))).alias("mean_dbm"),
    )


def compare_with_model(modelled: DataFrame, measured: DataFrame) -> DataFrame:
    """Compute the signal class confusion matrix, with bias and RMSE, for each province.

    Uses each source's latest valid row (highest ``objectid``) per cell.
    """

    def get_latest_per_cell(signal: DataFrame, alias: str) -> DataFrame:
        record = F.struct("wadmpr", "signal_strength_category", "signal_strength_dbm")
        valid_signal = signal.filter(F.isnotnull("grid_id") & is_measured())
        return valid_signal.groupBy("grid_id").agg(
            F.max_by(record, "objectid").alias(alias)
        )

    pairs = get_latest_per_cell(modelled, "model").join(
        get_latest_per_cell(measured, "crowd"), "grid_id"
    )
    error = F.col("model.signal_strength_dbm") - F.col("crowd.signal_strength_dbm")
    return pairs.groupBy(
        "model.wadmpr",
        F.col("model.signal_strength_category").alias("model_category"),
        F.col("crowd.signal_strength_category").alias("crowd_category"),
    ).agg(
        F.count("*").alias("n_cells"),
        zero_below(F.avg(error), MIN_ERROR_DB).alias("bias_db"),
        zero_below(F.sqrt(F.avg(error * error)), MIN_ERROR_DB).alias("rmse_db"),
    )


def rank_home_operator(crowd: DataFrame, home_operator: str) -> DataFrame:
    """Return the home operator's best signal level and rank, and its strongest rival, per cell."""
    ranked = (
        crowd.dropna(subset=["grid_id", "operator"])
        .filter(is_measured())
        .groupBy("grid_id", "operator")
        .agg(F.max("signal_strength_dbm").alias("dbm"))
        .withColumn(
            "place", F.rank().over(Window.partitionBy("grid_id").orderBy(F.desc("dbm")))
        )
    )
    is_home = F.col("operator") == home_operator
    entry = F.struct("place", "operator", "dbm")
    home_entry = F.min(F.when(is_home, entry))
    best_rival = F.min(F.when(~is_home, entry))
    return ranked.groupBy("grid_id").agg(
        F.count("*").cast("int").alias("n_operators"),
        home_entry["dbm"].alias("own_dbm"),
        home_entry["place"].alias("own_rank"),
        best_rival["operator"].alias("best_rival"),
        best_rival["dbm"].alias("rival_dbm"),
    )


def operator_coverage_shares(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the operators in each regency using crowdsourced measurements.

    ``weak_share`` is the fraction of validly classified rows in the weakest class, and
    ``mean_dbm`` excludes placeholder signal levels.
    """
    return summarise_signal_classes(load_crowd_signal(spark, inputs))


def model_crowd_agreement(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Compare the coverage model with crowdsourced measurements.

    Returns one row per province and class pair. A positive ``bias_db`` means the model
    overestimates signal strength.
    """
    measured = load_crowd_signal(spark, inputs).filter(
        F.col("operator") == home_operator
    )
    return compare_with_model(load_modelled_signal(spark, inputs), measured)


def cell_operator_standing(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Compare the home operator's signal with that of its strongest rival in each cell.

    Operators are ranked by their best measurement in the cell.
    """
    return rank_home_operator(load_crowd_signal(spark, inputs), home_operator)
