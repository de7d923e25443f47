"""Prediction of a subscriber's cell in the next hour from past transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import hours_interval
from dwellgrid.operators.totals import with_global_aggregates
from dwellgrid.plans.movement.track import hourly_cell_track, with_next_cell
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

TEST_DAYS = 3

# Grouping keys for each prediction basis, in fallback order from most to least specific.
BASIS_KEYS = {"personal": ["imsi", "hour_class", "grid_id"], "cell": ["grid_id"]}


def learn_destinations(transitions: DataFrame, basis: str) -> DataFrame:
    """Return the most frequent destination and its probability for each group of ``basis``."""
    top_destination = F.min(F.struct(F.negative("count"), "next_grid_id"))[
        "next_grid_id"
    ]
    prediction = _prediction_struct(
        top_destination, basis, F.max("count") / F.sum("count")
    )
    destination_counts = transitions.groupBy(*BASIS_KEYS[basis], "next_grid_id").count()
    return destination_counts.groupBy(*BASIS_KEYS[basis]).agg(prediction.alias(basis))


def predict_next_cells(track: DataFrame, test_days: int) -> DataFrame:
    """Predict the transitions that end in the track's last ``test_days`` from all earlier ones."""
    hourly = materialise(
        with_next_cell(track.select("imsi", "hour_ts", "grid_id", "hour_class"))
    )
    last_date = F.to_date(F.max("hour_ts")).alias("last_date")
    transitions = with_global_aggregates(
        hourly.filter(F.isnotnull("next_grid_id")), hourly, last_date
    )
    is_test = (
        F.datediff("last_date", F.to_date(F.col("hour_ts") + hours_interval(1)))
        < test_days
    )
    train_set = transitions.filter(~is_test)
    test_set = transitions.filter(is_test)
    for basis, join_keys in BASIS_KEYS.items():
        test_set = test_set.join(
            learn_destinations(train_set, basis), join_keys, "left"
        )
    fallback = _prediction_struct(F.col("grid_id"), "stay", F.lit(None).cast("double"))
    return test_set.withColumn("guess", F.coalesce(*BASIS_KEYS, fallback)).select(
        "imsi",
        "hour_ts",
        "grid_id",
        F.col("next_grid_id").alias("actual_grid_id"),
        "guess.*",
    )


def _prediction_struct(cell: Column, basis: str, probability: Column) -> Column:
    return F.struct(
        cell.alias("predicted_grid_id"),
        F.lit(basis).alias("basis"),
        probability.alias("probability"),
    )


def next_cell_model(
    spark: SparkSession, inputs: Inputs, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict each subscriber's cell one hour ahead, using the last ``test_days`` as the test set.

    Uses the subscriber's most frequent destination for the cell and day part ('personal'), falling
    back to the cell's most frequent destination overall ('cell'), then to the same cell ('stay').
    """
    return predict_next_cells(hourly_cell_track(spark, inputs), test_days)
