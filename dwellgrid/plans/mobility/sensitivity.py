"""Sensitivity of the attractiveness index to its manually chosen weights."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.scoring import classify, weighted_index
from dwellgrid.operators.ranking import with_global_row_number
from dwellgrid.plans.mobility.attractiveness import (
    CLASS_BREAKS,
    INDEX_DIGITS,
    INDEX_WEIGHTS,
    scored_presence,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise, materialise_with_metric

Scenarios = Mapping[str, Mapping[str, float]]

STANDARD = "standard"
SCENARIOS = {
    STANDARD: INDEX_WEIGHTS,
    "presence": dict(zip(INDEX_WEIGHTS, (0.8, 0.15, 0.03, 0.02))),
    "places": dict(zip(INDEX_WEIGHTS, (0.2, 0.75, 0.03, 0.02))),
    "equal": dict.fromkeys(INDEX_WEIGHTS, 0.25),
}


def compare_scenarios(scored: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Compute each cell's mean index, class changes and rank under each weighting scenario."""
    weight_sets = {STANDARD: INDEX_WEIGHTS, **scenarios}
    scores = F.array(
        *(weighted_index(weights, INDEX_DIGITS) for weights in weight_sets.values())
    )

    def classify_score(score: Column) -> Column:
        return classify(score, CLASS_BREAKS, range(len(CLASS_BREAKS) + 1))

    class_delta = classify_score(F.col("score")) - classify_score(F.col("scores")[0])
    # Sum whole numbers and divide once so that equal means get identical floating-point values.
    scale = 10**INDEX_DIGITS
    mean = F.sum(F.round(F.col("score") * scale)) / (F.count("*") * scale)
    cell_stats, n_rows = materialise_with_metric(
        scored.filter(F.isnotnull("poi_attractiveness"))
        .select("grid_id", scores.alias("scores"))
        .select("*", F.posexplode("scores").alias("number", "score"))
        .groupBy("number", "grid_id")
        .agg(
            F.count("*").alias("n_rows"),
            mean.alias("mean_index"),
            F.count_if(class_delta > 0).alias("n_up"),
            F.count_if(class_delta < 0).alias("n_down"),
        ),
        F.count("*"),
    )
    sort_order = (F.asc("number"), F.desc("mean_index"), F.asc("grid_id"))
    numbered = materialise(with_global_row_number(cell_stats, "place", *sort_order))
    rank = F.min("place") - F.col("number").cast("bigint") * (
        n_rows // len(weight_sets)
    )
    ranks = numbered.groupBy("number", "mean_index").agg(rank.alias("cell_rank"))
    baseline_rank = F.min_by("cell_rank", "number").over(Window.partitionBy("grid_id"))
    comparison = cell_stats.join(ranks, ["number", "mean_index"]).select(
        F.lit(list(weight_sets))[F.col("number")].alias("scenario"),
        *("grid_id", "n_rows", "mean_index", "n_up", "n_down", "cell_rank"),
        (baseline_rank - F.col("cell_rank")).alias("rank_gain"),
    )
    return comparison.filter(F.col("scenario").isin(*scenarios))


def index_weight_sensitivity(
    spark: SparkSession, inputs: Inputs, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Report how sensitive each cell's class and rank are to the index weights.

    Each scenario is a named set of weights and is compared with the 'standard' baseline, which
    defaults to ``INDEX_WEIGHTS``. ``n_up`` and ``n_down`` count the scores that change class.
    Tied cells share a rank.
    """
    return compare_scenarios(scored_presence(spark, inputs), scenarios)
