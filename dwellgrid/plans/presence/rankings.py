"""Summaries of the attractiveness index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.plans.mobility.attractiveness import (
    CLASS_LABELS,
    INDEX_DIGITS,
    scored_presence,
)
from dwellgrid.sources.addresses import Inputs

TOP_CELLS = 10


def rank_cells(scores: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` cells by mean index for each regency and day part."""
    group_keys = ["wadmpr", "wadmkk", "hour_class"]
    # Sum in whole thousandths so that floating-point error cannot break ties between equal means.
    scale = 10**INDEX_DIGITS
    mean_index = F.sum(F.rint(F.col("poi_attractiveness") * scale)) / (
        F.count("*") * scale
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("mean_index"), "grid_id"
    )
    return (
        scores.filter(F.isnotnull("poi_attractiveness"))
        .groupBy(*group_keys, "grid_id")
        .agg(mean_index.alias("mean_index"), F.count("*").alias("n_rows"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(*group_keys, "position", "grid_id", "mean_index", "n_rows")
    )


def compare_categories(scores: DataFrame) -> DataFrame:
    """Summarise presence and the index distribution per dominant category and day part.

    The exact median uses little memory, as Spark keeps one count per distinct rounded score.
    """
    index_class = F.col("poi_attractiveness_class")
    class_counts = [
        F.count_if(index_class == label).alias(f"n_{label.lower().replace(' ', '_')}")
        for label in CLASS_LABELS
    ]
    return scores.groupBy("poi_domcategory", "hour_class").agg(
        F.count_distinct("grid_id").alias("n_cells"),
        F.sum("sum_device").alias("device_hours"),
        *class_counts,
        F.count_if(index_class.isNull()).alias("n_unscored"),
        F.avg("poi_attractiveness").alias("mean_index"),
        F.median("poi_attractiveness").alias("median_index"),
    )


def top_attractive_cells(
    spark: SparkSession, inputs: Inputs, top: int = TOP_CELLS
) -> DataFrame:
    """Return the cells with the highest mean attractiveness index per regency and day part."""
    return rank_cells(scored_presence(spark, inputs), top)


def poi_category_attractiveness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise presence and attractiveness by day part and each cell's dominant POI category."""
    return compare_categories(scored_presence(spark, inputs))
