"""Global aggregates and min-max normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.scoring import min_max_scale


def with_global_aggregates(
    df: DataFrame, source: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add named aggregates over all of ``source`` to every row, using one scalar subquery.

    This scans ``source``, so materialise it first if it is expensive to compute.
    """
    totals = source.select(F.struct(*aggregates)).scalar()
    return df.withColumn("totals", totals).select("*", "totals.*").drop("totals")


def min_max_normalise(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns min-max scaled to [0, 1]; ``columns`` maps input names to output names.

    A constant input column produces an all-null output column.
    """
    min_values = F.struct(*(F.min(name).alias(name) for name in columns)).alias("lows")
    max_values = F.struct(*(F.max(name).alias(name) for name in columns)).alias("highs")
    scaled = {
        output_col: min_max_scale(
            input_col, F.col("lows")[input_col], F.col("highs")[input_col]
        )
        for input_col, output_col in columns.items()
    }
    return (
        with_global_aggregates(df, df, min_values, max_values)
        .withColumns(scaled)
        .drop("lows", "highs")
    )
