"""Data quality checks to run on the grid layers before joining them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.polygons import is_closed, is_usable, perimeter, polygon_area
from dwellgrid.functions.text import normalise_key
from dwellgrid.operators.partitioning import repartition_rows
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer

KEY_COUNTS = {
    "aoi_cells": "n_aoi",
    "demand_grid": "n_demand",
    "signal_own": "n_own",
    "signal_crowd": "n_crowd",
}
POLYGON_IDS = {"aoi_cells": "objectid", "study_zones": "zone_id"}


def audit_keys(keys: DataFrame) -> DataFrame:
    """Count each ``grid_id`` per ``layer`` and classify how it would join to the demand layer."""
    counts = keys.groupBy("grid_id").agg(
        *(
            F.count_if(F.col("layer") == layer).alias(name)
            for layer, name in KEY_COUNTS.items()
        )
    )
    n_demand = F.col("n_demand")
    n_demand_by_normalised_key = F.max(n_demand).over(
        Window.partitionBy(normalise_key("grid_id"))
    )
    verdict = (
        F.when(F.isnull("grid_id"), "null_key")
        .when(n_demand > 1, "multiplied")
        .when(n_demand == 1, "ok")
        .when(n_demand_by_normalised_key > 0, "misspelt")
        .otherwise("no_demand")
    )
    return counts.withColumn("verdict", verdict)


def validate_polygons(polygons: DataFrame) -> DataFrame:
    """Replace ``rings`` with a validation ``status`` and, for usable polygons, geometry metrics."""
    status = (
        F.when(F.isnull("rings") | (F.size("rings") == 0), "missing")
        .when(~is_usable("rings"), "broken")
        .when(~is_closed("rings"), "unclosed")
        .otherwise("ok")
    )
    metrics = {
        "n_vertices": F.size(F.flatten("rings")),
        "perimeter": perimeter("rings"),
        "area": polygon_area("rings"),
    }
    is_measurable = F.col("status").isin("ok", "unclosed")
    return (
        polygons.withColumn("status", status)
        .withColumns(
            {name: F.when(is_measurable, value) for name, value in metrics.items()}
        )
        .drop("rings")
    )


def layer_key_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag grid keys whose rows would be dropped or duplicated by a join with the demand layer.

    Join keys must match exactly. A key is 'misspelt' if it differs only in case or padding.
    """
    keys = [
        read_layer(spark, inputs, layer).select(F.lit(layer).alias("layer"), "grid_id")
        for layer in KEY_COUNTS
    ]
    return audit_keys(reduce(DataFrame.union, keys))


def polygon_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the validation status and geometry metrics of each cell and zone polygon.

    Spatial joins silently skip 'missing' and 'broken' polygons, and close 'unclosed' ones.
    """
    polygons = [
        read_layer(spark, inputs, layer).select(
            F.lit(layer).alias("layer"), F.col(id_col).alias("feature_id"), "rings"
        )
        for layer, id_col in POLYGON_IDS.items()
    ]
    return validate_polygons(repartition_rows(reduce(DataFrame.union, polygons)))
