"""End-to-end run of the mobility and coverage jobs, with results published as GIS layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dwellgrid.functions.polygons import count_wkt_parts, point_wkt, to_wkt
from dwellgrid.plans.coverage.job import BLANK_SPOTS, COVERAGE, blank_spot_categories
from dwellgrid.plans.mobility.job import INDEX, MobilityJob
from dwellgrid.plans.mobility.locations import LOCATIONS
from dwellgrid.sources.addresses import Inputs, Layers
from dwellgrid.sources.layers import publish_layers, read_layer
from dwellgrid.sources.scratch import create_scratch_folder

INPUT_LAYERS = ("pings", "aoi_cells", "demand_grid", "signal_own", "signal_crowd")

# Columns selected from each published layer for the overview.
_OVERVIEW_COLUMNS = {
    INDEX.name: [
        "grid_id feature_id",
        "start_date_time_utc",
        "poi_attractiveness_class label",
    ],
    LOCATIONS.name: ["imsi_date feature_id"],
    COVERAGE.name: ["grid_id feature_id", "signal_strength_category label"],
    BLANK_SPOTS.name: ["grid_id feature_id", "blank_spot_status label"],
}


def list_features(name: str, layer: DataFrame) -> DataFrame:
    """Select the feature id, label and geometry of each row in a published layer."""
    geometry_expr = "shape geometry" if "shape" in layer.columns else "geometry"
    features = layer.selectExpr(
        f"'{name}' layer", *_OVERVIEW_COLUMNS[name], geometry_expr
    )
    return (
        features.select("*", *count_wkt_parts("geometry"))
        if name == INDEX.name
        else features
    )


def result_layer_publish(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the mobility and coverage jobs and publish their four layers for GIS and other tools.

    Each layer is written to a plain directory such as ``attractiveness_index.parquet`` with all
    its columns and its geometry as WKT in ``geometry`` or ``shape``. A rerun replaces the layers.
    Returns an overview of every row, read back from the published layers.
    """
    for name in INPUT_LAYERS:
        read_layer(spark, inputs, name)
    store = (
        MobilityJob(spark, inputs, create_scratch_folder(spark, "results")).run().store
    )
    blank_spot_categories(spark, inputs, store.folder.path)
    layers = {
        INDEX.name: store.read(INDEX).withColumn("geometry", to_wkt("rings")),
        LOCATIONS.name: store.read(LOCATIONS).withColumn(
            "geometry", point_wkt("cx", "cy")
        ),
        COVERAGE.name: store.read(COVERAGE),
        BLANK_SPOTS.name: store.read(BLANK_SPOTS),
    }
    addresses = publish_layers(
        layers, output_dir or create_scratch_folder(spark, "export"), file_format
    )
    features = (
        list_features(
            name, read_layer(spark, Layers(None, addresses), name, df.schema.toDDL())
        )
        for name, df in layers.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), features
    )
