"""Export of polygon layers to open formats for use in other tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.sources.addresses import Inputs, Layers
from dwellgrid.sources.layers import FORMATS, read_layer, write_layer
from dwellgrid.sources.scratch import create_scratch_folder


def layer_round_trip(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    layer: str = "demand_grid",
) -> DataFrame:
    """Export a polygon layer in every supported format, then read back and union the exports.

    The result has ring and vertex counts in place of ``rings``. An existing export is never
    overwritten.
    """
    output_dir = output_dir or create_scratch_folder(spark, "export")
    original = read_layer(spark, inputs, layer)
    exports = []
    for file_format in FORMATS:
        address = write_layer(original, output_dir, layer, file_format)
        reloaded = read_layer(spark, Layers(addresses={layer: address}), layer)
        exports.append(reloaded.select(F.lit(file_format).alias("format"), "*"))
    geometry_counts = {
        "n_rings": F.array_size("rings"),
        "n_vertices": F.array_size(F.flatten(F.array_compact("rings"))),
    }
    return reduce(DataFrame.union, exports).withColumns(geometry_counts).drop("rings")
