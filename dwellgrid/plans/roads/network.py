"""Road geometry validation and edge extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.polygons import is_usable, path_edges
from dwellgrid.operators.partitioning import repartition_rows


def is_valid_road() -> Column:
    """Check that a road has paths, each with at least two vertices, all non-null and finite."""
    return is_usable("paths", min_vertices=2)


def road_outlines(roads: DataFrame) -> DataFrame:
    """Return each valid road's ``road_id`` and an ``outline`` array of all its path edges."""
    outline = F.flatten(F.transform("paths", path_edges)).alias("outline")
    return repartition_rows(roads.filter(is_valid_road())).select("road_id", outline)


def road_edges(roads: DataFrame) -> DataFrame:
    """Return one row of ``road_id`` and ``edge`` per pair of consecutive vertices."""
    return road_outlines(roads).select("road_id", F.explode("outline").alias("edge"))
