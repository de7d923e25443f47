"""Road coverage gaps, and road distances from blank cells to well-covered cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.functions.geometry import Edge, Point
from dwellgrid.functions.numbers import zero_below
from dwellgrid.functions.polygons import path_edges
from dwellgrid.functions.signal import HOME_OPERATOR
from dwellgrid.operators.clipping import covered_parts
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.routing import compute_shortest_distances
from dwellgrid.plans.coverage.holes import load_classified_cells
from dwellgrid.plans.layers.directory import get_latest_cell_rows
from dwellgrid.plans.roads.network import is_valid_road, road_edges
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise

# Lengths below this tolerance are reported as 0, and gaps below it do not split a stretch.
MIN_LENGTH_M = 0.001

_PATH_KEY = ("road_id", "path_no")


def measure_edges(roads: DataFrame) -> DataFrame:
    """Return each ``edge`` of non-zero length with its endpoint offsets along its path."""
    paths = roads.select("road_id", F.posexplode("paths").alias("path_no", "path"))
    edges = paths.select(
        "*", F.posexplode(path_edges(F.col("path"))).alias("edge_no", "edge")
    )
    p1, p2 = Edge.of("edge").ends()
    start = Point.of(F.col("path")[F.col("edge_no")])
    edge_lengths = edges.select(
        *(*_PATH_KEY, "edge_no", "edge"),
        p1.distance(p2).alias("length_m"),
        ((p1.x == start.x) & (p1.y == start.y)).alias("is_forward"),
    )
    window = Window.partitionBy(*_PATH_KEY).orderBy("edge_no")
    start_m = F.zeroifnull(
        F.sum("length_m").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    offsets = F.array(start_m, F.sum("length_m").over(window))
    endpoint_offsets = F.when(F.col("is_forward"), offsets).otherwise(
        F.reverse(offsets)
    )
    return (
        edge_lengths.withColumn("along", endpoint_offsets)
        .filter("length_m > 0")
        .drop("is_forward")
    )


def measure_blank_stretches(roads: DataFrame, blank_cells: DataFrame) -> DataFrame:
    """Compute each valid road's total length, length in blank cells and longest blank stretch."""
    valid_roads = roads.filter(is_valid_road())
    edges = materialise(measure_edges(valid_roads))
    offset1 = F.col("along")[0]
    offset2 = F.col("along")[1]
    clip_offsets = [
        offset1 + (offset2 - offset1) * F.col(bound) for bound in ("low", "high")
    ]
    window = Window.partitionBy(*_PATH_KEY).orderBy("start_m", "end_m")
    follows_gap = F.col("start_m") - F.lag("end_m").over(window) >= MIN_LENGTH_M
    stretches = (
        covered_parts(edges, blank_cells)
        .withColumns(
            {"start_m": F.least(*clip_offsets), "end_m": F.greatest(*clip_offsets)}
        )
        .withColumn("after_break", follows_gap)
        .withColumn("stretch_no", F.count_if("after_break").over(window))
        .groupBy(*_PATH_KEY, "stretch_no")
        .agg(F.sum(F.expr("length_m * (high - low)")).alias("stretch_m"))
    )
    lengths = {
        "length_m": F.sum("length_m"),
        "blank_m": F.sum("stretch_m"),
        "longest_blank_m": F.max("stretch_m"),
    }
    return (
        valid_roads.select("road_id", "road_class")
        .unionByName(edges.select("road_id", "length_m"), allowMissingColumns=True)
        .unionByName(stretches.select("road_id", "stretch_m"), allowMissingColumns=True)
        .groupBy("road_id")
        .agg(
            F.max("road_class").alias("road_class"),
            *(
                zero_below(F.zeroifnull(x), MIN_LENGTH_M).alias(name)
                for name, x in lengths.items()
            ),
        )
    )


def route_to_coverage(roads: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each blank cell's road node count and shortest distance to a well-covered cell."""
    edges = materialise(road_edges(roads).select("edge.*"))
    nodes = edges.select(
        F.stack(F.lit(2), "x1", "y1", "x2", "y2").alias("x", "y")
    ).distinct()
    access_nodes = materialise(
        PolygonIndex(cells.filter("is_blank OR is_well_covered")).join(nodes)
    )
    distances = compute_shortest_distances(
        edges, access_nodes.filter("is_well_covered")
    )
    routes = (
        access_nodes.filter("is_blank")
        .join(distances, ["x", "y"], "left")
        .groupBy("grid_id")
        .agg(F.count("*").alias("n_access"), F.min("distance").alias("route_m"))
    )
    blank_cell_ids = cells.filter("is_blank").select("grid_id")
    return blank_cell_ids.join(routes, "grid_id", "left").fillna({"n_access": 0})


def road_blank_stretches(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Return each road's total and longest continuous length in blank cells, in metres.

    Calls tolerate short coverage gaps but drop in long ones. Cell boundaries count as inside.
    """
    roads = read_layer(spark, inputs, "roads")
    cells = _load_classified_shapes(spark, inputs, home_operator)
    return measure_blank_stretches(
        roads, cells.filter("is_blank").select("grid_id", "rings")
    )


def backhaul_routes(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Compute the cable length along roads needed to connect each blank cell to a well-covered one.

    Roads connect only at identical vertices. ``n_access`` counts the road vertices in the cell,
    and ``route_m`` is null if no well-covered cell is reachable from them.
    """
    roads = read_layer(spark, inputs, "roads")
    return route_to_coverage(
        roads, _load_classified_shapes(spark, inputs, home_operator)
    )


def _load_classified_shapes(
    spark: SparkSession, inputs: Inputs, home_operator: str
) -> DataFrame:
    shapes = get_latest_cell_rows(read_layer(spark, inputs, "demand_grid"), "rings")
    return materialise(
        shapes.join(load_classified_cells(spark, inputs, home_operator), "grid_id")
    )
