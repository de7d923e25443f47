"""Visitor catchments per zone and audience overlap between zones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.operators.places import DISTRICT_NAMES
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.similarity import find_similar_sets
from dwellgrid.plans.layers.directory import cell_directory
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.plans.movement.anchors import find_anchors
from dwellgrid.plans.movement.track import build_cell_track
from dwellgrid.plans.zones.visits import build_zone_index
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

MIN_AUDIENCE = 5

# Low enough that estimation error does not exclude pairs with a Jaccard similarity of 0.5.
MIN_SIMILARITY = 0.42


def list_audiences(locations: DataFrame, zones: PolygonIndex) -> DataFrame:
    """Return distinct ``zone_id`` and ``imsi`` pairs for hourly locations inside a zone."""
    centres = locations.select("imsi", "cx", "cy")
    return zones.join(centres, "cx", "cy").select("zone_id", "imsi").distinct()


def compute_catchments(
    audiences: DataFrame, anchors: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count visitors per zone and home district, with shares of zone visitors and of residents."""
    districts = cells.select("grid_id", F.struct(*DISTRICT_NAMES)).toDF(
        "home_grid_id", "district"
    )
    homes = materialise(
        anchors.join(districts, "home_grid_id").select("imsi", "district")
    )
    resident_counts = homes.groupBy("district").agg(F.count("*").alias("n_residents"))
    visitor_counts = (
        audiences.join(homes, "imsi").groupBy("zone_id", "district").count()
    )
    n_visitors = F.col("count")
    return visitor_counts.join(resident_counts, "district").select(
        "zone_id",
        "district.*",
        n_visitors.alias("n_visitors"),
        (n_visitors / F.sum(n_visitors).over(Window.partitionBy("zone_id"))).alias(
            "share_of_zone"
        ),
        (n_visitors / F.col("n_residents")).alias("share_of_district"),
    )


def zone_catchment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down each zone's visitors by the district of their home cell.

    ``share_of_zone`` is the fraction of the zone's visitors who live in the district, and
    ``share_of_district`` is the fraction of the district's residents who visit the zone.
    Subscribers without a known home are excluded.
    """
    zones = build_zone_index(spark, inputs)
    grid = cell_index(spark, inputs)
    cells = cell_directory(spark, inputs)
    locations = materialise(
        load_hourly_locations(spark, inputs).select("imsi", "hour_ts", "cx", "cy")
    )
    anchors = find_anchors(build_cell_track(locations, grid))
    return compute_catchments(list_audiences(locations, zones), anchors, cells)


def approx_zone_audience_overlap(
    spark: SparkSession,
    inputs: Inputs,
    min_audience: int = MIN_AUDIENCE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find pairs of zones with overlapping audiences, regardless of location.

    ``similarity`` estimates the Jaccard similarity of the two audiences. The MinHash search misses
    about one in 500 pairs with a true similarity of 0.5.
    """
    audiences = list_audiences(
        load_hourly_locations(spark, inputs), build_zone_index(spark, inputs)
    )
    pairs = find_similar_sets(
        audiences.toDF("set_id", "member"), min_audience, min_similarity
    )
    return pairs.toDF("zone_a", "zone_b", "similarity", "audience_a", "audience_b")
