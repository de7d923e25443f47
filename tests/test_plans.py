"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from dwellgrid.operators.nearest import find_nearest_target
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.coverage.job import load_unified_signal
from dwellgrid.plans.mobility.attractiveness import scored_presence
from dwellgrid.plans.mobility.locations import load_hourly_locations
from dwellgrid.plans.movement.anchors import home_work_cells
from dwellgrid.plans.traces.quality import position_jumps
from dwellgrid.plans.zones.visits import build_zone_index
from dwellgrid.sources.layers import read_layer
from tests.building import make_df, make_rectangle


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    shuffles = re.findall(r"\bExchange hashpartitioning\((.*?)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


def test_locations_use_single_scan_with_pushdown_and_column_pruning(
    spark, folders, plan_of
):
    locations = load_hourly_locations(spark, folders["supplied"])
    assert plan_of(locations).count("FileScan") == 1
    formatted_plan = plan_of(locations, "formatted")
    assert "PushedFilters: [IsNotNull(imsi)" in formatted_plan
    assert "received_at" not in formatted_plan


def test_skewed_hour_is_preaggregated_by_second_before_sorting(spark, folders, plan_of):
    plan = plan_of(load_hourly_locations(spark, folders["odd"]))
    assert extract_shuffle_keys(plan) == [["second", "imsi"], ["hour_start", "imsi"]]


def test_skewed_trace_is_scanned_once_for_slices_and_boundaries(
    spark, folders, plan_of
):
    plan = plan_of(position_jumps(spark, folders["odd"]))
    assert len(re.findall(r"FileScan parquet \[[^\]]*date_time", plan)) == 1


@pytest.mark.parametrize("job", [home_work_cells])
def test_per_subscriber_steps_share_one_shuffle(spark, folders, plan_of, job):
    plan = plan_of(job(spark, folders["supplied"]))
    assert extract_shuffle_keys(plan) == [
        ["second", "imsi"],
        ["hour_start", "imsi"],
        ["imsi"],
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10**8, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_polygons_are_broadcast_only_below_the_limit(
    spark, folders, plan_of, limit, join
):
    cells, pings = (
        read_layer(spark, folders["supplied"], name) for name in ("aoi_cells", "pings")
    )
    plan = plan_of(PolygonIndex(cells, broadcast_limit=limit).join(pings))
    assert re.findall(r"\w+Join|Cartesian", plan) == [join]
    assert ("item_salt" in plan) == (join == "SortMergeJoin")
    assert re.search(r"isnull\(\S+strips\S*\) OR", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_oversized_zone_does_not_explode_or_rescan_pings(spark, folders, plan_of, how):
    pings = read_layer(spark, folders["odd"], "pings")
    plan = plan_of(build_zone_index(spark, folders["odd"]).join(pings, how=how))
    ping_side, _ = re.split(
        r"FileScan parquet \[[^\]]*date_time", plan[plan.index("Join") :]
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert "Generate" not in ping_side


def test_small_coarse_level_is_broadcast_when_main_index_is_large(
    spark, folders, plan_of
):
    zones = make_df(
        spark,
        "aoi_cells",
        [(size, "", [make_rectangle(0, 0, size)]) for size in (100, 130)],
    )
    index = PolygonIndex(zones, tile_size=1, broadcast_limit=10**5)
    plan = plan_of(index.join(read_layer(spark, folders["odd"], "pings")))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin", "SortMergeJoin"]


def test_distant_target_search_starts_without_constant_key_join(spark, plan_of):
    origins = make_df(spark, "origin int, x double, y double", [(1, 500, 0)])
    targets = make_df(spark, "target int, x double, y double", [(1, 0, 0), (2, 3, 0)])
    plan = plan_of(find_nearest_target(origins, targets, usual_distance=2))
    assert "Subquery" in plan
    assert len(re.findall(r"\w+Join|Cartesian", plan)) == 1


def test_scored_presence_avoids_nested_loops_python_udfs_and_windows(
    spark, folders, plan_of
):
    plan = plan_of(scored_presence(spark, folders["supplied"]))
    assert not re.search("NestedLoop|Cartesian|Python|Window", plan)


def test_unified_signal_requires_no_shuffle(spark, folders, plan_of):
    assert "Exchange" not in plan_of(load_unified_signal(spark, folders["supplied"]))
