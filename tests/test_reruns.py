"""Tests for saved batch job outputs: reruns, interruptions, resumption and incremental loads."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from dwellgrid.cli import build_parser, main
from dwellgrid.definitions import build_definition_sql
from dwellgrid.functions.polygons import from_wkt
from dwellgrid.jobs import JOBS
from dwellgrid.plans.coverage.job import blank_spot_categories
from dwellgrid.plans.layers.demand import DEMAND as DEMAND_VERSIONS
from dwellgrid.plans.layers.demand import demand_grid_merge
from dwellgrid.plans.layers.factors import demand_factors
from dwellgrid.plans.layers.publishing import result_layer_publish
from dwellgrid.plans.mobility import incremental
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.plans.mobility.job import INDEX, MobilityJob
from dwellgrid.plans.mobility.locations import subscriber_location
from dwellgrid.plans.presence.visitors import approx_rolling_reach
from dwellgrid.plans.traces.dwell import ping_dwell
from dwellgrid.plans.traces.quality import QUARANTINE, valid_pings
from dwellgrid.sources.addresses import Layers
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.store import TableStore
from tests.building import MONDAY, make_df, make_ping, make_rectangle, save_layers
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.crashing import crashing

CELLS = [
    (1, "west", [make_rectangle(0, 0, 1000)]),
    (2, "east", [make_rectangle(1000, 0, 1000)]),
]
DEMAND = [
    (1, "west", 0.1, 0.2, 0.3, None, "Low-Low"),
    (2, "east", 0.4, 0.5, 0.6, None, None),
]


def at(imsi: str, hour: float, x: float) -> tuple:
    return make_ping(imsi, MONDAY + timedelta(hours=hour), x, 500)


FIRST_LOAD = [
    *(at("a", hour, 100) for hour in (1.8, 1.9, 9.0, 9.5, 10.0, 10.5, 33.0, 33.5)),
    at("b", 9.0, 200),
]
LATE_LOAD = [at("a", 1.0, 1900), at("b", 9.5, 200), ("b", "no time", 0, 0, MONDAY)]


@pytest.fixture
def town(spark, tmp_path_factory) -> str:
    signal = [{"objectid": 1, "grid_id": "west", "mean_levels_dbm_category": "P4"}]
    return save_layers(
        tmp_path_factory.mktemp("town"),
        pings=FIRST_LOAD + LATE_LOAD,
        aoi_cells=CELLS,
        demand_grid=DEMAND,
        signal_own=signal,
    )


def test_rerun_overwrites_locations_and_counts_invalid_pings(
    spark, folders, town, tmp_path
):
    subscriber_location(spark, folders["odd"], tmp_path)
    rerun_result = subscriber_location(spark, town, tmp_path)
    assert_same_rows(
        rerun_result, run_sql(build_definition_sql("subscriber_location"), town)
    )
    assert TableStore(spark, tmp_path).current().facts["invalid_pings"] == 1


def test_interrupted_mobility_job_resumes_without_pings(spark, town, tmp_path):
    job = MobilityJob(spark, town)
    job.locate()
    with crashing(job.store, after_commit=False):
        job.score()
    assert not job.store.current().has(INDEX)

    without_pings = save_layers(tmp_path, aoi_cells=CELLS, demand_grid=DEMAND)
    resumed = MobilityJob(spark, without_pings, job.store.folder.path).run(resume=True)
    assert_same_rows(
        resumed.index().drop("rings"), run_sql(build_definition_sql(INDEX.name), town)
    )
    remaining_files = Path(job.store.folder.path, INDEX.name).glob("**/*.parquet")
    assert sorted(file.as_uri() for file in remaining_files) == sorted(
        resumed.index().inputFiles()
    )
    final_version = job.store.current().number
    assert resumed.run(resume=True).store.current().number == final_version


def test_labelling_resumes_from_saved_coverage(spark, town, tmp_path):
    output = tmp_path / "output"
    blank_spot_categories(spark, town, output)
    without_signal = save_layers(
        tmp_path, demand_grid=[(1, "west", 0, 0, 0, None, "High-Low")]
    )
    relabelled = blank_spot_categories(spark, without_signal, output, resume=True)
    assert collect_sorted_tuples(relabelled, "blank_spot_status") == [
        ("Blank Spot in High-Low",)
    ]
    assert blank_spot_categories(spark, without_signal, output).isEmpty()


def test_invalid_pings_are_quarantined_unchanged_with_their_reason(
    spark, folders, tmp_path
):
    valid_pings(spark, folders["odd"], tmp_path)
    invalid_sql = f"SELECT * EXCLUDE (ping_time) FROM ({build_definition_sql('checked_pings')}) WHERE reason > ''"
    assert_same_rows(
        TableStore(spark, tmp_path).read(QUARANTINE),
        run_sql(invalid_sql, folders["odd"]),
    )


@pytest.fixture
def many_small_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_traces_are_sorted_within_and_across_files(spark, folders, many_small_files):
    files = sorted(ping_dwell(spark, folders["supplied"]).inputFiles())
    sort_keys = [
        (row["imsi"], row["ping_time"], row["seq"])
        for file in files
        for row in collect_dicts(pq.read_table(urlparse(file).path))
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_demand_grid_merge_is_idempotent(spark, folders, tmp_path):
    first_result = demand_grid_merge(spark, folders["odd"], tmp_path)
    assert_same_rows(demand_grid_merge(spark, folders["odd"], tmp_path), first_result)
    saved = (
        TableStore(spark, tmp_path).read(DEMAND_VERSIONS).select("objectid", "rings")
    )
    inputs = (
        read_layer(spark, folders["odd"], name)
        for name in ("demand_grid", "demand_edits")
    )
    original, edited = (layer.select(saved.columns) for layer in inputs)
    assert saved.subtract(original.union(edited)).isEmpty()


def test_late_load_updates_only_affected_hours_exactly_once(spark, town):
    store = TableStore(spark)
    cells = cell_index(spark, town)
    first_load, late_load = (
        make_df(spark, "pings", rows) for rows in (FIRST_LOAD, LATE_LOAD)
    )
    unaffected_dates = [str(MONDAY.date() + timedelta(1))]
    assert incremental.apply_load(store, first_load, 1, cells)
    files_before = (
        store.current().read(incremental.MOBILITY, unaffected_dates).inputFiles()
    )
    assert incremental.apply_load(store, late_load, 2, cells)
    assert not incremental.apply_load(
        TableStore(spark, store.folder.path), late_load, 2, cells
    )
    with pytest.raises(ValueError, match="every load"):
        incremental.apply_load(store, late_load, 3)

    locations = store.read(incremental.LOCATIONS_BY_DATE)
    assert_same_rows(
        locations.drop("last_load"),
        run_sql(build_definition_sql("subscriber_location"), town),
    )
    assert [row[-1] for row in collect_sorted_tuples(locations)] == [2, 1, 1, 1, 2]
    mobility = run_sql(build_definition_sql("subscriber_mobility"), town)
    assert_same_rows(store.read(incremental.MOBILITY), mobility)
    assert (
        store.current().read(incremental.MOBILITY, unaffected_dates).inputFiles()
        == files_before
    )
    assert collect_sorted_tuples(
        store.read(incremental.MOBILITY_CHANGES).drop("date")
    ) == [
        ("east", "Home_1", "insert", None, 1, None, 1),
        ("west", "Home_1", "delete", 1, None, 1, None),
        ("west", "Working", "update", 2, 3, 2, 1),
    ]


def test_cli_runs_job_with_options_and_exports_result(spark, town, tmp_path):
    input_args = [
        f"--input={name}={town}/{name}.parquet"
        for name in ("signal_own", "signal_crowd")
    ]
    main(["signal_coverage", town, "--export", str(tmp_path)])
    main(
        [
            "signal_coverage",
            "none",
            *input_args,
            "--home-operator=Ours",
            f"--export={tmp_path}",
        ]
    )
    assert collect_sorted_tuples(
        pq.read_table(tmp_path / "signal_coverage.parquet"), "operator"
    ) == [("Ours",)]


def test_cli_exposes_every_job():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    assert parser.parse_args(["top_attractive_cells", "layers", "--top", "3"]).top == 3
    options = parser.parse_args(
        ["attractiveness_index", ".", '--weights={"norm_sum_device": 1}']
    )
    assert options.weights == {"norm_sum_device": 1}


def test_cli_prints_result_when_not_exporting(spark, town, capsys):
    main(["signal_coverage", town])
    assert "OwnNet" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["subscriber_mobility", "activity_ellipse", "subscriber_profiles"]
)
def test_reports_run_from_saved_locations_without_pings(spark, town, tmp_path, name):
    subscriber_location(spark, town, tmp_path)
    cells_path = f"{town}/aoi_cells.parquet"
    addresses = {"subscriber_location": f"saved:{tmp_path}", "aoi_cells": cells_path}
    assert_same_rows(
        JOBS[name](spark, Layers(None, addresses)),
        run_sql(build_definition_sql(name), town),
    )


def test_published_layers_preserve_geometry_and_are_overwritten_on_rerun(
    spark, town, tmp_path
):
    rings = [make_rectangle(0.1 + 0.2, 1e-7, 1e7 / 3)]
    demand = [{"objectid": 1, "grid_id": "west", "rings": rings}]
    rerun_layers = save_layers(
        tmp_path, pings=FIRST_LOAD[:2], aoi_cells=CELLS, demand_grid=demand
    )
    for layers in (town, rerun_layers):
        result_layer_publish(spark, layers, tmp_path / "maps")
    index = spark.read.parquet(str(tmp_path / "maps" / "attractiveness_index.parquet"))
    assert index.select("rings", from_wkt("geometry")).collect() == [(rings, rings)]
    assert (
        pq.read_table(tmp_path / "maps" / "subscriber_location.parquet").num_rows == 1
    )


def test_derived_factors_are_saved_as_a_demand_layer(spark, tmp_path):
    demand = [
        {"objectid": i, "grid_id": grid_id, "rings": rings}
        for i, grid_id, rings in CELLS
    ]
    pois = [(1, "", "shop", 5, 5), (2, "", "shop", None, 5)]
    layers = save_layers(tmp_path, demand_grid=demand, points_of_interest=pois)
    demand_factors(spark, layers, tmp_path)
    saved = read_layer(
        spark, Layers(None, {"demand_grid": f"saved:{tmp_path}"}), "demand_grid"
    )
    columns = (
        "objectid",
        "poi_domcategory",
        "norm_poi_minmaxdefault",
        "norm_distroad_invminmax",
    )
    assert collect_sorted_tuples(saved, *columns) == [
        (1, "shop", 1, None),
        (2, None, 0, None),
    ]
    assert (
        TableStore(spark, tmp_path)
        .current()
        .facts["unusable_rows"]["points_of_interest"]
        == 1
    )


def test_rolling_reach_retains_sketches_from_earlier_days(
    spark, tmp_path_factory, tmp_path
):
    for imsi, hour in (("a", 9), ("b", 33), ("c", 33)):
        pings = [at(imsi, hour, 100), at(imsi, hour + 0.5, 100)]
        daily_layers = save_layers(
            tmp_path_factory.mktemp("day"), pings=pings, aoi_cells=CELLS
        )
        reach = approx_rolling_reach(spark, daily_layers, tmp_path)
    assert collect_sorted_tuples(reach, "device_hours", "reach") == [(1, 1), (2, 2)]
