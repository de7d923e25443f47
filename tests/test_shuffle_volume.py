"""Tests for the rows and columns that jobs shuffle when polygons exceed the broadcast limit."""

import re
from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.dayparts import hour_class
from dwellgrid.operators import overlay, snapping, tile_lookup
from dwellgrid.operators.dwell import compute_dwell_fixes
from dwellgrid.operators.nearest import distance_to_edge_chunks
from dwellgrid.operators.pings import filter_valid_pings, to_fixes
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.proximity import chunk_polygon_outlines
from dwellgrid.operators.similarity import compute_lsh_buckets
from dwellgrid.plans.layers import factors
from dwellgrid.plans.mobility import incremental
from dwellgrid.plans.models import imputation
from dwellgrid.plans.roads.traffic import road_traffic_volumes
from dwellgrid.plans.traces.dwell import find_dwell_quantiles
from dwellgrid.plans.traces.spread import measure_dispersion
from dwellgrid.plans.zones import visits
from dwellgrid.plans.zones.audiences import list_audiences
from dwellgrid.sources.schemas import RINGS_TYPE
from dwellgrid.sources.store import Table, TableStore
from dwellgrid.streaming import cell_load, sessions
from tests.building import MONDAY, make_df, make_ping, make_rectangle, save_layers
from tests.comparing import collect_sorted_tuples

PINGS = [
    make_ping("a", MONDAY + timedelta(minutes=i), x, 1)
    for i, x in enumerate([1, 2, 50, 3])
]


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the DataFrame and return the column names and row count of each shuffle."""

    def find_shuffles(node) -> list[tuple[set[str], int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        children = node.children()
        metrics = [
            metric
            for i in range(children.size())
            for metric in find_shuffles(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().toString()))
            metrics.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
            )
        return metrics

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


def get_shuffle_row_counts(column: str, df: DataFrame) -> list[int]:
    return [
        n_rows for columns, n_rows in collect_shuffle_metrics(df) if column in columns
    ]


@pytest.fixture(scope="module")
def zones(spark) -> PolygonIndex:
    """Three overlapping zones in a single tile."""
    shapes = [(i, [make_rectangle(0, 0, 9)]) for i in range(3)]
    return PolygonIndex(
        make_df(spark, f"zone_id bigint, rings {RINGS_TYPE}", shapes), broadcast_limit=0
    )


@pytest.fixture(scope="module")
def cells(spark) -> PolygonIndex:
    """Four overlapping cells: two sharing a grid ID, one with its own ID and one with a null ID."""
    shapes = [
        (i, name, [make_rectangle(0, 0, 9)])
        for i, name in enumerate(["a", "a", "b", None])
    ]
    return PolygonIndex(make_df(spark, "aoi_cells", shapes), broadcast_limit=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_unskewed_tiles_are_shuffled_once(spark, zones, how):
    assert get_shuffle_row_counts(
        "item_x", zones.join(make_df(spark, "pings", PINGS), how=how)
    ) == [3]


def test_only_skewed_tile_is_salted(spark):
    shapes = [(i, "", [make_rectangle(1000 * i, 0, 900)]) for i in range(100)]
    index = PolygonIndex(make_df(spark, "aoi_cells", shapes), broadcast_limit=0)
    x = F.when(F.col("id") < 100, 1000.0 * F.col("id")).otherwise(5.0)
    points = spark.range(50_000).withColumns({"x": x, "y": F.lit(5.0)})
    counts = index.join(points).groupBy("objectid").count()
    (n_pieces,) = get_shuffle_row_counts("item_x", counts)
    assert 105 <= n_pieces <= 115
    assert collect_sorted_tuples(counts, "objectid", "count") == [
        (0, 49_901),
        *((i, 1) for i in range(1, 100)),
    ]
    assert (
        index.label(points, "objectid", "ids").filter("ids = array(0L)").count()
        == 49_901
    )


def test_partitions_written_once_are_read_without_shuffle(spark, tmp_path):
    table = Table("t", "day int, n int", "day", ("day",))
    store = TableStore(spark, tmp_path)
    for rows in ([(1, 0), (2, 0), (3, 0)], [(3, 1)]):
        with store.update() as txn:
            txn.append(table, make_df(spark, table.schema, rows))
    assert collect_sorted_tuples(store.read(table), "day", "n") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]
    assert sum(get_shuffle_row_counts("day", store.read(table))) <= 2


def test_sessions_are_merged_and_retracted_in_one_shuffle(spark):
    span_schema = "imsi string, first_second bigint, last_second bigint, n_pings bigint"
    stored_rows = [(1, "a", 0, 5, 2), (1, "a", 25, 30, 2), (1, "a", 90, 90, 1)]
    existing_df = make_df(spark, f"zone_id bigint, {span_schema}", stored_rows)
    incoming_df = make_df(
        spark, f"zone_ids array<bigint>, {span_schema}", [([1, 2], "a", 15, 15, 1)]
    )
    changes = sessions.compute_session_changes(existing_df, incoming_df, max_gap=10)
    assert get_shuffle_row_counts("imsi", changes) == [4]
    assert collect_sorted_tuples(
        changes.filter("is_removed"), "zone_id", "last_second"
    ) == [(1, 5)]
    columns = ("zone_id", "first_second", "last_second", "n_pings")
    assert collect_sorted_tuples(changes.filter("NOT is_removed"), *columns) == [
        (1, 0, 30, 5),
        (2, 15, 15, 1),
    ]


def test_visit_sessionisation_does_not_shuffle_fixes_per_zone(spark, zones):
    fixes = visits.match_fixes_to_zones(make_df(spark, "pings", PINGS), zones)
    assert get_shuffle_row_counts("second", fixes) == [len(PINGS)] * 2
    actual = collect_sorted_tuples(
        visits.sessionise_visits(fixes, 1800), "zone_id", "visit_no", "n_pings"
    )
    assert actual == [(zone, *visit) for zone in range(3) for visit in [(1, 2), (2, 1)]]


def test_footfall_does_not_shuffle_step_distances_or_per_zone_visitors(spark, zones):
    footfall = visits.count_footfall(make_df(spark, "pings", PINGS), zones)
    metrics = collect_shuffle_metrics(footfall)
    assert [n_rows for columns, n_rows in metrics if "step_m" in columns] == []
    assert [n_rows for columns, n_rows in metrics if "imsi" in columns] == [
        len(PINGS)
    ] * 2
    assert (
        collect_sorted_tuples(footfall, "n_pings", "n_subscribers", "dwell_seconds")
        == [(3, 1, 120)] * 3
    )


def test_windowed_ping_counts_add_one_shuffle_to_join(spark, cells):
    counts = cell_load.count_subscriber_pings_per_window(
        to_fixes(filter_valid_pings(make_df(spark, "pings", PINGS))), cells
    )
    assert len(get_shuffle_row_counts("imsi", counts)) == 2
    assert collect_sorted_tuples(counts, "grid_id", "n_pings") == [
        ("a", 3),
        ("a", 3),
        ("b", 3),
        ("b", 3),
    ]


def test_pings_are_snapped_to_roads_before_computing_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapping, "BROADCAST_LIMIT_BYTES", 0)
    roads = [(i, "main", [[(0, y), (9, y)]]) for i, y in [(1, 5), (2, 2), (3, 0)]]
    traffic = road_traffic_volumes(
        spark, save_layers(tmp_path, pings=PINGS, roads=roads), 10
    )
    assert get_shuffle_row_counts("step_m", traffic) == []
    assert collect_sorted_tuples(traffic, "road_id", "n_pings", "dwell_seconds") == [
        (2, 3, 120)
    ]


def test_audiences_prune_unused_location_columns(spark, zones):
    locations = spark.range(1).selectExpr(
        "'a' imsi", "1D cx", "1D cy", "raise_error('no') other"
    )
    audiences = list_audiences(locations, zones)
    assert collect_sorted_tuples(audiences, "zone_id", "imsi") == [
        (0, "a"),
        (1, "a"),
        (2, "a"),
    ]


def test_incremental_load_looks_up_only_its_hours_in_existing_partitions(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    incremental.apply_load(store, make_df(spark, "pings", PINGS), 1)
    new_pings = [
        make_ping("a", MONDAY + timedelta(hours=hour), 1, 1)
        for hour in (0.5, 24, 25, 26)
    ]
    valid_df = filter_valid_pings(make_df(spark, "pings", new_pings))
    with store.update() as txn:
        before_df = incremental.merge_locations(txn, valid_df, 2).before
    lookup_files = [path for path in before_df.inputFiles() if "intermediate-" in path]
    assert collect_sorted_tuples(spark.read.parquet(*lookup_files)) == [("a", MONDAY)]
    assert collect_sorted_tuples(before_df, "n_pings") == [(len(PINGS),)]


def test_dwell_quantiles_do_not_shuffle_subscriber_ids(spark, cells):
    fixes = compute_dwell_fixes(make_df(spark, "pings", PINGS)).localCheckpoint()
    quantiles = find_dwell_quantiles(fixes, cells)
    assert get_shuffle_row_counts("imsi", quantiles) == []
    assert collect_sorted_tuples(quantiles, "grid_id", "n_pings", "p50") == [
        ("a", 2, 60),
        ("b", 2, 60),
    ]


def test_lsh_shuffles_one_row_per_band_for_sets_spanning_partitions(spark):
    members = spark.range(40, numPartitions=4).selectExpr(
        "id % 2 set_id", "id member", "20 size"
    )
    buckets = compute_lsh_buckets(members)
    assert get_shuffle_row_counts("band", buckets) == [buckets.count()]
    assert sorted(collect_sorted_tuples(buckets)) == sorted(
        collect_sorted_tuples(compute_lsh_buckets(members.coalesce(1)))
    )


def test_overlay_shuffles_polygon_pieces_once_per_layer(spark, monkeypatch):
    monkeypatch.setattr(
        overlay, "PolygonIndex", partial(PolygonIndex, broadcast_limit=0)
    )
    shapes = [(1, [make_rectangle(1, 1, 9)])]
    left, right = (
        make_df(spark, f"{name} int, rings {RINGS_TYPE}", shapes) for name in "ab"
    )
    pairs = overlay.find_intersecting_pairs(left, right)
    assert get_shuffle_row_counts("item_x", pairs) == [1, 1]
    assert collect_sorted_tuples(pairs) == [(1, 1)]


def test_location_deltas_are_joined_to_cells_without_subscriber_ids(
    spark, tmp_path, cells
):
    index_spy = Mock(wraps=cells)
    store = TableStore(spark, tmp_path)
    incremental.apply_load(store, make_df(spark, "pings", PINGS[:2]), 1, index_spy)
    assert index_spy.join.call_args.args[0].columns == ["hour_ts", "cx", "cy", "sign"]
    assert collect_sorted_tuples(
        store.read(incremental.MOBILITY), "grid_id", "sum_device"
    ) == [("a", 2), ("b", 1)]


def test_imputation_joins_centres_to_cells_without_dispersion_columns(
    spark, tmp_path, cells, monkeypatch
):
    index_spy = Mock(wraps=cells)
    data_dir = save_layers(tmp_path, pings=PINGS[:2])
    original_cell_index = imputation.cell_index

    def patched_cell_index(spark, inputs):
        return index_spy if inputs == data_dir else original_cell_index(spark, inputs)

    monkeypatch.setattr(imputation, "cell_index", patched_cell_index)
    imputed_df = imputation.missing_hour_imputation(spark, data_dir)
    assert index_spy.join.call_args.args[0].columns == ["imsi", "hour_ts", "cx", "cy"]
    assert collect_sorted_tuples(imputed_df, "grid_id") == [("a",)] * 24


def test_count_places_shuffles_each_cell_once(spark, monkeypatch):
    monkeypatch.setattr(
        factors, "PolygonIndex", partial(PolygonIndex, broadcast_limit=0)
    )
    grid = make_df(spark, "aoi_cells", [(1, "a", [make_rectangle(0, 0, 9)])])
    places = make_df(spark, "category string, x double, y double", [("shop", 1, 1)])
    counts = factors.count_places(grid, places)
    assert get_shuffle_row_counts("item_x", counts) == [1]
    assert collect_sorted_tuples(counts) == [("a", 1, "shop")]


def test_footfall_uses_shuffled_hash_join_with_partitions_scaled_to_index_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tile_lookup, "_HASHED_BYTES", 1000)
    shapes = [(i, [make_rectangle(1000 * i, 0, 9)]) for i in range(100)]
    zones = PolygonIndex(
        make_df(spark, f"zone_id bigint, rings {RINGS_TYPE}", shapes), broadcast_limit=0
    )
    footfall = visits.count_footfall(make_df(spark, "pings", PINGS), zones)
    footfall.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"\w+Join", plan) == ["ShuffledHashJoin"]
    (n_partitions,) = re.findall(r"hashpartitioning\(item_x.*?, (\d+)\)", plan)
    assert int(n_partitions) > 16
    assert collect_sorted_tuples(footfall, "zone_id", "n_pings", "dwell_seconds") == [
        (0, 3, 120)
    ]


def test_points_are_shuffled_to_coarser_tiles_without_polygon_pieces(spark):
    shapes = [(size, "", [make_rectangle(0, 0, size)]) for size in (2, 130)]
    index = PolygonIndex(
        make_df(spark, "aoi_cells", shapes), tile_size=1, broadcast_limit=0
    )
    labelled_df = index.label(
        make_df(spark, "pings", PINGS), "objectid", "ids", stored=True
    )
    node = labelled_df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert "strips" not in node.left().schema().catalogString()
    assert collect_sorted_tuples(labelled_df, "x", "ids") == [
        (1, [2, 130]),
        (2, [2, 130]),
        (3, [130]),
        (50, [130]),
    ]


def test_overlay_does_not_replicate_each_cell_to_neighbouring_tiles(spark):
    grid = [
        (i, [make_rectangle(1000 * (i % 8), 1000 * (i // 8), 1000)]) for i in range(64)
    ]
    zone = make_df(
        spark, f"zone int, rings {RINGS_TYPE}", [(1, [make_rectangle(3000, 500, 1000)])]
    )
    pairs = overlay.find_intersecting_pairs(
        zone, make_df(spark, f"cell int, rings {RINGS_TYPE}", grid)
    )
    (n_shuffled_rows,) = get_shuffle_row_counts("others", pairs)
    assert n_shuffled_rows < 2 * len(grid)
    assert collect_sorted_tuples(pairs, "cell") == [
        (cell,) for cell in (2, 3, 4, 10, 11, 12)
    ]


def test_dispersion_shuffles_only_high_volume_subscribers_twice(spark):
    pings = make_df(
        spark, "pings", [*PINGS, *(make_ping("b", MONDAY, x, 0) for x in (1, 3))]
    )
    assert get_shuffle_row_counts("second", measure_dispersion(pings)) == [6]
    for skew_threshold in (1, 3, 100):
        centres = measure_dispersion(pings, skew_threshold)
        assert collect_sorted_tuples(centres, "imsi", "cx", "n_pings") == [
            ("a", 53 / 3, 4),
            ("b", 2, 2),
        ]
        assert collect_sorted_tuples(
            centres.filter("imsi = 'b'"), "standard_distance"
        ) == [(1,)]


def test_missing_hours_are_exploded_after_last_join(spark, capsys):
    observations = [("a", MONDAY + timedelta(hours=hour), "c") for hour in (3, 20)]
    track = make_df(
        spark, "imsi string, hour_ts timestamp_ntz, grid_id string", observations
    )
    imputed_df = imputation.impute_track(
        track.withColumn("hour_class", hour_class("hour_ts")), 48
    )
    imputed_df.explain()
    plan_nodes = re.findall(r"Generate|Join|Exchange", capsys.readouterr().out)
    assert plan_nodes[0] == "Generate" and "Generate" not in plan_nodes[1:]
    assert collect_sorted_tuples(imputed_df, "hour_ts") == [
        (MONDAY + timedelta(hours=hour),) for hour in range(24)
    ]


@pytest.mark.parametrize(
    ("how", "xs"), [("inner", [1]), ("left", [1, 950]), ("left_anti", [950])]
)
def test_small_batch_shuffles_only_tiles_containing_its_points(spark, how, xs):
    shapes = [(i, "", [make_rectangle(1000 * i, 0, 900)]) for i in range(100)]
    index = PolygonIndex(make_df(spark, "aoi_cells", shapes), broadcast_limit=1000)
    joined_df = index.join(
        make_df(spark, "x double, y double", [(1, 1), (950, 1)]), how=how
    )
    assert get_shuffle_row_counts("item_x", joined_df) == [1]
    assert collect_sorted_tuples(joined_df, "x") == [(x,) for x in xs]


def test_nearest_edge_search_limits_point_replication(spark):
    areas = make_df(
        spark, f"area int, rings {RINGS_TYPE}", [(1, [make_rectangle(20, 20, 1)])]
    )
    points = make_df(spark, "x double, y double", [(11, 20.5), (20.5, 12)])
    distances = distance_to_edge_chunks(
        points, chunk_polygon_outlines(areas), usual_distance=10
    )
    assert get_shuffle_row_counts("left_starts", distances) == [2]
    assert collect_sorted_tuples(distances, "distance") == [(8,), (9,)]
