"""End-to-end job tests on small inputs, with hand-computed results for ties and boundary values.

The test grid is a row of four cells, A to D from west to east, each 1000 m wide. A and B are in
the district 'hill'; C and D have a null district name. Hours are offsets from Monday 00:00.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from itertools import product
from typing import NamedTuple

import pytest

from dwellgrid.jobs import JOBS
from tests.building import MONDAY, make_ping, make_rectangle, save_layers
from tests.comparing import collect_sorted_tuples

CELL_MIN_X = {name: 1000 * i for i, name in enumerate("ABCD")}
CELL_DEMAND_FACTORS = {"A": 0, "B": 1, "C": None, "D": 0}


class JobCase(NamedTuple):
    job: Callable
    columns: list[str]
    expected: list[tuple]
    layers: dict[str, list]


CASES: dict[str, JobCase] = {}


def register_case(
    name: str, columns: str, expected: list[tuple], options=(), **layers: list
) -> None:
    default_layers = {
        "aoi_cells": [
            (i, cell, [make_rectangle(CELL_MIN_X[cell], 0, 1000)])
            for i, cell in enumerate(CELL_MIN_X)
        ],
        "demand_grid": [
            make_demand_row(i, cell, CELL_DEMAND_FACTORS[cell])
            for i, cell in enumerate(CELL_MIN_X)
        ],
    }
    job = partial(JOBS[name], **dict(options))
    CASES[name] = JobCase(job, columns.split(), expected, default_layers | layers)


def make_demand_row(objectid: int, cell: str, factor: float | None) -> tuple:
    categories = ("shop" if cell < "D" else None, "Low-Low")
    admin_names = ("P", "K", "hill" if cell < "C" else None, cell)
    return (
        objectid,
        cell,
        *[factor] * 3,
        *categories,
        *admin_names,
        0,
        0,
        [make_rectangle(CELL_MIN_X[cell], 0, 1000)],
    )


def make_timestamp(hours: float = 0, seconds: float = 0) -> datetime:
    return MONDAY + timedelta(hours=hours, seconds=seconds)


def make_track_pings(imsi: str, *track_points: tuple) -> list[tuple]:
    return [
        make_ping(imsi, make_timestamp(seconds=second), x, y)
        for second, x, y in track_points
    ]


def make_stationary_pings(imsi: str, x: float, y: float, *hours: int) -> list[tuple]:
    return [
        make_ping(imsi, make_timestamp(hour + offset), x, y)
        for hour in hours
        for offset in (0, 0.5)
    ]


def make_cell_pings(imsi: str, **cells: list[int]) -> list[tuple]:
    return [
        row
        for cell in cells
        for row in make_stationary_pings(
            imsi, CELL_MIN_X[cell] + 500, 500, *cells[cell]
        )
    ]


def make_modelled_signal_rows(*rows: tuple) -> list[tuple]:
    return [(i, cell, *[None] * 5, *values) for i, (cell, *values) in enumerate(rows)]


def make_measured_signal_rows(*rows: tuple) -> list[tuple]:
    return [
        (i, cell, *[None] * 4, operator, None, *values)
        for i, (cell, operator, *values) in enumerate(rows)
    ]


def make_blank_spot_rows(cells: str) -> list[tuple]:
    return make_modelled_signal_rows(*((cell, -120, "P4") for cell in cells))


def make_zone_rows(*rings: list) -> list[tuple]:
    return [(1, None, None, list(rings))]


register_case(
    "position_jumps",
    "gap_seconds x distance_m",
    [(0, 20_000, 3999), (100, 16_001, 7001)],
    pings=make_track_pings("a", (0, 0, 0), (0, 2000, 0), (100, 9000, 0))
    + make_track_pings("a", (200, 16_001, 0), (200, 20_000, 0)) * 2,
)
register_case(
    "activity_ellipse",
    "imsi n_hours cx major_m minor_m angle",
    [("a", 2, 300, 300 * math.sqrt(2), 0, 135), ("b", 1, 5, 0, 0, None)],
    pings=make_stationary_pings("a", 0, 600, 0)
    + make_stationary_pings("a", 600, 0, 1)
    + make_stationary_pings("b", 5, 5, 0),
)
register_case(
    "approx_dwell_quantiles",
    "grid_id n_pings p50 p90 p99",
    [("A", 4, 20, 40, 40)],
    pings=make_track_pings(
        "a", *((second, 1, 1) for second in (0, 0, 10, 30, 60, 100))
    ),
    aoi_cells=[(i, "A", [make_rectangle(0, 0, 9)]) for i in (1, 2)],
)
FAULTY_FEED = [
    (None, "never", None, 0, make_timestamp(1)),
    ("a", "never", None, 0, make_timestamp(1)),
    make_ping("a", make_timestamp(1), math.nan, 0),
    make_ping("a", MONDAY, 0, 0, received=make_timestamp(seconds=3600.9)),
    make_ping("a", MONDAY, 0, 0, received=make_timestamp(24)),
]
register_case(
    "ping_feed_quality",
    "n_rows n_no_imsi n_bad_time n_bad_position n_valid n_repeats n_late max_delay",
    [(1, 0, 0, 0, 1, 1, 1, 86_400), (4, 1, 1, 1, 1, 0, 0, 3600)],
    pings=FAULTY_FEED,
)
register_case(
    "stream_feed_health",
    "received_hour n_rows n_no_imsi n_bad_time n_bad_position n_valid n_late max_delay",
    [
        (make_timestamp(1), 4, 1, 1, 1, 1, 0, 3600),
        (make_timestamp(24), 1, 0, 0, 0, 1, 1, 86_400),
    ],
    pings=FAULTY_FEED,
)
register_case(
    "daily_travel_range",
    "n_hours path_m gyration_m span_m",
    [(1, 0, 0, 0), (3, 1000, 500 * math.sqrt(2) / 3, 500)],
    pings=make_stationary_pings("a", 0, 0, 1, 9)
    + make_stationary_pings("a", 300, 400, 5, 24),
)
register_case(
    "location_dispersion",
    "imsi cx standard_distance n_pings dwell_weighted",
    [("a", 300, math.sqrt(30_000), 3, True), ("b", 10, math.sqrt(200), 3, False)],
    pings=make_track_pings("a", (0, 0, 0), (600, 400, 0), (2400, 9, 9))
    + make_track_pings("b", (5, 0, 0), (5, 0, 0), (5, 30, 0)),
)
register_case(
    "approx_heavy_subscribers",
    "imsi estimated_pings day_pings",
    [("just", 4, 2000), ("rig", 1995, 2000)],
    pings=[
        make_ping(imsi, MONDAY, 0, 0)
        for imsi in ["rig"] * 1995 + ["just"] * 4 + ["light", None]
    ],
)
register_case(
    "commuter_matrix",
    "home_wadmkc work_wadmkc n_commuters mean_distance_m share_of_home",
    [("hill", "hill", 1, 1000, 1 / 3), ("hill", None, 2, 1500, 2 / 3)],
    pings=make_cell_pings("a", A=[0], B=[9])
    + make_cell_pings("b", A=[0], C=[9])
    + make_cell_pings("c", B=[0], C=[9])
    + make_cell_pings("at home", A=[0, 9]),
)
register_case(
    "frequent_cell_routes",
    "first_grid_id second_grid_id third_grid_id n_days n_subscribers",
    [("A", "B", "A", 3, 2)],
    pings=make_cell_pings("a", A=[1, 2, 6, 8, 25, 27], B=[5, 7, 26])
    + make_cell_pings("b", A=[1, 3], B=[2])
    + make_cell_pings("overnight", A=[22, 24], B=[23]),
)
register_case(
    "home_work_cells",
    "imsi home_grid_id home_hours work_grid_id work_hours total_hours",
    [("a", "A", 1, "C", 1, 5), ("b", None, 0, None, 0, 1)],
    pings=make_cell_pings("a", B=[0], A=[22], C=[9], D=[129, 130])
    + make_cell_pings("b", A=[7]),
)
register_case(
    "crowd_surges",
    "grid_id date hour_class sum_device usual spread score",
    [("A", make_timestamp(48).date(), "Working", 5, 1, 0, 4)],
    pings=make_cell_pings("a", A=[9, 33, 56, 57, 58, 59, 60], B=[61, 62, 63]),
)
register_case(
    "admin_mobility_rollup",
    "level wadmkc device_hours n_subscribers n_cells",
    [(level, None, 3, 2, 2) for level in range(3)]
    + [
        (level, *area)
        for level in (3, 4)
        for area in (("hill", 2, 2, 1), (None, 1, 1, 1))
    ],
    pings=make_cell_pings("a", A=[9], C=[10]) + make_cell_pings("b", A=[9]),
)
register_case(
    "location_heat_pyramid",
    "size_m bin_x bin_y device_hours n_subscribers",
    [(size, -1, 0, 4, 3) for size in (1000, 4000, 16_000)],
    pings=make_stationary_pings("a", -10, 0, 9, 10)
    + make_stationary_pings("b", -250, 0, 9)
    + make_stationary_pings("c", -251, 0, 9),
)
register_case(
    "cell_daypart_profile",
    "grid_id day_type home_1 working day_night_ratio",
    [
        ("A", "weekday", 0.25, 0.05, 0.2),
        ("A", "weekend", 0, 0.1, None),
        ("B", "weekday", 0, 0.05, None),
    ],
    pings=make_cell_pings("a", A=[0, 1, 2, 9, 129], B=[33]),
)
register_case(
    "location_kernel_density",
    "node_x node_y n_locations density",
    [
        (i, j, 1, 3 / (math.pi * 0.75**2) * (1 - (i * i + j * j) / 9) ** 2)
        for i, j in product(range(-2, 3), repeat=2)
    ],
    pings=make_stationary_pings("a", 0, 0, 9) * 2,
)
register_case(
    "mobility_hotspots",
    "grid_id n_neighbours z_score category",
    [
        ("A", 1, math.sqrt(2), "High-High"),
        ("B", 2, math.sqrt(0.5), "Insignificant"),
        ("C", 2, -math.sqrt(0.5), "Insignificant"),
        ("D", 1, -math.sqrt(2), "Low-Low"),
    ],
    {"min_z_score": 1.4},
    pings=make_cell_pings("a", A=[0], B=[1]),
)
register_case(
    "poi_category_attractiveness",
    "poi_domcategory n_cells device_hours n_low n_moderate n_very_high n_unscored median_index",
    [("shop", 3, 6, 0, 1, 1, 1, 0.625), (None, 1, 1, 1, 0, 0, 0, 0)],
    pings=make_cell_pings("a", A=[8, 9], B=[10, 11, 12], C=[13], D=[14]),
)
register_case(
    "cell_daily_visitors",
    "date n_subscribers n_residents n_first_time n_returning",
    [(make_timestamp(0).date(), 2, 1, 1, 0), (make_timestamp(24).date(), 1, 0, 0, 1)],
    pings=make_cell_pings("a", A=[0, 1]) + make_cell_pings("b", A=[9, 10, 33]),
)
register_case(
    "signal_key_repair",
    "objectid repaired_grid_id basis",
    [(1, "B", "spelling"), (2, "C", "shape"), (3, None, None)],
    signal_own=make_modelled_signal_rows(
        ("A",), (" b ",), (None, 0, "", "", "POLYGON((2100 1, 2200 1, 2200 9))"), ("Z",)
    ),
)
register_case(
    "polygon_check",
    "status layer n_vertices perimeter area",
    [
        ("broken", "aoi_cells", None, None, None),
        ("missing", "aoi_cells", None, None, None),
        ("ok", "study_zones", 10, 48, 96),
        ("unclosed", "aoi_cells", 3, 12, 6),
    ],
    aoi_cells=[
        (1, "", []),
        (2, "", [[(0, 0), (1, 1)]]),
        (3, "", [[(0, 0), (3, 0), (0, 4)]]),
    ],
    study_zones=make_zone_rows(make_rectangle(0, 0, 10), make_rectangle(1, 1, 2)),
)
register_case(
    "layer_key_audit",
    "grid_id n_aoi n_demand n_own verdict",
    [
        (" b", 0, 0, 1, "misspelt"),
        ("A", 1, 2, 0, "multiplied"),
        ("B", 1, 1, 0, "ok"),
        ("C", 1, 0, 0, "no_demand"),
        ("D", 1, 0, 0, "no_demand"),
        (None, 0, 0, 2, "null_key"),
    ],
    demand_grid=[(1, "A"), (2, "A"), (3, "B")],
    signal_own=[(1, " b"), (2, None), (3, None)],
)
register_case(
    "next_cell_model",
    "imsi actual_grid_id predicted_grid_id basis probability",
    [
        ("a", "A", "B", "personal", 1),
        ("d", "B", "C", "cell", 2 / 3),
        ("e", "A", "D", "stay", None),
    ],
    pings=make_cell_pings("a", A=[9, 81, 82], B=[10])
    + make_cell_pings("b", A=[9, 12], C=[10, 13])
    + make_cell_pings("d", A=[23], B=[24])
    + make_cell_pings("e", D=[81], A=[82]),
)
register_case(
    "operator_coverage_shares",
    "operator n_rows n_cells n_p1 n_p4 n_other weak_share mean_dbm",
    [("X", 3, 1, 1, 1, 1, 0.5, -75), (None, 1, 1, 0, 0, 1, None, None)],
    signal_crowd=make_measured_signal_rows(
        ("A", "X", -150, "P4"),
        ("A", "X", 0, "P1"),
        (None, "X", -9999, "p4"),
        ("B", None),
    ),
)
register_case(
    "blank_spot_rollup",
    "level operator blank_spot_status n_rows n_cells",
    [(level, "OwnNet", "Blank Spot in Low-Low", 2, 1) for level in range(5)],
    signal_own=make_blank_spot_rows("AZ"),
    signal_crowd=make_measured_signal_rows(
        ("A", "OwnNet", -120, "P4"), ("B", "OwnNet", -100, "P3")
    ),
)
register_case(
    "signal_gap_interpolation",
    "grid_id n_sources estimated_dbm",
    [("C", 2, -94), ("D", 2, -1180 / 13)],
    signal_crowd=make_measured_signal_rows(
        ("A", "X", -60), ("A", "X", -80), ("B", "X", -100), ("D", "X", -9999)
    ),
)
register_case(
    "subscriber_blank_exposure",
    "imsi total_hours blank_hours blank_share longest_run home_is_blank",
    [("a", 5, 4, 0.8, 3, True), ("b", 1, 0, 0, 0, None)],
    pings=make_cell_pings("a", A=[0, 1, 4], B=[2], C=[5]) + make_cell_pings("b", C=[9]),
    signal_own=make_blank_spot_rows("AAB"),
)
register_case(
    "model_crowd_agreement",
    "model_category crowd_category n_cells bias_db rmse_db",
    [("P2", "P3", 2, -0.5, math.sqrt(12.5))],
    signal_own=make_modelled_signal_rows(
        ("A", -50, "P1"), ("A", -80, "P2"), ("A", -9999, "P4"), ("B", -70, "P2")
    ),
    signal_crowd=make_measured_signal_rows(
        ("A", "OwnNet", -83, "P3"), ("B", "OwnNet", -66, "P3"), ("B", "X", -1)
    ),
)
register_case(
    "blank_spot_priority",
    "priority grid_id device_hours peak_index",
    [(1, "C", 2, None), (2, "B", 1, 0.5), (3, "A", 1, 0), (4, "D", 0, None)],
    pings=make_cell_pings("a", A=[8], B=[9], C=[10, 11]),
    signal_own=make_blank_spot_rows("ABCCD"),
)
register_case(
    "cell_operator_standing",
    "grid_id n_operators own_dbm own_rank best_rival rival_dbm",
    [("A", 3, -70, 1, "Y", -70), ("B", 1, None, None, "Z", -80)],
    signal_crowd=make_measured_signal_rows(
        *(("A", operator, -70) for operator in ("Z", "Y", "OwnNet", None)),
        ("A", "OwnNet", -90),
        ("B", "Z", -80),
        ("B", "OwnNet", -9999),
    ),
)
register_case(
    "zone_catchment",
    "wadmkc n_visitors share_of_zone share_of_district",
    [("hill", 1, 0.5, 0.5), (None, 1, 0.5, 1)],
    pings=make_cell_pings("a", A=[0], D=[9, 10])
    + make_cell_pings("b", B=[0])
    + make_cell_pings("c", C=[0], D=[9])
    + make_cell_pings("no home", D=[9]),
    study_zones=make_zone_rows(make_rectangle(3500, 500, 10)),
)
register_case(
    "zone_daily_footfall",
    "n_pings n_subscribers dwell_seconds",
    [(3, 1, 90)],
    pings=make_track_pings(
        "a", (0, 0, 0), (0, 0, 0), (60, 50, 50), (100, 40, 50), (130, 500, 500)
    ),
    study_zones=make_zone_rows(make_rectangle(0, 0, 100), make_rectangle(40, 40, 20)),
)
register_case(
    "zone_visits",
    "visit_no exit_time n_pings",
    [
        (1, make_timestamp(0.5), 2),
        (2, make_timestamp(1, 1), 1),
        (3, make_timestamp(1, 3), 2),
    ],
    pings=make_track_pings(
        "a", *((s, 1, 1) for s in (0, 1800, 3601, 3603, 3603)), (3602, 500, 500)
    ),
    study_zones=make_zone_rows(make_rectangle(0, 0, 100)),
)
register_case(
    "mobility_run_counts",
    "stage n_rows",
    sorted(
        dict(loaded=5, valid=4, located=1, matched=2, normalised=3, indexed=3).items()
    ),
    pings=[
        *make_stationary_pings("a", 1000, 5, 0),
        *make_track_pings("lone", (0, 1, 1)) * 2,
        make_ping(None, MONDAY, 0, 0),
    ],
    demand_grid=[(1, "A"), (2, "A"), (3, "A")],
)
register_case(
    "index_as_of_demand",
    "sum_device edit_id poi_attractiveness poi_attractiveness_class",
    [(1, None, 0, "Low"), (2, 7, 1, "Very High")],
    pings=make_cell_pings("a", A=[9, 33, 34, 57, 58, 59]),
    demand_edits=[
        (7, make_timestamp(48, -1), "upsert", *make_demand_row(0, "A", 1)),
        (6, make_timestamp(48), "delete", 0),
    ],
)
register_case(
    "unmatched_location_nearest_cell",
    "imsi grid_id distance_m",
    [("a", "A", 2000), ("b", None, None)],
    pings=make_stationary_pings("a", 1000, 3000, 0)
    + make_stationary_pings("b", 1000, 3001, 0)
    + make_cell_pings("inside", A=[0]),
)
register_case(
    "attractiveness_index",
    "grid_id poi_attractiveness",
    [("A", 0.9), ("B", 0.1)],
    {"weights": {"norm_sum_device": 0.9, "norm_poi_minmaxdefault": 0.1}},
    pings=make_cell_pings("a", A=[8, 9], B=[10]),
)
register_case(
    "index_weight_sensitivity",
    "scenario grid_id mean_index n_up n_down cell_rank rank_gain",
    [
        ("own", "A", 1, 1, 0, 1, 0),
        ("own", "B", 0, 0, 1, 2, -1),
        ("own", "D", 0, 0, 0, 2, 1),
    ],
    {"scenarios": {"own": {"norm_sum_device": 1}}},
    pings=make_cell_pings("a", A=[8, 9], B=[10], C=[11], D=[12]),
)
register_case(
    "subscriber_profiles",
    "imsi n_hours n_days median_path_m home_grid_id n_stays n_cells cell_entropy",
    [("a", 4, 2, 500, "A", 1, 3, 1.5), ("outside", 1, 1, 0, None, 0, 0, None)],
    pings=make_cell_pings("a", A=[0, 1], B=[9], C=[33])
    + make_stationary_pings("outside", -9, -9, 0),
)
register_case(
    "poi_visits",
    "poi_id n_visits visit_hours n_visitors n_repeat_visitors",
    [(1, 3, 7, 2, 1)],
    pings=make_cell_pings("a", A=[0, 1], B=[9, 10, 33, 34, 35], C=[12, 13])
    + make_cell_pings("b", B=[9, 10]),
    points_of_interest=[
        (i, "", "", x, 500) for i, x in enumerate([500, 1700, 1300, 2701, None])
    ],
)
register_case(
    "demand_factors",
    "grid_id n_poi poi_domcategory dist_road_m dist_builtup_m norm_distbuiltup_invminmax",
    [
        ("A", 3, "b", 0, 2500, 0),
        ("B", 1, None, 1000, 1500, 0.4),
        ("C", 0, None, 2000, 500, 0.8),
        ("D", 0, None, 3000, 0, 1),
    ],
    points_of_interest=[(1, "", "x", 5, 5), (2, "", "b", 5, 5), (3, "", None, 1000, 5)],
    roads=[(1, "", [[(500, -1e6), (500, 1e6)]]), (2, "", [[(3500, 500)]])],
    built_up_areas=[(1, [make_rectangle(3000, 0, 1000)])],
)
register_case(
    "road_traffic_volumes",
    "road_id n_pings n_subscribers dwell_seconds",
    [(1, 2, 1, 30), (2, 1, 1, 30)],
    pings=make_track_pings(
        "a", (0, 500, -100), (10, 500, 50), (30, 500, 51), (60, 500, 201), (99, 2000, 0)
    ),
    roads=[
        (2, "", [[(0, 100), (1000, 100)]]),
        (1, "", [[(1000, 0), (0, 0)], [(3000, 0), (4000, 0)]]),
    ],
)
register_case(
    "road_blank_stretches",
    "road_id length_m blank_m longest_blank_m",
    [(1, 5000, 3000, 2000), (2, 2000, 1000, 1000), (3, 0, 0, 0), (4, 200, 200, 100)],
    roads=[
        (1, "along the edge", [[(-500, 0), (1500, 0), (4500, 0)]]),
        (2, "there and back", [[(2500, 500), (1500, 500), (2500, 500)]]),
        (3, "no length", [[(1, 1), (1, 1)]]),
        (4, "two paths", [[(0, 5), (100, 5)], [(100, 5), (200, 5)]]),
        (5, "unusable", [[(1, 1)]]),
    ],
    signal_own=make_blank_spot_rows("ABD"),
)
register_case(
    "backhaul_routes",
    "grid_id n_access route_m",
    [("A", 2, 3000), ("B", 1, None), ("C", 0, None)],
    roads=[
        (1, "", [[(100, 500), (500, 500), (3500, 500)]]),
        (2, "only crosses", [[(1500, 900), (1500, -900)]]),
    ],
    signal_own=make_modelled_signal_rows(
        *((cell, -120, "P4") for cell in "ABC"), ("D", -60, "P1")
    ),
)
register_case(
    "result_layer_publish",
    "layer label geometry n_pieces n_holes",
    [
        (
            "attractiveness_index",
            None,
            "MULTIPOLYGON (((0.0 0.0, 9.0 0.0, 0.0 9.0, 0.0 0.0), "
            "(1.0 1.0, 6.0 1.0, 1.0 6.0, 1.0 1.0)), ((2.0 2.0, 3.0 2.0, 2.0 3.0, 2.0 2.0)))",
            2,
            1,
        ),
        ("blank_spot_categories", "Blank Spot in Low-Low", "as given", None, None),
        ("signal_coverage", "P4", "as given", None, None),
        ("subscriber_location", None, "POINT (0.1 500.0)", None, None),
    ],
    pings=make_stationary_pings("a", 0.1, 500, 0),
    demand_grid=[
        (
            *make_demand_row(1, "A", 0)[:-1],
            [[(i, i), (n, i), (i, n)] for i, n in ((1, 6), (0, 9), (2, 3))],
        )
    ],
    signal_own=make_modelled_signal_rows(("A", -120, "P4", "", "as given")),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by case name."""
    tests = (test for test in request.session.items if test.module is request.module)
    selected_cases = [test.callspec.params["name"] for test in tests]

    def run_case(name: str, data_dir: str):
        return CASES[name].job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        data_dirs = {
            x: save_layers(tmp_path_factory.mktemp(x), **CASES[x].layers)
            for x in selected_cases
        }
        yield {
            name: pool.submit(run_case, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(results, name):
    actual = collect_sorted_tuples(results[name].result(), *CASES[name].columns)
    approx_rows = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in actual
    ]
    assert approx_rows == CASES[name].expected
