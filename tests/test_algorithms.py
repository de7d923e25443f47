"""Compare jobs that cannot be expressed in SQL with brute-force implementations on the same inputs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from dwellgrid.definitions import prepend_dependencies
from dwellgrid.plans.coverage.sites import new_site_selection
from dwellgrid.plans.movement.flows import cell_flow_rank, mobility_communities
from dwellgrid.plans.presence.visitors import approx_rolling_reach
from dwellgrid.plans.traces.spread import subscriber_median_centre
from dwellgrid.plans.zones.audiences import approx_zone_audience_overlap
from dwellgrid.plans.zones.overlays import zone_blank_area
from tests import brute_force
from tests.comparing import (
    run_sql_definition,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.parametrize("layers", ["odd", "supplied"])

ZONE_SHAPES_SQL = """-- uses: all_polygons
SELECT id, rings FROM all_polygons WHERE layer = 'study_zones' AND usable
"""
BLANK_SHAPES_SQL = """-- uses: cell_directory, blank_cells
SELECT objectid AS id, rings
FROM cell_directory JOIN blank_cells USING (grid_id) JOIN demand_grid USING (objectid)
"""


def count_cell_transitions(data_dir: str) -> Counter:
    transitions = Counter()
    for flow in run_sql_definition("cell_flows", data_dir):
        transitions[flow["from_grid_id"], flow["to_grid_id"]] += flow["n_moves"]
    return transitions


def query_shapes(query: str, data_dir: str) -> dict:
    return {
        row["id"]: [
            [(vertex["x"], vertex["y"]) for vertex in ring] for ring in row["rings"]
        ]
        for row in collect_dicts(run_sql(prepend_dependencies(query), data_dir))
    }


def test_flow_rank_matches_exact_page_rank_within_tolerance(runs, folders, layers):
    transitions = count_cell_transitions(folders[layers])
    ranks = runs.result(cell_flow_rank, layers)
    scores = dict(collect_sorted_tuples(ranks, "grid_id", "score"))
    assert scores == pytest.approx(brute_force.compute_page_rank(transitions), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)
    for cell, moves_in, moves_out in collect_sorted_tuples(
        ranks, "grid_id", "moves_in", "moves_out"
    ):
        assert moves_in == sum(n for (_, dst), n in transitions.items() if dst == cell)
        assert moves_out == sum(n for (src, _), n in transitions.items() if src == cell)


def test_communities_are_connected_and_no_merge_improves_modularity(
    runs, folders, layers
):
    transitions = count_cell_transitions(folders[layers])
    members = runs.result(mobility_communities, layers)
    community_ids = dict(collect_sorted_tuples(members, "grid_id", "community_id"))
    internal_edges = [
        (a, b) for a, b in transitions if community_ids[a] == community_ids[b]
    ]
    assert community_ids == brute_force.find_connected_components(
        {c for edge in transitions for c in edge}, internal_edges
    )

    modularity, max_merge_gain = brute_force.compute_modularity(
        transitions, community_ids
    )
    assert max_merge_gain <= 0.01
    assert modularity >= (0.5 if layers == "supplied" else 0.2)
    community_sizes = Counter(community_ids.values())
    for row in collect_dicts(members):
        assert row["community_cells"] == community_sizes[row["community_id"]]
        assert row["degree"] == sum(
            n for edge, n in transitions.items() if row["grid_id"] in edge
        )


def test_site_selection_matches_greedy_reference(runs, folders, layers):
    cells = run_sql_definition("cell_directory", folders[layers])
    midpoints = {cell["grid_id"]: (cell["mid_x"], cell["mid_y"]) for cell in cells}
    device_hours = Counter()
    for row in run_sql_definition("subscriber_mobility", folders[layers]):
        device_hours[row["grid_id"]] += row["sum_device"]
    blank_cells = {
        row["grid_id"] for row in run_sql_definition("blank_cells", folders[layers])
    }
    demand = {cell: device_hours[cell] for cell in blank_cells & midpoints.keys()}
    expected = brute_force.select_sites_greedily(
        midpoints, demand, radius=2500, n_sites=20
    )
    assert collect_sorted_tuples(runs.result(new_site_selection, layers)) == expected


def test_median_centre_minimises_mean_distance_within_tolerance(runs, folders, layers):
    traces = defaultdict(list)
    for row in run_sql_definition("ping_dwell", folders[layers]):
        if row["duration"] > 0:
            traces[row["imsi"]].append((row["x"] + 1j * row["y"], row["duration"]))
    centres = collect_dicts(runs.result(subscriber_median_centre, layers))
    assert sorted(centre["imsi"] for centre in centres) == sorted(traces)
    for centre in centres:
        points, weights = map(np.array, zip(*traces[centre["imsi"]]))
        median = centre["median_x"] + 1j * centre["median_y"]
        mean_distance = centre["mean_distance_m"]
        assert centre["sum_weight"] == weights.sum()
        assert mean_distance == pytest.approx(
            np.average(abs(points - median), weights=weights)
        )
        if len(set(points)) == 1:
            assert (median, mean_distance) == (points[0], 0)
        reference_median = np.average(points, weights=weights)
        for _ in range(300):
            reference_median = np.average(
                points,
                weights=weights / np.maximum(abs(points - reference_median), 1e-9),
            )
        assert mean_distance <= 1.001 * np.average(
            abs(points - reference_median), weights=weights
        )


def test_rolling_reach_approximates_exact_distinct_count(runs, folders, layers):
    imsis_by_cell_date = defaultdict(list)
    for row in run_sql_definition("hourly_cell_track", folders[layers]):
        imsis_by_cell_date[row["grid_id"], row["hour_ts"].date()].append(row["imsi"])
    estimates = collect_sorted_tuples(runs.result(approx_rolling_reach, layers))
    assert sorted(row[:2] for row in estimates) == sorted(imsis_by_cell_date)
    for cell, date, device_hours, reach in estimates:
        window_imsis = [
            imsi
            for i in range(7)
            for imsi in imsis_by_cell_date.get((cell, date - timedelta(i)), [])
        ]
        assert device_hours == len(window_imsis)
        assert 1 <= reach == pytest.approx(len(set(window_imsis)), rel=0.05, abs=2)


def test_audience_overlap_finds_similar_pairs_and_excludes_dissimilar_pairs(
    runs, folders, layers
):
    audiences = defaultdict(set)
    for row in run_sql_definition("zone_audiences", folders[layers]):
        audiences[row["zone_id"]].add(row["imsi"])
    zones = sorted(zone for zone, audience in audiences.items() if len(audience) >= 5)
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(zones, 2)
    }
    pairs = collect_sorted_tuples(runs.result(approx_zone_audience_overlap, layers))
    for a, b, similarity, size_a, size_b in pairs:
        assert 0.3 <= exact_jaccard[a, b] == pytest.approx(similarity, abs=0.15)
        assert (size_a, size_b) == (len(audiences[a]), len(audiences[b]))
    actual_pairs = {pair[:2] for pair in pairs}
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.5
    }
    assert len(actual_pairs) == len(pairs)
    assert len(actual_pairs & similar_pairs) >= 0.95 * len(similar_pairs) > 0
    assert actual_pairs >= {pair for pair in similar_pairs if exact_jaccard[pair] == 1}


def test_blank_share_matches_scanline_estimate(runs, folders, layers):
    blank_polygons = list(query_shapes(BLANK_SHAPES_SQL, folders[layers]).values())
    expected = {
        zone: brute_force.estimate_covered_fraction(rings, blank_polygons, n_lines=501)
        for zone, rings in query_shapes(ZONE_SHAPES_SQL, folders[layers]).items()
    }
    shares = dict(
        collect_sorted_tuples(
            runs.result(zone_blank_area, layers), "zone_id", "blank_share"
        )
    )
    assert shares == pytest.approx(expected, abs=0.005)
