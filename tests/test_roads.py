"""Tests that compare the base map jobs with brute-force reference implementations."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from dwellgrid.definitions import prepend_dependencies
from dwellgrid.operators.routing import compute_shortest_distances
from dwellgrid.plans.layers.factors import demand_factors
from dwellgrid.plans.roads.coverage import backhaul_routes, road_blank_stretches
from tests.brute_force import covers, get_edges
from tests.building import make_df
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples

RUNS = [(job, "odd") for job in (demand_factors, road_blank_stretches, backhaul_routes)]

GRADED_CELLS_SQL = """-- uses: cell_directory, signal_coverage, blank_cells
SELECT grid_id, rings, mid_x, mid_y, grid_id IN (FROM blank_cells) AS is_blank,
       grid_id IN (SELECT grid_id FROM signal_coverage ANTI JOIN blank_cells USING (grid_id)
                   WHERE operator = 'OwnNet' AND signal_strength_category IN ('P1', 'P2'))
           AS is_covered
FROM cell_directory JOIN demand_grid USING (grid_id, objectid)"""


def parse_valid_lines(
    lines: list | None, min_vertices: int
) -> list[list[tuple]] | None:
    parsed = [
        [(v["x"], v["y"]) if v else (None, None) for v in line or []]
        for line in lines or []
    ]
    is_valid = (
        len(line) >= min_vertices and np.isfinite(np.array(line, float)).all()
        for line in parsed
    )
    return parsed if parsed and all(is_valid) else None


def distance(edges: list[tuple], x: float, y: float) -> float:
    start, end = (np.array(edges).view(complex) - complex(x, y)).T
    delta = end - start
    fraction = (
        -(start * delta.conjugate()).real / np.maximum(abs(delta) ** 2, 1e-99)
    ).clip(0, 1)
    return abs(start + fraction * delta).min()


def relaxed(links: list[tuple], sources: set[tuple]) -> dict[tuple, float]:
    distances = dict.fromkeys(sources, 0.0)
    changed = True
    while changed:
        changed = False
        for a, b in [*links, *(link[::-1] for link in links)]:
            if distances.get(a, math.inf) + math.dist(a, b) < distances.get(
                b, math.inf
            ):
                distances[b], changed = distances[a] + math.dist(a, b), True
    return distances


@pytest.fixture(scope="module")
def roads(folders) -> dict[int, list]:
    rows = collect_dicts(run_sql("FROM roads", folders["odd"]))
    return {
        row["road_id"]: paths
        for row in rows
        if (paths := parse_valid_lines(row["paths"], 2))
    }


@pytest.fixture(scope="module")
def links(roads) -> list[tuple]:
    return [
        link for paths in roads.values() for path in paths for link in pairwise(path)
    ]


@pytest.fixture(scope="module")
def cells(folders) -> dict[str, dict]:
    rows = collect_dicts(
        run_sql(prepend_dependencies(GRADED_CELLS_SQL), folders["odd"])
    )
    return {
        row["grid_id"]: row | {"rings": parse_valid_lines(row["rings"], 3)}
        for row in rows
    }


def test_demand_factors_match_brute_force(runs, folders, links, cells):
    areas = [
        parse_valid_lines(area["rings"], 3)
        for area in collect_dicts(run_sql("FROM built_up_areas", folders["odd"]))
    ]
    pois = run_sql(
        "SELECT x, y FROM points_of_interest WHERE isfinite(x + y)", folders["odd"]
    )
    actual = collect_dicts(runs.result(demand_factors, "odd"))
    assert sorted(row["grid_id"] for row in actual) == sorted(cells)
    for row in actual:
        cell = cells[row["grid_id"]]
        x, y = cell["mid_x"], cell["mid_y"]
        area_distances = [
            (
                0
                if covers(rings, np.array(x), np.array(y))
                else distance(get_edges(rings), x, y)
            )
            for rings in filter(None, areas)
        ]
        assert row["n_poi"] == covers(cell["rings"], *np.array(pois.columns)).sum()
        assert row["dist_road_m"] == pytest.approx(
            distance([(*a, *b) for a, b in links], x, y)
        )
        assert row["dist_builtup_m"] == pytest.approx(min(area_distances))


def test_blank_lengths_match_dense_sampling_along_roads(runs, roads, cells):
    blank_polygons = [cell["rings"] for cell in cells.values() if cell["is_blank"]]
    actual = collect_dicts(runs.result(road_blank_stretches, "odd"))
    assert sorted(row["road_id"] for row in actual) == sorted(roads)
    for row in actual:
        blank_lengths = [0.0]
        step = row["length_m"] / 20_000
        for path in roads[row["road_id"]]:
            vertex_offsets = np.cumsum(
                [0, *(math.dist(a, b) for a, b in pairwise(path))]
            )
            sample_offsets = np.arange(step / 2, vertex_offsets[-1], step or 1)
            x, y = (
                np.interp(sample_offsets, vertex_offsets, coords)
                for coords in zip(*path)
            )
            is_blank = np.any([covers(rings, x, y) for rings in blank_polygons], axis=0)
            boundaries = np.flatnonzero(np.diff(is_blank, prepend=False, append=False))
            blank_lengths += list(step * (boundaries[1::2] - boundaries[::2]))
        assert row["blank_m"] == pytest.approx(
            sum(blank_lengths), abs=step * len(blank_lengths)
        )
        assert row["longest_blank_m"] == pytest.approx(max(blank_lengths), abs=2 * step)


def test_backhaul_routes_match_bellman_ford(runs, links, cells):
    nodes = sorted({node for link in links for node in link})
    cell_nodes = {
        grid_id: {
            nodes[i] for i in np.flatnonzero(covers(cell["rings"], *np.array(nodes).T))
        }
        for grid_id, cell in cells.items()
    }
    distances = relaxed(
        links,
        {
            node
            for grid_id in cells
            if cells[grid_id]["is_covered"]
            for node in cell_nodes[grid_id]
        },
    )
    expected = [
        (
            grid_id,
            len(cell_nodes[grid_id]),
            min(
                (distances[node] for node in cell_nodes[grid_id] & distances.keys()),
                default=None,
            ),
        )
        for grid_id in sorted(cells)
        if cells[grid_id]["is_blank"]
    ]
    assert collect_sorted_tuples(runs.result(backhaul_routes, "odd")) == [
        pytest.approx(row) for row in expected
    ]


def test_shortest_distances_match_bellman_ford_across_blocks(spark):
    rng = random.Random(1)
    grid_links = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(12)
        for y in range(12)
        for dx in (0, 1)
    ]
    links = rng.sample(grid_links, 180)
    sources = {(0, 0), (7, 3), (50, 50)}
    distances = compute_shortest_distances(
        make_df(
            spark,
            "x1 double, y1 double, x2 double, y2 double",
            [(*a, *b) for a, b in links],
        ),
        make_df(spark, "x double, y double", sources),
        block_size=5,
    )
    assert {(x, y): dist for x, y, dist in collect_sorted_tuples(distances)} == relaxed(
        links, sources
    )
