"""Tests comparing spatial joins and overlays with brute-force reference implementations."""

import math
import random
from itertools import product

import numpy as np
import pytest

from dwellgrid.functions.geometry import Box
from dwellgrid.operators.density import cluster_by_density
from dwellgrid.operators.median import compute_geometric_medians
from dwellgrid.operators.nearest import find_nearest_target
from dwellgrid.operators.overlay import covered_area, find_intersecting_pairs
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.proximity import join_intersecting_boxes, join_within_radius
from dwellgrid.sources.schemas import RINGS_TYPE
from tests import brute_force
from tests.building import make_df, make_concave_ring, make_rectangle
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.odd_layers import INVALID_POLYGONS

BBOX_TYPE = "struct<min_x: double, min_y: double, max_x: double, max_y: double>"

POLYGONS = [
    [make_rectangle(0, 0, 4)],
    [make_rectangle(4, 0, 4)[:0:-1]],
    [make_rectangle(-9, -9, 9), make_rectangle(-7, -7, 5), make_rectangle(-5, -5, 1)],
    [[(0, 0), (6, 0), (6, 2), (2, 2), (2, 6), (0, 6)]],
    [[(-8, 0), (0, 8), (0, 0), (-8, 8)]],
    [[(-6, 9), (0, 9), (6, 9)]],
    [[(3, -3), (3, -3), (3, -3)]],
    [[(0, -8), (50_000, -2), (0, -2)]],
    *([make_concave_ring(random.Random(n), 0, 0, 11, n)] for n in (5, 12, 60)),
]
LATTICE = [(x / 2, y / 2) for x, y in product(range(-24, 25), repeat=2)]


def make_random_points(seed: int, n: int, max_coord: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, rng.randint(-max_coord, max_coord), rng.randint(-max_coord, max_coord))
        for i in range(n)
    ]


def find_lattice_matches(polygons: list) -> list[tuple]:
    x, y = np.array(LATTICE).T
    return sorted(
        (*LATTICE[i], shape_id)
        for shape_id, rings in enumerate(polygons)
        for i in np.flatnonzero(brute_force.covers(rings, x, y))
    )


@pytest.mark.parametrize(
    ("tile_size", "broadcast_limit"), [(0.7, 0), (2, 10**9), (1000, 10**9)]
)
def test_point_in_polygon_join_matches_brute_force(spark, tile_size, broadcast_limit):
    polygons = make_df(
        spark, f"shape int, rings {RINGS_TYPE}", enumerate(POLYGONS + INVALID_POLYGONS)
    )
    index = PolygonIndex(polygons, tile_size, broadcast_limit)
    matches = index.join(
        make_df(spark, "x double, y double", [*LATTICE, (1e300, -1e300)])
    )
    assert sorted(collect_sorted_tuples(matches)) == find_lattice_matches(POLYGONS)


@pytest.mark.parametrize(
    "polygons", [POLYGONS[:5], POLYGONS], ids=["one level", "two levels"]
)
def test_left_and_anti_joins_return_unmatched_points(spark, polygons):
    index = PolygonIndex(
        make_df(spark, f"shape int, rings {RINGS_TYPE}", enumerate(polygons)), 3
    )
    points = make_df(spark, "x double, y double", LATTICE * 2)
    matches = find_lattice_matches(polygons)
    unmatched = sorted(set(LATTICE) - {match[:2] for match in matches})
    assert sorted(collect_sorted_tuples(index.join(points, how="left_anti"))) == sorted(
        unmatched * 2
    )
    assert len(collect_sorted_tuples(index.join(points, how="left"))) == 2 * (
        len(matches) + len(unmatched)
    )


def test_join_within_radius_includes_pairs_on_boundary(spark):
    left = make_random_points(1, 150, 20)
    right = make_random_points(2, 150, 20)
    pairs = join_within_radius(
        make_df(spark, "a int, ax double, ay double", left),
        make_df(spark, "b int, bx double, by double", right),
        ("ax", "ay"),
        ("bx", "by"),
        radius=5,
    )
    expected = [
        (a[0], b[0]) for a in left for b in right if math.dist(a[1:], b[1:]) <= 5
    ]
    assert collect_sorted_tuples(pairs, "a", "b") == expected


def test_box_join_returns_each_pair_once_for_mixed_box_sizes(spark):
    rng = random.Random(4)
    boxes = [
        (i, (x, y, x + rng.choice([0, 1, 5, 900, 10**7]), y + rng.choice([0, 2, 7])))
        for i, x, y in make_random_points(3, 100, 20)
    ]
    left, right = (
        make_df(spark, f"{name} int, box_{name} {BBOX_TYPE}", boxes) for name in "ab"
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in product(boxes, boxes)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    pairs = join_intersecting_boxes(
        left, right, Box.of("box_a"), Box.of("box_b"), tile_size=2
    )
    assert collect_sorted_tuples(pairs, "a", "b") == expected


def test_nearest_target_is_found_at_any_distance(spark):
    origins = make_random_points(5, 60, 300) + [(60, 10**6, -(10**6))]
    targets = make_random_points(6, 200, 12) + [(200, 250, 250), (201, 250, 250)]
    nearest = find_nearest_target(
        make_df(spark, "origin int, x double, y double", origins),
        make_df(spark, "target int, x double, y double", targets),
        usual_distance=3,
    )
    expected = [
        (
            origin,
            min(((x - tx) ** 2 + (y - ty) ** 2, target) for target, tx, ty in targets)[
                1
            ],
        )
        for origin, x, y in origins
    ]
    assert collect_sorted_tuples(nearest, "origin", "target") == expected


def test_nearest_target_preserves_origins_when_targets_are_empty(spark):
    origins = make_df(spark, "origin int, x double, y double", [(1, 0, 0)])
    targets = make_df(spark, "target int, x double, y double", [])
    assert collect_sorted_tuples(find_nearest_target(origins, targets, 3)) == [
        (1, None, None)
    ]


def test_polygons_intersect_by_touching_crossing_or_containing(spark):
    cases = {
        "touches a corner": make_rectangle(10, 10, 2),
        "crosses": make_rectangle(-1, 1, 12, 1),
        "lies within": make_rectangle(1, 1, 1),
        "contains": make_rectangle(-5, -5, 30),
        "touches the hole": make_rectangle(3, 4, 1),
        "not: in the hole": make_rectangle(4, 4, 1),
        "not: only boxes overlap": [(9, 12), (12, 9), (12, 12)],
    }
    polygon_with_hole = make_df(
        spark,
        f"a int, rings {RINGS_TYPE}",
        [(0, [make_rectangle(0, 0, 10), make_rectangle(3, 3, 4)])],
    )
    candidates = make_df(
        spark,
        f"b string, rings {RINGS_TYPE}",
        [(b, [ring]) for b, ring in cases.items()],
    )
    actual = [
        name
        for (name,) in collect_sorted_tuples(
            find_intersecting_pairs(polygon_with_hole, candidates, 4), "b"
        )
    ]
    assert actual == sorted(name for name in cases if not name.startswith("not"))


def test_covered_area_excludes_holes_and_counts_overlaps_once(spark):
    subjects = [
        [make_rectangle(0, 0, 10), make_rectangle(2, 2, 2)],
        [[(0, 0), (10, 10), (10, 0), (0, 10)]],
        [make_rectangle(5, 0, 4)],
    ]
    covers = [
        [make_rectangle(-1, -1, 6, 20)],
        [make_rectangle(1, 0, 4, 10)],
        [[(0, 0), (5, 0), (0, 5)]],
    ] * 2
    areas = covered_area(
        make_df(spark, f"subject int, rings {RINGS_TYPE}", enumerate(subjects)),
        make_df(spark, f"cover int, rings {RINGS_TYPE}", enumerate(covers)),
        tile_size=3,
    )
    actual = collect_sorted_tuples(areas)
    assert np.array(actual) == pytest.approx(
        np.array([(0, 96, 46), (1, 50, 25), (2, 16, 0)])
    )
    assert actual[2][2] == 0


def test_covered_area_is_exact_for_tile_with_many_edges(spark):
    n_vertices = 1200
    angles = (math.tau * i / n_vertices for i in range(n_vertices))
    disc = [(50 + 40 * math.cos(angle), 50 + 40 * math.sin(angle)) for angle in angles]
    areas = covered_area(
        make_df(spark, f"subject int, rings {RINGS_TYPE}", [(0, [disc])]),
        make_df(
            spark,
            f"cover int, rings {RINGS_TYPE}",
            [(0, [[(1, 1), (99, 1), (99, 99)]])],
        ),
        tile_size=100,
    )
    expected_area = n_vertices * 40**2 * math.sin(math.tau / n_vertices) / 2
    assert collect_sorted_tuples(areas) == [
        pytest.approx((0, expected_area, expected_area / 2))
    ]


def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(spark):
    rng = random.Random(8)

    def make_cluster(x: float, y: float) -> list[tuple]:
        return [(x + rng.uniform(0, 3), y + rng.uniform(0, 3)) for _ in range(120)]

    connected = [*make_cluster(0.5, 0.5), (4, 4), (10, 12), *make_cluster(10.1, 12.1)]
    nearly_connected = [
        *make_cluster(100.5, 0.5),
        (104, 4),
        (110, 12.01),
        *make_cluster(110.1, 12.1),
    ]
    sparse = [(x, 200 + y) for _, x, y in make_random_points(9, 250, 70)]
    points = dict(enumerate([*connected, *nearly_connected, *sparse, *[(-300, 0)] * 5]))
    points_df = make_df(
        spark,
        "id int, x double, y double",
        [(i, *coords) for i, coords in points.items()],
    )
    actual = {
        i: (role, cluster)
        for i, role, cluster in collect_sorted_tuples(
            cluster_by_density(points_df, 10, 5)
        )
    }
    assert actual == brute_force.find_density_clusters(points, radius=10, min_points=5)
    assert {role for role, _ in actual.values()} == {"core", "border", "noise"}


def test_summarised_medians_are_as_accurate_as_direct_medians(spark):
    rng = random.Random(10)
    rows = [
        ("cloud", rng.gauss(0, 50), rng.gauss(0, 5), rng.randint(1, 9))
        for _ in range(400)
    ]
    rows += [
        ("torn", 5000 * (i % 2) + rng.gauss(0, 20), rng.gauss(0, 20), 1)
        for i in range(400)
    ]
    rows += (
        [("stray", 3, 4, 1)] * 400
        + [("stray", 1e6, 0, 1)]
        + [("still", 0.1, 0.3, 7)] * 400
    )
    points = make_df(spark, "key string, x double, y double, weight bigint", rows)
    direct, summarised = (
        {
            row["key"]: row
            for row in collect_dicts(
                compute_geometric_medians(points, direct_points=limit)
            )
        }
        for limit in (1000, 10)
    )
    for key, row in direct.items():
        assert summarised[key]["mean_distance"] == pytest.approx(
            row["mean_distance"], rel=1e-3
        )
    assert summarised["still"] == direct["still"]
    assert (direct["still"]["x"], direct["still"]["mean_distance"]) == (0.1, 0)


@pytest.mark.parametrize("direct_points", [1000, 1])
def test_medians_are_accurate_at_extreme_scales(spark, direct_points):
    rows = [("close", 5000, 7000, 3000), ("close", 5000 + 2**-20, 7000, 1)]
    rows += [("far", 1, 2, 5), ("far", 3, 2, 4), ("far", 1e200, 2, 1)]
    points = make_df(spark, "key string, x double, y double, weight bigint", rows)
    medians = compute_geometric_medians(points, direct_points=direct_points)
    actual = dict(collect_sorted_tuples(medians, "key", "mean_distance"))
    assert actual == pytest.approx(
        {"close": 2**-20 / 3001, "far": 1e199}, rel=1e-3, abs=0
    )


def test_median_raises_on_non_convergence(spark):
    points = make_df(
        spark, "key int, x double, y double, weight int", [(1, 0, 0, 1), (1, 5, 1, 2)]
    )
    with pytest.raises(Exception, match="did not settle"):
        compute_geometric_medians(points, tolerance=-0.5).collect()
