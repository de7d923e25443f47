"""Brute-force reference implementations for verifying the distributed algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

from tests.building import Ring


def get_edges(rings: list[Ring]) -> list[tuple]:
    """Return each edge as (x1, y1, x2, y2), including the closing edge of each ring."""
    return [(*a, *b) for ring in rings for a, b in zip(ring, [*ring[1:], ring[0]])]


def covers(rings: list[Ring], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the points on a ring or inside an odd number of rings (even-odd rule)."""
    inside = np.zeros(x.shape, bool)
    on_ring = np.zeros(x.shape, bool)
    for x1, y1, x2, y2 in get_edges(rings):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_ring |= (
            (cross == 0) & ((x - x1) * (x - x2) <= 0) & ((y - y1) * (y - y2) <= 0)
        )
        inside ^= ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1))
    return inside | on_ring


def estimate_covered_fraction(
    polygon: list[Ring], overlays: list[list[Ring]], n_lines: int
) -> float | None:
    """Estimate the fraction of a polygon covered by any overlay, using horizontal scanlines."""
    y_coords = [y for ring in polygon for _, y in ring]
    edges = np.array(
        get_edges([ring for rings in (polygon, *overlays) for ring in rings]), float
    )
    segments = []
    for y in np.linspace(min(y_coords), max(y_coords), 2 * n_lines + 1)[1::2]:
        x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
        crossings = np.sort(x1 + (x2 - x1) * (y - y1) / (y2 - y1))
        segments += [
            ((a + b) / 2, y, b - a)
            for a, b in zip(crossings, crossings[1:])
            if b - a > 1e-6
        ]
    x, y, width = np.reshape(segments, (-1, 3)).T
    inside = covers(polygon, x, y)
    if not inside.any():
        return None
    covered = sum(covers(rings, x[inside], y[inside]) for rings in overlays) > 0
    return (width[inside] * covered).sum() / width[inside].sum()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    components = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def compute_page_rank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(n) - damping * adjacency / adjacency.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(system, np.full(n, (1 - damping) / n))))


def compute_modularity(
    weights: dict[tuple, int], community: dict
) -> tuple[float, float]:
    """Return a graph partition's modularity and the maximum gain from merging two communities."""
    total = sum(weights.values())
    degree = Counter()
    edge_shares = Counter()
    for edge, weight in weights.items():
        community_a, community_b = sorted(community[node] for node in edge)
        degree[community_a] += weight / (2 * total)
        degree[community_b] += weight / (2 * total)
        edge_shares[community_a, community_b] += weight / total
    gains = [
        share - 2 * degree[a] * degree[b]
        for (a, b), share in edge_shares.items()
        if a != b
    ]
    return sum(edge_shares[c, c] - degree[c] ** 2 for c in degree), max(
        gains, default=0
    )


def find_density_clusters(points: dict, radius: float, min_points: int) -> dict:
    """Return each point's DBSCAN role and cluster label, using all pairwise distances."""
    ids = list(points)
    x, y = np.array([points[i] for i in ids], float).T
    in_radius = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= radius**2
    neighbours = {
        i: {ids[j] for j in np.flatnonzero(row)} for i, row in zip(ids, in_radius)
    }
    cores = {i for i in ids if len(neighbours[i]) >= min_points}
    cluster = find_connected_components(
        cores, [(a, b) for a in cores for b in neighbours[a] & cores]
    )
    result = {}
    for i in ids:
        label = min((cluster[core] for core in neighbours[i] & cores), default=None)
        result[i] = (
            "core" if i in cores else "noise" if label is None else "border",
            label,
        )
    return result


def select_sites_greedily(
    midpoints: dict, demand: dict, radius: float, n_sites: int
) -> list[tuple]:
    """Select sites by greedy maximum coverage and return them as site selection rows."""
    coverage = {
        site: {
            cell for cell in demand if math.dist(position, midpoints[cell]) <= radius
        }
        for site, position in sorted(midpoints.items())
    }
    selected, unserved, total = [], set(demand), 0
    for rank in range(1, n_sites + 1):
        gains = {
            site: sum(demand[cell] for cell in coverage[site] & unserved)
            for site in coverage
        }
        best = max(gains, key=gains.get)
        if gains[best] == 0:
            break
        total += gains[best]
        selected.append(
            (rank, best, gains[best], len(coverage[best] & unserved), total)
        )
        unserved -= coverage[best]
    return selected
