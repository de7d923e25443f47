"""Tests for the graph algorithms on difficult inputs: chains, cycles, hubs and dangling nodes."""

import random
from itertools import combinations, pairwise

import pytest

from dwellgrid.operators.communities import modularity_communities
from dwellgrid.operators.components import connected_components, add_group_stats
from dwellgrid.operators.pagerank import page_rank
from dwellgrid.plans.coverage.sites import choose_sites
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_sorted_tuples

LINKS_SCHEMA = "src int, dst int, weight bigint"
SITE_COVERAGE_SCHEMA = "site string, cell string, need bigint, n_cells bigint"


def make_links_df(spark, weights: dict[tuple, int]):
    return make_df(
        spark, LINKS_SCHEMA, [(*link, weight) for link, weight in weights.items()]
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    links = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(900, 999)),
        (2000, 2000),
    ]
    components = connected_components(make_df(spark, "src int, dst int", links))
    labels = dict(
        collect_sorted_tuples(
            add_group_stats(components, "component"), "node", "least_node"
        )
    )
    assert labels == brute_force.find_connected_components(
        {node for link in links for node in link}, links
    )


def test_page_rank_converges_with_cycles_and_dangling_nodes(spark):
    weights = {(i, (i + 1) % 9): 1 for i in range(9)} | {
        (leaf, 0): 2 for leaf in range(10, 40)
    }
    weights |= {(10, 50): 5, (60, 60): 1}
    scores = dict(
        collect_sorted_tuples(page_rank(make_links_df(spark, weights)), "node", "score")
    )
    assert scores == pytest.approx(brute_force.compute_page_rank(weights), rel=1e-3)


def test_communities_separate_cliques_sharing_a_hub_in_any_row_order(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    weights = {link: 10 for clique in cliques for link in combinations(clique, 2)}
    weights |= {(node, 99): 1 for clique in cliques for node in clique}
    links = make_links_df(spark, weights)
    community_by_node = dict(
        collect_sorted_tuples(modularity_communities(links), "node", "community")
    )
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1] * 4
    assert len({community_by_node[clique[0]] for clique in cliques}) == 4
    shuffled = modularity_communities(links.repartition(5))
    assert (
        dict(collect_sorted_tuples(shuffled, "node", "community")) == community_by_node
    )


@pytest.mark.parametrize("n_sites", [3, 50])
def test_parallel_site_selection_matches_sequential_greedy(spark, n_sites):
    rng = random.Random(11)
    midpoints = {f"{i:02d}": (i, 0) for i in range(60)}
    demand_by_cell = {
        cell: rng.randrange(4) for cell in rng.sample(sorted(midpoints), 40)
    }
    coverage = [
        (site, cell, demand, 1)
        for site in midpoints
        for cell, demand in demand_by_cell.items()
        if abs(int(site) - int(cell)) <= 2
    ]
    selected = choose_sites(make_df(spark, SITE_COVERAGE_SCHEMA, coverage), n_sites)
    assert collect_sorted_tuples(selected) == brute_force.select_sites_greedily(
        midpoints, demand_by_cell, 2, n_sites
    )
