"""Community detection on a weighted graph by parallel agglomerative modularity optimisation.

In each iteration, every community selects the neighbour with the highest merge significance (Noack
and Rotta, "Multi-level algorithms for modularity clustering", 2009). Mutually selected pairs merge,
communities that selected either member may join them, and the graph is contracted. Merges only
follow edges, so communities stay connected, and their number roughly halves per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import hash_to_unit_interval
from dwellgrid.operators.components import (
    symmetrise_edges,
    contract_edges,
    resolve_roots,
)
from dwellgrid.sources.scratch import materialise, materialise_with_metric

# Stop merging once the best modularity gains of all communities sum to no more than this.
MIN_GAIN = 0.01

# Maximum relative jitter on merge scores, so uniformly weighted chains merge at many edges at once.
_JITTER = 0.1


def modularity_communities(links: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign a ``community`` to each ``node`` in an edge list (``src``, ``dst``, ``weight``).

    Edges are treated as undirected, and ``degree`` is a node's weighted degree. Each community is
    identified by one of its nodes. With integer weights, the result is independent of row order
    and partitioning.
    """
    edges, total_weight = materialise_with_metric(
        _sum_edge_weights(symmetrise_edges(links)), F.sum("weight")
    )
    degrees = _compute_degrees(edges)
    parent_maps: list[DataFrame] = []
    while total_weight:
        proposals, potential_gain = materialise_with_metric(
            _select_merge_partners(edges, total_weight, seed=len(parent_maps)),
            F.zeroifnull(F.sum("best_gain")),
        )
        if potential_gain <= min_gain:
            break
        parent_maps.append(
            materialise(
                _merge_communities(proposals, total_weight, seed=len(parent_maps))
            )
        )
        edges = materialise(_sum_edge_weights(contract_edges(edges, parent_maps[-1])))
    if not parent_maps:
        return degrees.withColumn("community", F.col("node"))
    return degrees.join(
        resolve_roots(parent_maps).withColumnRenamed("parent", "community"), "node"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").sum("weight").toDF("node", "degree")


def _select_merge_partners(
    edges: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return each node's ``degree``, its best merge ``partner`` and the edge ``weight`` to it.

    The partner is null if no merge would increase modularity.
    """
    degrees = _compute_degrees(edges)
    for endpoint in ("src", "dst"):
        edges = edges.join(degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    expected_weight = (
        F.col("src_degree").cast("double") * F.col("dst_degree") / total_weight
    )
    excess_weight = F.col("weight") - expected_weight
    has_gain = (F.col("src") != F.col("dst")) & (excess_weight > 0)
    jitter = 1 + _JITTER * hash_to_unit_interval(
        seed, F.least("src", "dst"), F.greatest("src", "dst")
    )
    best = F.max(
        F.when(
            has_gain,
            F.struct(excess_weight / F.sqrt(expected_weight) * jitter, "dst", "weight"),
        )
    )
    proposals = edges.groupBy("src", "src_degree").agg(
        best["dst"],
        best["weight"],
        F.max(F.when(has_gain, excess_weight)) * (2 / total_weight),
    )
    return proposals.toDF("node", "degree", "partner", "weight", "best_gain")


def _merge_communities(
    proposals: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Map each node to a ``parent``: the smaller node ID of the mutual pair it joins, or itself.

    Joining a group only increases modularity while the group's degree is below a threshold. When
    too many nodes select the same hub, they are sampled so that it roughly fills that capacity.
    """
    proposer_degrees = (
        proposals.groupBy("partner").sum("degree").toDF("node", "suitors")
    )
    targets = proposals.join(proposer_degrees, "node").select(
        F.struct("node", "partner", "degree", "suitors")
    )
    node, degree, target, target_partner = map(
        F.col, ("node", "degree", "one", "other")
    )
    chains = proposals.join(
        targets.toDF("one"), target["node"] == F.col("partner"), "left"
    )
    chains = chains.join(
        targets.toDF("other"), target_partner["node"] == target["partner"], "left"
    )

    pair_degree = target["degree"] + target_partner["degree"]
    competing_degree = (
        target["suitors"] + target_partner["suitors"] - pair_degree - degree
    )
    has_capacity = (
        pair_degree + hash_to_unit_interval(seed, node) * competing_degree
        < F.col("weight") / degree * total_weight
    )
    should_merge = (target_partner["partner"] == target["node"]) & (
        (target_partner["node"] == node) | has_capacity
    )
    parent = F.when(should_merge, F.least("one.node", "other.node")).otherwise(node)
    return chains.select(node, parent.alias("parent"))
