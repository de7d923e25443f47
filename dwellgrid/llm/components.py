"""Connected components of a graph of document ids, contracted within tasks before each shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.components import contract_edges, resolve_roots
from dwellgrid.sources.scratch import materialise, materialise_with_metric

LINKS_PER_TASK = 500_000


def label_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` in the edges (``src``, ``dst``) to its component's root, as ``label``.

    Each iteration hashes the edges into partitions of bounded size and finds the local components
    of each. Nodes are ranked randomly, every node takes the lowest-ranked node it reaches in any
    partition as its parent, and the groups are contracted (Lattanzi et al., "Filtering: a method
    for solving graph problems in MapReduce", 2011). The edges of a high-degree node are spread
    across partitions like any others, which avoids skew.
    """
    parent_maps: list[DataFrame] = []
    edges = links.select("src", "dst")
    while True:
        edges, n_edges = materialise_with_metric(
            edges.filter("src != dst"), F.count("*")
        )
        n_partitions, seed = n_edges // links_per_task + 1, F.lit(len(parent_maps))
        partition_id = F.pmod(
            F.xxhash64(seed, "src", "dst"), F.lit(n_partitions)
        ).alias("part")
        ranks = (
            F.xxhash64(seed, column).alias(f"{column}_rank")
            for column in ("src", "dst")
        )
        local_roots = edges.select("*", partition_id, *ranks).groupBy("part")
        local_roots = local_roots.applyInArrow(
            _find_local_components, "node long, parent long, rank long"
        )
        parents = local_roots.groupBy("node").agg(
            F.min_by("parent", "rank").alias("parent")
        )
        parent_maps.append(materialise(parents))
        if n_partitions == 1:
            labels = resolve_roots(parent_maps).toDF("doc_id", "label")
            return materialise(labels) if len(parent_maps) > 1 else labels
        edges = contract_edges(edges, parent_maps[-1]).distinct()


def _find_local_components(part: pa.Table) -> pa.Table:
    ids, ranks = (
        np.concatenate([part[f"src{x}"], part[f"dst{x}"]]) for x in ("", "_rank")
    )
    ranks, first_idx, edges = np.unique(ranks, return_index=True, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table(
        {"node": ids[first_idx], "parent": ids[first_idx[roots]], "rank": ranks[roots]}
    )
