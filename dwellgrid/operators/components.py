"""Connected components and graph contraction helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.sources.scratch import materialise, materialise_with_metric


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list (``src``, ``dst``).

    Each component is identified by one of its nodes. Each iteration attaches every node to the
    node with the smallest hash in its neighbourhood and contracts the resulting groups. The graph
    shrinks by a constant factor regardless of topology, so even a long chain converges in a few
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialise(symmetrise_edges(links))
    parent_maps: list[DataFrame] = []
    while True:
        src_hash, dst_hash = (
            F.xxhash64(F.lit(len(parent_maps)), endpoint) for endpoint in ("src", "dst")
        )
        min_neighbour = F.when(F.min(dst_hash) <= src_hash, F.min_by("dst", dst_hash))
        parents = (
            edges.groupBy("src")
            .agg(F.coalesce(min_neighbour, "src"))
            .toDF("node", "parent")
        )
        parent_maps.append(
            materialise(compose_parents(compose_parents(parents, parents), parents))
        )
        contracted_edges = (
            contract_edges(edges, parent_maps[-1]).filter("src != dst").distinct()
        )
        edges, n_edges = materialise_with_metric(contracted_edges, F.count("*"))
        if not n_edges:
            return resolve_roots(parent_maps).withColumnRenamed("parent", "component")


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def compose_parents(parents: DataFrame, next_parents: DataFrame) -> DataFrame:
    """Replace each ``parent`` with its own parent in ``next_parents``, if it has one."""
    grandparents = next_parents.toDF("parent", "grandparent")
    return parents.join(grandparents, "parent", "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def resolve_roots(parent_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node in the first map to its root, joining the later, smaller maps first."""
    parents = parent_maps[-1]
    for parent_map in reversed(parent_maps[:-1]):
        parents = compose_parents(parent_map, parents)
    return parents


def contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their parents."""
    for endpoint in ("src", "dst"):
        endpoint_parents = parents.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(endpoint_parents, endpoint)
            .drop(endpoint)
            .withColumnRenamed("parent", endpoint)
        )
    return edges


def add_group_stats(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's ``least_node`` and ``n_nodes`` to its members. Groups may be very large."""
    members = materialise(members)
    group_stats = members.groupBy(group_col).agg(
        F.min("node").alias("least_node"), F.count("*").alias("n_nodes")
    )
    return members.join(group_stats, group_col)
