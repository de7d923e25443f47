"""Multi-source shortest paths over a network with planar coordinates.

Links are partitioned into square blocks. Each iteration runs Dijkstra's algorithm in every block
with updated nodes, and distances propagate between blocks through shared nodes. The iteration count
therefore depends on the number of blocks a path crosses, not on its number of links.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.operators.tiles import TILE_KEY, with_tile
from dwellgrid.sources.scratch import materialise, materialise_with_metric

BLOCK_SIZE = 16_000.0

_NODE_KEY = ["x", "y"]


def compute_shortest_distances(
    links: DataFrame, sources: DataFrame, block_size: float = BLOCK_SIZE
) -> DataFrame:
    """Return each reachable node (``x``, ``y``) with its ``distance`` from the nearest source.

    Links are undirected edges between ``x1``, ``y1`` and ``x2``, ``y2``, with Euclidean length.
    """

    def run_dijkstra(block_links: pa.Table, block_seeds: pa.Table) -> pa.Table:
        neighbours = defaultdict(list)
        for x1, y1, x2, y2 in zip(
            *block_links.select(["x1", "y1", "x2", "y2"]).to_pydict().values()
        ):
            neighbours[x1, y1].append((x2, y2))
            neighbours[x2, y2].append((x1, y1))
        heap = sorted(
            (row["distance"], (row["x"], row["y"])) for row in block_seeds.to_pylist()
        )
        settled = {}
        while heap:
            distance, node = heapq.heappop(heap)
            if node not in settled:
                settled[node] = {"x": node[0], "y": node[1], "distance": distance}
                for neighbour in neighbours[node]:
                    heapq.heappush(
                        heap, (distance + math.dist(node, neighbour), neighbour)
                    )
        return pa.Table.from_pylist(list(settled.values()))

    blocks = materialise(with_tile(links.distinct(), "x1", "y1", block_size))
    endpoints = F.stack(F.lit(2), "x1", "y1", "x2", "y2").alias(*_NODE_KEY)
    block_nodes = materialise(blocks.select(*TILE_KEY, endpoints).distinct())
    distances = frontier = materialise(
        sources.select(*_NODE_KEY, F.lit(0.0).alias("distance")).distinct()
    )
    is_improved = F.coalesce(F.col("distance") < F.col("earlier"), F.lit(True))
    while True:
        seeds = frontier.join(block_nodes, _NODE_KEY)
        active_blocks = blocks.join(seeds.select(TILE_KEY), TILE_KEY, "left_semi")
        cogrouped = active_blocks.groupBy(*TILE_KEY).cogroup(seeds.groupBy(*TILE_KEY))
        merged, n_improved = materialise_with_metric(
            cogrouped.applyInArrow(run_dijkstra, "x double, y double, distance double")
            .unionByName(
                distances.withColumn("earlier", F.col("distance")),
                allowMissingColumns=True,
            )
            .groupBy(*_NODE_KEY)
            .agg(
                F.min("distance").alias("distance"), F.min("earlier").alias("earlier")
            ),
            F.count_if(is_improved),
        )
        distances = merged.drop("earlier")
        frontier = merged.filter(is_improved).drop("earlier")
        if not n_improved:
            return distances
