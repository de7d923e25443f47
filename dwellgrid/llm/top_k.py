"""Exact top-k inner product search using tiled matrix multiplication and a tree merge.

Queries are partitioned into blocks and candidates into shards, both of bounded size. A task
multiplies one block by one shard, tile by tile, and keeps the top k for each query. Nothing is
broadcast, so the query table can be as large as the candidate table.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.batches import to_list_array, lengths_to_offsets
from dwellgrid.operators.partitioning import repartition_rows

ROWS_PER_SHARD = 32_768
MIN_SHARDS = 16
MERGE_FAN_IN = 8

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_LONG = np.iinfo(np.int64)
_LIST_SCHEMA = "query_id long, shard long, best array<struct<cost: long, vec_id: long>>"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each valid ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components
    are clamped to the range of a long.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    limit = F.lit(float(2**63 - 1024))
    vector = F.transform(
        values, lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit))
    )
    valid = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs must have the schema returned by ``quantise``. Self-matches are excluded, ties are
    broken by the smaller ``vec_id``, and all candidates are returned if there are fewer than ``k``.
    Repeated ids are deduplicated by keeping the minimum vector. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the range of a long. If either input is empty, so is the
    result.
    """
    n_blocks = queries.count() // rows_per_shard + 1
    n_shards = max(candidates.count() // rows_per_shard + 1, MIN_SHARDS)
    blocks = _shard_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    shards = _shard_and_replicate(candidates, "shard", n_shards, "block", n_blocks)

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, top_k = _search_shard(block, shard, k)
        shard_ids = pa.repeat(key[1], len(query_ids))
        return pa.table({"query_id": query_ids, "shard": shard_ids, "best": top_k})

    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(search, _LIST_SCHEMA)
    while n_shards > 1:
        n_shards = -(-n_shards // MERGE_FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
            "best"
        )
        hits = hits.groupBy("query_id", (F.col("shard") % n_shards).alias("shard")).agg(
            merged
        )
    return hits.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        F.negative("col.cost").alias("score"),
    )


def _shard_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-bucket vectors by id, then replicate each ``n_replicas`` times."""
    deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))
    replica = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    replicated = deduplicated.select(
        F.col("vec_id").alias("id"),
        "vector",
        bucket.alias(bucket_col),
        replica.alias(replica_col),
    )
    return repartition_rows(replicated, "block", "shard")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the query ids and their top ``k`` candidates in the shard as (negated score, id)."""
    query_ids, queries = _as_matrix(block)
    ids, candidates = _as_matrix(shard.sort_by("id"))
    n_dims = min(queries.shape[1], candidates.shape[1])
    bound = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(candidates).max(initial=0))
        * n_dims
    )
    # Floating-point products are exact as long as every partial sum fits in the mantissa.
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
    queries = queries[:, :n_dims].astype(dtype)
    candidates = candidates[:, :n_dims].astype(dtype)

    scores = np.full((len(queries), k), _LONG.min)
    indices = np.zeros((len(queries), k), int)
    for row_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(row_start, row_start + _TILE_QUERIES)
        for column_start in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(column_start, column_start + _TILE_CANDIDATES)
            tile = queries[rows] @ candidates[columns].T
            tile = (
                tile.clip(-_LONG.max, _LONG.max) if dtype is object else tile
            ).astype(np.int64)
            _, *self_matches = np.intersect1d(
                query_ids[rows], ids[columns], return_indices=True
            )
            tile[tuple(self_matches)] = _LONG.min
            _merge_tile(scores[rows], indices[rows], tile, column_start)

    is_found = scores > _LONG.min
    fields = [-scores[is_found], ids[indices[is_found]]]
    top_k = pa.StructArray.from_arrays(fields, ["cost", "vec_id"])
    return query_ids, to_list_array(lengths_to_offsets(is_found.sum(axis=1)), top_k)


def _merge_tile(
    scores: np.ndarray, indices: np.ndarray, tile: np.ndarray, offset: int
) -> None:
    """Merge a tile into the sorted top-k lists in place. Earlier candidates win ties."""
    rows = np.flatnonzero(tile.max(axis=1) > scores[:, -1])
    tile, k = tile[rows], min(scores.shape[1], tile.shape[1])
    kth = np.partition(tile, -k, axis=1)[:, [-k]]
    above, tied = tile > kth, tile == kth
    selected = above | tied & (
        tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
    )
    all_scores = np.hstack([scores[rows], tile[selected].reshape(-1, k)])
    all_indices = np.hstack(
        [indices[rows], offset + np.nonzero(selected)[1].reshape(-1, k)]
    )
    order = np.argsort(~all_scores, axis=1, kind="stable")[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, order, axis=1)
    indices[rows] = np.take_along_axis(all_indices, order, axis=1)


def _as_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    is_filled = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[is_filled] = pc.list_flatten(vectors["vector"]).to_numpy()
    return vectors["id"].to_numpy(), matrix
