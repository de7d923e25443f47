"""Global ordering of a corpus's shingles by document frequency.

Every shingle that occurs in multiple documents is assigned a code; rarer shingles get higher codes.
Postings are packed many to a row and shuffled twice: by shingle, to count and encode them, and then
by document. The few hot shingles that would skew a bucket are detected and encoded up front, and
their postings are salted across all buckets.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dwellgrid.llm.batches import (
    MIB,
    to_binary_array,
    get_offsets_and_values,
    run_offsets,
    value_counts,
    split_text_batches,
)
from dwellgrid.llm.corpus import select_text_columns
from dwellgrid.llm.shingles import (
    deduplicate_shingles,
    mix64,
    build_shingles,
    split_words,
)
from dwellgrid.operators.partitioning import get_shuffle_partitions
from dwellgrid.sources.scratch import materialise_with_metric

POSTINGS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 128
MIN_HOT_SHINGLE_COUNT = 1_000
MAX_HOT_SHINGLES = 2**20

_BLOCK_BYTES = 4 * MIB
_SINGLETON_CODE = 0
_PACKED_SCHEMA = "bucket int, doc_ids binary, values binary"

# A document's id, its shingle count, and the codes of its shared shingles in ascending order.
EncodedSet = tuple[int, int, np.ndarray]


def map_encoded_sets(
    documents: DataFrame,
    width: int,
    map_func: Callable[[Iterator[EncodedSet]], pa.Table],
    schema: str,
    min_hot_count: int = MIN_HOT_SHINGLE_COUNT,
) -> DataFrame:
    """Apply ``map_func`` to the encoded shingle sets, one bucket of documents at a time.

    Rows with the same ``doc_id`` are merged into one set. Rows with no id or no words are skipped.
    """
    texts = select_text_columns(documents).dropna()
    hot_hashes, n_postings = _find_hot_shingles(texts, width, min_hot_count)
    hot_broadcast = documents.sparkSession.sparkContext.broadcast(hot_hashes)
    n_buckets = max(n_postings // POSTINGS_PER_BUCKET, MIN_BUCKETS)

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_broadcast.value)
        for doc_ids, hashes in _iter_postings(batches, width):
            salts = np.where(hot_index.get_indexer(hashes) >= 0, doc_ids, 0)
            yield _pack_postings(hashes + salts, n_buckets, doc_ids, hashes)

    def encode_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        doc_ids, hashes = _unpack_postings(bucket)
        codes = _encode_postings(hashes, hot_broadcast.value, key[0].as_py(), n_buckets)
        return pa.table(_pack_postings(doc_ids, n_buckets, doc_ids, codes))

    def map_bucket(bucket: pa.Table) -> pa.Table:
        return map_func(_iter_encoded_sets(*_unpack_postings(bucket)))

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        """Assign buckets to tasks round-robin; hash partitioning so few keys would cause skew."""
        n_tasks = min(
            max(n_postings // POSTINGS_PER_BUCKET, get_shuffle_partitions(packed)),
            n_buckets,
        )
        return packed.repartitionById(n_tasks, "bucket").groupBy("bucket")

    by_shingle = group_by_bucket(texts.mapInArrow(bucket_postings, _PACKED_SCHEMA))
    by_document = group_by_bucket(
        by_shingle.applyInArrow(encode_bucket, _PACKED_SCHEMA)
    )
    return by_document.applyInArrow(map_bucket, schema)


def _find_hot_shingles(
    texts: DataFrame, width: int, min_hot_count: int
) -> tuple[np.ndarray, int]:
    """Return the hot shingle hashes, most frequent first, and the total number of postings.

    Each accounts for at least 1 / ``MAX_HOT_SHINGLES`` of all postings, which bounds their number.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in _iter_postings(batches, width):
            distinct, counts = value_counts(hashes)
            # A sentinel row with a null hash carries the total posting count.
            repeated = pa.concat_arrays(
                [pa.array(distinct[counts > 3]), pa.nulls(1, pa.int64())]
            )
            n = np.append(counts[counts > 3], len(hashes))
            yield pa.record_batch({"hash": repeated, "n": n})

    counts = texts.mapInArrow(count_repeats, "hash long, n long").groupBy("hash")
    frequent = counts.agg(F.sum("n").alias("n")).where(
        f"hash IS NULL OR n >= {min_hot_count}"
    )
    frequent, total = materialise_with_metric(
        frequent, F.coalesce(F.max("n"), F.lit(0))
    )
    hot = frequent.dropna().where(F.col("n") >= total / MAX_HOT_SHINGLES).toArrow()
    return (
        hot.sort_by([("n", "descending"), ("hash", "ascending")])["hash"].to_numpy(),
        total,
    )


def _encode_postings(
    hashes: np.ndarray, hot_hashes: np.ndarray, bucket: int, n_buckets: int
) -> np.ndarray:
    """Return each posting's shingle code.

    Buckets have similar distributions, so the rank within a bucket approximates the global rank.
    """
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    distinct = hashes[order[offsets[:-1]]]
    counts = np.diff(offsets)
    shared = np.flatnonzero(counts > 1)
    by_count = shared[np.argsort(-counts[shared], kind="stable")]
    codes = np.full(len(counts), _SINGLETON_CODE)
    codes[by_count] = len(hot_hashes) + 1 + bucket + n_buckets * np.arange(len(shared))

    indices = distinct.searchsorted(hot_hashes, "right") - 1
    present = np.flatnonzero(distinct[indices] == hot_hashes)
    codes[indices[present]] = present + 1
    encoded = np.empty_like(hashes)
    encoded[order] = np.repeat(codes, counts)
    return encoded


def _iter_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        sets = deduplicate_shingles(build_shingles(split_words(block["text"]), width))
        doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(sets.offsets))
        yield doc_ids, sets.hashes.view(np.int64)


def _pack_postings(
    keys: np.ndarray, n_buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition postings by key and pack each bucket into one row."""
    buckets = (mix64(mix64(keys)) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
        32
    )
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "doc_ids": to_binary_array(offsets, doc_ids[order]),
            "values": to_binary_array(offsets, values[order]),
        }
    )


def _unpack_postings(bucket: pa.Table) -> list[np.ndarray]:
    columns = (bucket[name].combine_chunks() for name in ("doc_ids", "values"))
    return [get_offsets_and_values(column, np.int64)[1] for column in columns]


def _iter_encoded_sets(doc_ids: np.ndarray, codes: np.ndarray) -> Iterator[EncodedSet]:
    order = np.argsort(doc_ids)
    doc_ids, codes = doc_ids[order], codes[order]
    for start, end in pairwise(run_offsets(doc_ids).tolist()):
        distinct, counts = value_counts(codes[start:end])
        n_singletons = int(counts[0]) if distinct[0] == _SINGLETON_CODE else 0
        shared = distinct[1:] if n_singletons else distinct
        yield int(doc_ids[start]), n_singletons + len(shared), shared
