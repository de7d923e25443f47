"""Detect benchmark contamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor measure of whether a long text contains a
short item. Similarity maps to containment only when the set sizes are known (Zhu, Nargesian, Pu
and Miller, "LSH Ensemble", 2016). Items are therefore partitioned by size, in powers of two, and
for each partition every document is split into windows of a matching size.

If a document contains a fraction t of an item's q shingles, then for a given hash function the
item's MinHash collides with that of some window of w shingles with probability at least
t * q / (q + w), regardless of where the shingles occur. This bound determines the number of hash
functions. Each candidate is then verified against the full document.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.batches import (
    MIB,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_values,
    split_text_batches,
)
from dwellgrid.llm.corpus import row_key, text_hash, select_text_columns
from dwellgrid.llm.shingles import (
    Shingles,
    deduplicate_shingles,
    mix64,
    build_shingles,
    split_words,
)
from dwellgrid.sources.scratch import materialise

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.5
MISS_PROBABILITY = 1e-6
ITEM_BLOCK_BYTES = 16 * MIB

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"
_BLOCK_BYTES = 2 * MIB
# Window size in shingles, as a multiple of the partition's minimum item size.
_WINDOW_RATIO = 2


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return a row for each document and benchmark item (``item_id``, ``text``) it contains.

    ``containment`` is the exact fraction of the item's shingles found in the full document,
    ignoring case and punctuation. The false negative rate for a pair at the threshold is below
    ``MISS_PROBABILITY``. Items are broadcast in blocks of about ``item_block_bytes``, with one
    scan of the documents per block and no shuffle.

    Texts that are null or have no words never match. An item shorter than one shingle matches only
    a document consisting of exactly those words. Null ids are preserved, and duplicate document
    rows produce duplicate matches.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // item_block_bytes + 1
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    texts = select_text_columns(documents, text_hash())

    def search_block(block_id: int) -> DataFrame:
        block = (
            items.dropna(subset="text")
            .filter(item_block_id == block_id)
            .distinct()
            .toArrow()
        )
        broadcast_items = documents.sparkSession.sparkContext.broadcast(block)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _ItemIndex(broadcast_items.value, shingle_words, min_containment)
            yield from map(index.matches, split_text_batches(batches, _BLOCK_BYTES))

        matches = materialise(texts.mapInArrow(search_batches, _MATCH_SCHEMA))
        broadcast_items.destroy()
        return matches

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document row's ``contaminated`` flag, max containment and matched item ids."""
    match_summary = matches.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("max_containment"),
    )
    keys = documents.select(row_key())
    return keys.join(match_summary, "key", "left").select(
        "key.doc_id",
        F.col("max_containment").isNotNull().alias("contaminated"),
        F.coalesce("max_containment", F.lit(0.0)).alias("max_containment"),
        F.concat_ws(",", F.col("item_ids").cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns."""
    matched_keys = matches.select(F.struct("doc_id", "text_hash").alias("key"))
    keyed_rows = documents.select(row_key(), F.struct("*").alias("row"))
    return keyed_rows.join(matched_keys, "key", "left_anti").select("row.*")


class _ItemIndex:
    """Size-partitioned MinHash signatures and exact shingle sets for a block of items."""

    def __init__(self, items: pa.Table, shingle_words: int, min_containment: float):
        self._item_ids = items["item_id"].combine_chunks()
        self._shingle_words = shingle_words
        self._min_containment = min_containment
        self._sets = deduplicate_shingles(
            _shingle_texts(items["text"].combine_chunks(), shingle_words)
        )

        collision_prob = min_containment / (1 + _WINDOW_RATIO)
        n_hashes = math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-collision_prob))
        self._factors = (
            np.random.default_rng(0).integers(2**32, size=n_hashes, dtype=np.uint32) | 1
        )

        sizes = np.diff(self._sets.offsets)
        non_empty = np.flatnonzero(sizes)
        keys = _to_uint32_keys(self._sets.hashes)
        starts = self._sets.offsets[non_empty]
        minhashes = np.array(
            [np.minimum.reduceat(keys * factor, starts) for factor in self._factors]
        )
        window_sizes = _WINDOW_RATIO << np.log2(sizes[non_empty]).astype(int)
        self._partitions = {
            size: _SizePartition(
                non_empty[window_sizes == size], minhashes[:, window_sizes == size]
            )
            for size in np.unique(window_sizes).tolist()
        }

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch's document-item pairs whose exact containment meets the threshold."""
        shingles = _shingle_texts(batch["text"], self._shingle_words)
        rows, items = (
            np.array(sorted(set(self._candidates(shingles))), int).reshape(-1, 2).T
        )
        scores = [
            np.isin(self._sets.of(i), shingles.of(row)).mean()
            for row, i in zip(rows, items)
        ]
        pairs = batch.select(["doc_id", "text_hash"]).take(rows)
        pairs = pairs.append_column("item_id", self._item_ids.take(items))
        pairs = pairs.append_column("containment", pa.array(scores, pa.float64()))
        return pairs.filter(
            pc.greater_equal(pairs["containment"], self._min_containment)
        )

    def _candidates(self, shingles: Shingles) -> Iterator[tuple[int, int]]:
        """Yield (row, item) indices for each MinHash collision between a window and an item."""
        if not self._partitions or not len(shingles.hashes):
            return
        # One column per minimum-size window; pad each text's last window with its last shingle.
        min_window = min(self._partitions)
        sizes = np.diff(shingles.offsets)
        n_windows = -(-sizes // min_window)
        window_to_row = np.repeat(np.arange(len(sizes)), n_windows)
        window_keys = _to_uint32_keys(shingles.hashes).take(
            _padded_column_indices(shingles.offsets, min_window)
        )
        merge_indices = [
            _padded_column_indices(lengths_to_offsets(n_windows), size // min_window)
            for size in self._partitions
        ]
        hash_buffer = np.empty_like(window_keys)
        for hash_idx, factor in enumerate(self._factors):
            minhashes = np.multiply(window_keys, factor, out=hash_buffer).min(axis=0)
            for indices, partition in zip(merge_indices, self._partitions.values()):
                merged = (
                    minhashes.take(indices).min(axis=0)
                    if len(indices) > 1
                    else minhashes
                )
                windows, items = partition.look_up(hash_idx, merged)
                yield from zip(
                    window_to_row[indices[0, windows]].tolist(), items.tolist()
                )


class _SizePartition:
    """Items of similar size, sorted by MinHash value for each hash function."""

    def __init__(self, items: np.ndarray, minhashes: np.ndarray):
        order = np.argsort(minhashes)
        self._items = items[order]
        self._minima = np.take_along_axis(minhashes, order, axis=1)
        # Almost all windows have no match, so prefilter with a lookup table on the low hash bits.
        n_slots = min(256 << len(items).bit_length(), 2**18)
        self._is_taken = np.zeros((len(minhashes), n_slots), bool)
        np.put_along_axis(self._is_taken, minhashes % n_slots, True, axis=1)

    def look_up(
        self, hash_idx: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``minhashes`` that collide with an item, and the matching items."""
        occupied = self._is_taken[hash_idx]
        item_hashes = self._minima[hash_idx]
        hits = np.flatnonzero(occupied.take(minhashes & np.uint32(len(occupied) - 1)))
        starts, ends = (
            item_hashes.searchsorted(minhashes[hits], side)
            for side in ("left", "right")
        )
        lengths = ends - starts
        return (
            np.repeat(hits, lengths),
            self._items[hash_idx, concat_ranges(starts, lengths)],
        )


def _padded_column_indices(offsets: np.ndarray, height: int) -> np.ndarray:
    """Return indices that split each ragged array entry into columns padded with its last value."""
    n_columns = -(-np.diff(offsets) // height)
    starts = np.repeat(offsets[:-1], n_columns) + height * concat_ranges(
        0 * n_columns, n_columns
    )
    return np.minimum(
        starts + np.arange(height)[:, None], np.repeat(offsets[1:] - 1, n_columns)
    )


def _to_uint32_keys(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes).astype(np.uint32)


def _shingle_texts(texts: pa.Array, shingle_words: int) -> Shingles:
    """Build shingles from lowercased alphanumeric tokens."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    offsets, data = get_offsets_and_values(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    byte_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    )
    normalised = to_binary_array(
        offsets, np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    )
    return build_shingles(split_words(normalised.view(pa.string())), shingle_words)
