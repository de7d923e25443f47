"""Hash-partition words into buckets and pack them into one row per bucket for shuffling.

A pack stores the concatenated word bytes, the word lengths and one integer value per word. With
one row per word, Spark's per-row overhead would far exceed the cost of the counts and lookups.
"""

from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from dwellgrid.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_values,
    run_offsets,
)
from dwellgrid.llm.shingles import mix64

PACK_COLUMNS = ("bucket", "spellings", "lengths", "values")
PACK_FIELDS = "bucket long, spellings binary, lengths binary, values binary"


class UnpackedWords(NamedTuple):
    """Words and their values from a table of packs, stored as ragged arrays."""

    offsets: np.ndarray
    words: pa.BinaryArray
    values: np.ndarray


def hash_to_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign each word a bucket by hashing all its bytes in 8-byte chunks. No word may be empty."""
    offsets, data = get_offsets_and_values(words)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    n_chunks = (np.diff(offsets) + 7) // 8
    chunk_starts = offsets[:-1].repeat(n_chunks) + 8 * concat_ranges(
        0 * n_chunks, n_chunks
    )
    remaining_bytes = (offsets[1:].repeat(n_chunks) - chunk_starts).view(np.uint64)
    # The shift drops the bytes that belong to the following words.
    chunks = byte_windows[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes), lengths_to_offsets(n_chunks)[:-1]
    )
    return (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))


def pack_words(
    words: pa.Array, values: np.ndarray, buckets: np.ndarray
) -> dict[str, Any]:
    """Pack words and their values into columns with one row per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    bucket_offsets = run_offsets(buckets.take(order))
    offsets, data = get_offsets_and_values(words.take(order))
    return {
        "bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int64),
        "spellings": to_binary_array(offsets[bucket_offsets], data),
        "lengths": to_binary_array(bucket_offsets, np.diff(offsets).astype(np.int32)),
        "values": to_binary_array(bucket_offsets, values.take(order)),
    }


def unpack_words(packs: pa.Table, dtype: type) -> UnpackedWords:
    """Unpack words and their values, reading the values as ``dtype``."""
    _, data = get_offsets_and_values(packs["spellings"].combine_chunks())
    _, lengths = get_offsets_and_values(packs["lengths"].combine_chunks(), np.int32)
    offsets, values = get_offsets_and_values(packs["values"].combine_chunks(), dtype)
    return UnpackedWords(
        offsets, to_binary_array(lengths_to_offsets(lengths), data), values
    )
