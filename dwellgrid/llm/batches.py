"""Helpers for working with Arrow batches and ragged arrays inside a Spark task.

A ragged array is a flat array of values with ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIB = 2**20


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Driver only, as it requires the SparkSession."""
    return to_arrow_schema(StructType.fromDDL(schema))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, not counting their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in balanced_splits(sizes, max_bytes):
            yield batch.slice(start, end - start)


def balanced_splits(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of similar total size, each within ``limit`` excluding its last item."""
    offsets = lengths_to_offsets(sizes)
    total = int(offsets[-1]) + 1
    n_ranges = -(-total // limit)
    return pairwise(run_offsets(offsets[:-1] * n_ranges // total).tolist())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to a binary column, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_values(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values
