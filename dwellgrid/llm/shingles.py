"""Word tokenisation and shingling for batches of texts.

A shingle is identified by a 64-bit hash of its words. For two texts of ten thousand words, a hash
collision occurs about once in 10^11 comparisons.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dwellgrid.llm.batches import lengths_to_offsets, concat_ranges

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded words of each text, as a ragged array of indices into ``distinct``."""

    offsets: np.ndarray
    places: np.ndarray
    distinct: pa.StringArray


class Shingles(NamedTuple):
    """The shingle hashes of each text, as a ragged array."""

    offsets: np.ndarray
    hashes: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the shingle hashes of the text at ``text_index``."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
    offsets, words = split_word_strings(texts)
    encoded = words.dictionary_encode()
    return Words(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def split_word_strings(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Tokenise like ``split_words``, but return a ragged array of strings."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return offsets, words if is_word.all() else words.filter(is_word)


def build_shingles(words: Words, width: int) -> Shingles:
    """Hash each sliding window of ``width`` words, in order.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill a window.
    n_words = np.diff(words.offsets)
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.places]
    hashes = padded[: starts[-1]]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : starts[-1] + shift]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return Shingles(
        lengths_to_offsets(n_shingles), hashes[concat_ranges(starts[:-1], n_shingles)]
    )


def deduplicate_shingles(shingles: Shingles) -> Shingles:
    """Return the distinct shingles of each text, in ascending order."""
    hashes = shingles.hashes.copy()
    for start, end in pairwise(shingles.offsets.tolist()):
        hashes[start:end].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[shingles.offsets] = False
    offsets = shingles.offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), shingles.offsets
    )
    return Shingles(offsets, hashes[~is_duplicate[:-1]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    return mixed
