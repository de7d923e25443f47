"""Byte-level BPE tokenisation for batches of texts, encoding each distinct word only once."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding

from dwellgrid.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_offsets_and_values,
)
from dwellgrid.llm.pieces import pretokenise

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(ranks_path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a tiktoken file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    content = Path(
        ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    ).read_bytes()
    pairs = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class SubwordEncoder:
    """Applies BPE merges within each word, including its leading space.

    A space is prepended to each text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        # Split very long words into chunks, as merge cost is superlinear in word length.
        pattern = " [^ ]{0,200}|[^ ]{1,200}"
        # tiktoken takes 50% longer without a special token. This placeholder is never emitted.
        placeholder = {"<|unused|>": len(ranks)}
        self._merger = Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens=placeholder
        )
        self._n_bytes = np.zeros(len(ranks), np.int32)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids.

        The ids use the smallest unsigned type that can hold the vocabulary size.
        """
        words = pretokenise(texts)
        word_offsets, word_bytes = get_offsets_and_values(words.distinct)
        ids = self._merger.encode_to_numpy(
            word_bytes.tobytes().decode(), disallowed_special=()
        )
        id_offsets = lengths_to_offsets(self._n_bytes.take(ids)).searchsorted(
            word_offsets
        )
        by_word = to_binary_array(
            id_offsets, ids.astype(np.min_scalar_type(len(self._n_bytes)))
        )
        offsets, packed = get_offsets_and_values(by_word.take(words.places))
        return to_binary_array(offsets[words.text_offsets], packed)
