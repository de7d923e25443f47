"""SentencePiece vocabulary parsing, pre-tokenisation and decoding.

The model must have byte fallback and no pieces that cross a word boundary. Texts are not
normalised, apart from adding the single leading space that such models expect.
"""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from dwellgrid.llm.batches import to_binary_array, get_offsets_and_values

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_SPACE = 0x20


def read_model(model_path: str | None = None) -> bytes:
    """Read a model file as bytes, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


class Vocabulary(NamedTuple):
    """Surface bytes, log probabilities and ordinary-text flags, indexed by piece id.

    ``byte_ids`` maps each byte value to its fallback piece. Control pieces have an empty surface.
    """

    surfaces: pa.BinaryArray
    log_probs: np.ndarray
    is_ordinary: np.ndarray
    byte_ids: np.ndarray


def parse_vocabulary(model_proto: bytes) -> Vocabulary:
    """Parse the vocabulary of a serialised SentencePiece model.

    A unigram model stores log probabilities. A BPE model only stores integer scores that rank its
    pieces by frequency, so the ranks are converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model_proto)
    ids = list(range(len(processor)))
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(processor.is_byte(byte_ids)):
        raise ValueError("the SentencePiece model has no byte fallback")

    predicates = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    is_ordinary = ~np.any([predicate(ids) for predicate in predicates], axis=0)
    surfaces = [
        piece.replace(_SPACE_MARK, " ").encode() if ordinary else b""
        for piece, ordinary in zip(processor.id_to_piece(ids), is_ordinary)
    ]
    if any(b" " in surface.lstrip(b" ") for surface in surfaces):
        raise ValueError("the SentencePiece model has pieces that span several words")
    for value, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([value])

    log_probs = np.array(processor.get_score(ids))
    if np.all(log_probs == np.round(log_probs)):
        weights = 1 / np.maximum(np.cumsum(is_ordinary), 1)
        log_probs = np.log(weights / weights[is_ordinary].sum())
    log_probs[~is_ordinary] = log_probs[is_ordinary].min()
    return Vocabulary(
        pa.array(surfaces), log_probs, is_ordinary, np.array(byte_ids, np.int32)
    )


class PretokenisedTexts(NamedTuple):
    """Texts split into words before each run of spaces, a token boundary in every segmentation.

    ``text_offsets`` is measured in words and ``word_offsets`` in bytes. Words are
    dictionary-encoded: ``places`` holds each word's index into ``distinct``.
    """

    text_offsets: np.ndarray
    word_offsets: np.ndarray
    places: np.ndarray
    distinct: pa.BinaryArray


def pretokenise(texts: pa.Array) -> PretokenisedTexts:
    """Prepend a space to each text and split it into words. Null or empty texts yield no words."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    is_empty = pc.equal(pc.binary_length(texts), 0)
    prefixed = pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, b" "))
    offsets, data = get_offsets_and_values(prefixed)
    is_space = data == _SPACE
    is_word_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(word_offsets, data).dictionary_encode()
    text_offsets = np.searchsorted(word_offsets, offsets)
    return PretokenisedTexts(
        text_offsets, word_offsets, words.indices.to_numpy(), words.dictionary
    )


def decode(
    vocabulary: Vocabulary, offsets: np.ndarray, ids: np.ndarray
) -> pa.BinaryArray:
    """Decode each id sequence to UTF-8 bytes and strip the leading space."""
    byte_offsets, data = get_offsets_and_values(vocabulary.surfaces.take(ids))
    decoded = to_binary_array(byte_offsets[offsets], data)
    trimmed = pc.binary_replace_slice(decoded, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)
