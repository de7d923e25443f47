"""A word unigram model with add-one smoothing: the baseline for the attention model's scores."""

from collections.abc import Iterator
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.batches import (
    MIB,
    arrow_schema,
    to_binary_array,
    get_offsets_and_values,
    split_text_batches,
)
from dwellgrid.llm.corpus import text_hash, select_text_columns
from dwellgrid.llm.shingles import split_word_strings
from dwellgrid.llm.word_packs import (
    PACK_COLUMNS,
    PACK_FIELDS,
    hash_to_buckets,
    pack_words,
    unpack_words,
)
from dwellgrid.operators.partitioning import get_shuffle_partitions
from dwellgrid.sources.scratch import materialise, materialise_with_metric

MAX_FREQUENT_WORDS = 2**22
MAX_FREQUENT_WORD_BYTES = 64
# Each bucket must fit in memory, so the bucket count scales with the input.
BUCKETS_PER_PARTITION = 4

_BLOCK_BYTES = 8 * MIB
_KEYS = ("doc_id", "text_hash")
_SUM_FIELDS = "doc_id long, text_hash long, n_tokens long, n_known long, gain double"
_COUNT_SCHEMA = f"{PACK_FIELDS}, n_words long, n_distinct long"
_PARTIAL_SCHEMA = f"block string, {_SUM_FIELDS}, rare binary, {PACK_FIELDS}"


def score_by_word_counts(
    documents: DataFrame,
    is_training: Column,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each full text using word counts from the rows where ``is_training`` is true.

    Tokens are the ASCII-lowercased words plus one end token; null text is treated as empty.
    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)), where c is the token's count, N the
    total number of training tokens and V the vocabulary size. ``n_known`` counts tokens with c > 0
    and ``train_tokens`` is N. Duplicate rows all count in training, but the output is deduplicated
    on ``doc_id`` and ``text_hash``.

    Words with a relative training frequency of at least 1 / ``max_frequent_words`` are broadcast,
    which caps the broadcast at ``max_frequent_words`` entries. All other words are looked up once
    per block of texts, so no word becomes a hot key.
    """
    texts = select_text_columns(
        documents, text_hash(), is_training.eqNullSafe(True).alias("is_training")
    )
    n_buckets = max(
        BUCKETS_PER_PARTITION * texts.rdd.getNumPartitions(),
        get_shuffle_partitions(texts),
    )
    training_texts = texts.filter("is_training").select("text")
    totals_metric = F.struct(F.sum("n_words"), F.sum("n_distinct"))
    counts, totals = materialise_with_metric(
        _count_words(training_texts, n_buckets), totals_metric
    )
    n_words, n_distinct = (total or 0 for total in totals)
    n_end_tokens = training_texts.count()

    frequent_words = _collect_frequent_words(
        counts, max(n_words / max_frequent_words, 2)
    )
    broadcast_words = documents.sparkSession.sparkContext.broadcast(frequent_words)
    schema = arrow_schema(_PARTIAL_SCHEMA)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            block_id = uuid4().hex
            for columns in _score_frequent_words(
                block, broadcast_words.value, n_end_tokens, n_buckets
            ):
                yield _build_block_batch(block_id, columns, schema)

    # Materialise a block's texts and packs together so a task retry cannot give them different IDs.
    partial_results = materialise(texts.mapInArrow(score_partition, _PARTIAL_SCHEMA))
    rare_word_packs = partial_results.filter("bucket IS NOT NULL").select(
        "block", *PACK_COLUMNS
    )
    by_bucket = rare_word_packs.groupBy("bucket").cogroup(counts.groupBy("bucket"))
    rare_counts = by_bucket.applyInArrow(
        _lookup_word_counts, "block string, numbers binary, c binary"
    )
    log_denominator = F.log10(
        F.lit(n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1)
    )
    return (
        partial_results.filter("bucket IS NULL")
        .drop(*PACK_COLUMNS)
        .unionByName(rare_counts, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(_score_rare_words, _SUM_FIELDS)
        .dropDuplicates(list(_KEYS))
        .select(
            *(*_KEYS, "n_tokens", "n_known"),
            F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (F.col("gain") - F.col("n_tokens") * log_denominator).alias("base_score"),
        )
    )


def _count_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Count words and return one pack of words and counts per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            words, counts = (
                split_word_strings(block["text"])[1].value_counts().flatten()
            )
            counts = counts.cast(pa.int32()).to_numpy()
            yield pa.record_batch(
                pack_words(words, counts, hash_to_buckets(words, n_buckets))
            )

    packs = texts.mapInArrow(count_partition, PACK_FIELDS)
    return packs.groupBy("bucket").applyInArrow(_merge_counts, _COUNT_SCHEMA)


def _merge_counts(packs: pa.Table) -> pa.Table:
    _, words, counts = unpack_words(packs, np.int32)
    encoded = words.dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts.astype(np.int64))
    merged = pack_words(
        encoded.dictionary, totals, np.full(len(totals), packs["bucket"][0].as_py())
    )
    return pa.table(merged | {"n_words": [totals.sum()], "n_distinct": [len(totals)]})


def _collect_frequent_words(counts: DataFrame, min_count: float) -> pa.Table:
    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words, word_counts = unpack_words(pa.table(batch), np.int64)
            is_short = pc.binary_length(words).to_numpy() <= MAX_FREQUENT_WORD_BYTES
            yield pa.record_batch({"word": words, "c": word_counts}).filter(
                is_short & (word_counts >= min_count)
            )

    return counts.mapInArrow(filter_frequent, "word binary, c long").toArrow()


def _score_frequent_words(
    block: pa.RecordBatch, frequent_words: pa.Table, n_end_tokens: int, n_buckets: int
) -> tuple[dict[str, Any], dict[str, Any]]:
    """Return per-text sums over frequent words and the end token, plus packs of the rare words.

    Rare words are dictionary-encoded per block, and ``rare`` holds each text's dictionary indices.
    """
    offsets, words = split_word_strings(block["text"])
    word_indices = pc.index_in(
        words.cast(pa.binary()), frequent_words["word"].combine_chunks()
    )
    word_indices = word_indices.fill_null(-1).to_numpy()
    n_known, gain = _sum_by_text(
        np.append(frequent_words["c"].to_numpy(), 0), offsets, word_indices
    )
    rare_positions = np.flatnonzero(word_indices < 0)
    encoded = words.take(rare_positions).dictionary_encode()
    partial_sums = {
        **{key: block[key] for key in _KEYS},
        "n_tokens": np.diff(offsets) + 1,
        "n_known": n_known + (n_end_tokens > 0),
        "gain": gain + np.log10(n_end_tokens + 1),
        "rare": to_binary_array(
            rare_positions.searchsorted(offsets), encoded.indices.to_numpy()
        ),
    }
    word_ids = np.arange(len(encoded.dictionary), dtype=np.int32)
    return partial_sums, pack_words(
        encoded.dictionary, word_ids, hash_to_buckets(encoded.dictionary, n_buckets)
    )


def _build_block_batch(
    name: str, columns: dict[str, Any], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch tagged with block ID ``name``, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    nulls = {field.name: pa.nulls(n_rows, field.type) for field in schema}
    return pa.record_batch(
        nulls | columns | {"block": pa.repeat(name, n_rows)}, schema=schema
    )


def _lookup_word_counts(packs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the training count of each word in one bucket's packs."""
    requested = unpack_words(packs, np.int32)
    vocabulary = unpack_words(counts, np.int64)
    word_counts = (
        pa.array(vocabulary.values)
        .take(pc.index_in(requested.words, vocabulary.words))
        .fill_null(0)
    )
    packed_counts = to_binary_array(requested.offsets, word_counts.to_numpy())
    return pa.table(
        {"block": packs["block"], "numbers": packs["values"], "c": packed_counts}
    )


def _score_rare_words(block: pa.Table) -> pa.Table:
    """Add the rare words' contributions to a block's per-text sums, using the looked-up counts."""
    texts = block.filter(block["rare"].is_valid())
    lookups = block.filter(block["rare"].is_null())
    _, word_ids = get_offsets_and_values(lookups["numbers"].combine_chunks(), np.int32)
    counts = np.zeros(len(word_ids), np.int64)
    counts[word_ids] = get_offsets_and_values(lookups["c"].combine_chunks(), np.int64)[
        1
    ]
    n_known, gain = _sum_by_text(
        counts, *get_offsets_and_values(texts["rare"].combine_chunks(), np.int32)
    )
    sums = {
        "n_known": pc.add(texts["n_known"], n_known),
        "gain": pc.add(texts["gain"], gain),
    }
    return pa.table({name: texts[name] for name in (*_KEYS, "n_tokens")} | sums)


def _sum_by_text(
    counts: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of words with count c > 0 and the sum of log10(c + 1)."""
    n_words = np.diff(offsets)
    log_counts = np.log10(counts + 1).take(word_indices)
    totals = np.zeros(len(n_words))
    totals[n_words > 0] = np.add.reduceat(log_counts, offsets[:-1][n_words > 0])
    return (
        n_words - np.diff(np.flatnonzero(log_counts == 0).searchsorted(offsets)),
        totals,
    )
