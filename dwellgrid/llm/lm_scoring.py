"""Train the attention language model on a corpus and use it to score every text.

Texts are tokenised into subword ids once. Training runs for one epoch, split into a few phases of
doubling size. In each phase every shard trains its own model replica, and the replicas are then
averaged (McMahan et al., "Communication-efficient learning of deep networks from decentralized
data", 2017). Rows are assigned to shards by hash, so the model does not depend on partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.attention import (
    AttentionModel,
    Weights,
    Windows,
    build_windows,
    init_weights,
)
from dwellgrid.llm.batches import (
    MIB,
    balanced_splits,
    get_offsets_and_values,
    split_text_batches,
)
from dwellgrid.llm.corpus import text_hash, select_text_columns
from dwellgrid.llm.subwords import SubwordEncoder, read_ranks
from dwellgrid.sources.scratch import materialise

TOKENS_PER_SHARD = 1_000_000
AVERAGE_FAN_IN = 16

_BLOCK_BYTES = 8 * MIB
_WINDOWS_PER_SCORING_BATCH = 4096
_ROW_FIELDS = "doc_id long, text_hash long, is_training boolean"
_REPLICA_SCHEMA = "shard long, n_tokens long, weights binary"


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters. The defaults favour throughput."""

    width: int = 16
    context: int = 16
    overlap: int = 4
    n_classes: int = 32
    n_phases: int = 4
    windows_per_step: int = 512
    learning_rate: float = 0.03


class Subwords(NamedTuple):
    """A table of ``doc_id``, ``text_hash``, ``is_training`` and packed ``ids`` below ``n_ids``."""

    table: DataFrame
    n_ids: int


class LanguageModel(NamedTuple):
    """Trained weights over symbols, which are subword ids reindexed by descending ``counts``.

    ``symbol_of`` maps each id to its symbol; its last entry is the end-of-sequence (EOS) symbol.
    Ids not seen in training share one unknown symbol, and ``log_shares`` splits its probability
    among them.
    """

    weights: Weights
    counts: np.ndarray
    symbol_of: np.ndarray
    log_shares: np.ndarray


def encode_subwords(
    documents: DataFrame, is_training: Column, ranks_path: str | None = None
) -> Subwords:
    """Tokenise each full text into byte-level BPE ids. Null texts are treated as empty."""
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(broadcast_ranks.value)
        for block in split_text_batches(batches, _BLOCK_BYTES):
            yield block.drop_columns("text").append_column(
                "ids", encoder.encode(block["text"])
            )

    texts = select_text_columns(
        documents, text_hash(), is_training.eqNullSafe(True).alias("is_training")
    )
    encoded = texts.mapInArrow(encode_batches, f"{_ROW_FIELDS}, ids binary")
    return Subwords(materialise(encoded), len(broadcast_ranks.value))


def train_model(
    subwords: Subwords,
    config: ModelConfig = ModelConfig(),
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train for one epoch over all training rows. Rows are not deduplicated.

    With no training rows, EOS is as likely as all subword ids combined.
    """
    training_rows = subwords.table.filter("is_training").select(
        "doc_id", "text_hash", "ids"
    )
    model = _init_model(training_rows, subwords.n_ids, config)
    n_buckets = 2 ** (config.n_phases - 1)
    bucket = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_buckets))
    for phase in range(config.n_phases):
        start, end = 2**phase // 2, 2**phase
        n_shards = (
            int(model.counts.sum()) * (end - start) // (n_buckets * tokens_per_shard)
            + 1
        )
        learning_rate = config.learning_rate / math.sqrt(phase + 1)
        rows = training_rows.filter(bucket.between(start, end - 1))
        model = model._replace(
            weights=_train_phase(rows, model, n_shards, config, learning_rate)
        )
    return model


def score_texts(
    subwords: Subwords, model: LanguageModel, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Compute each row's ``score``: the log10 probability of its ``n_subwords`` ids and EOS.

    Windows overlap so that each token is scored exactly once and, except at the start of the text,
    with more than ``config.overlap`` tokens of context. An empty text gets the probability of EOS.
    """
    broadcast_model = subwords.table.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, counts, id_to_symbol, log_shares = broadcast_model.value
        network = AttentionModel(weights, counts, config.n_classes)
        for batch in batches:
            for start, end in balanced_splits(
                np.diff(get_offsets_and_values(batch["ids"])[0]), 2 * MIB
            ):
                block = batch.slice(start, end - start)
                offsets, symbols = _unpack_sequences(block["ids"], id_to_symbol)
                windows = build_windows(offsets, config.context, config.overlap)
                log_probs = network.score(symbols, windows, _WINDOWS_PER_SCORING_BATCH)
                score_offsets = offsets[:-1] - np.arange(len(block))
                totals = np.add.reduceat(log_probs, score_offsets, dtype=float)
                totals += np.add.reduceat(log_shares.take(symbols), offsets[:-1])
                block = block.drop_columns("ids")
                block = block.append_column(
                    "n_subwords", pa.array(np.diff(offsets) - 2)
                )
                yield block.append_column("score", pa.array(totals / math.log(10)))

    return subwords.table.mapInArrow(
        score_batches, f"{_ROW_FIELDS}, n_subwords long, score double"
    )


def _init_model(rows: DataFrame, n_ids: int, config: ModelConfig) -> LanguageModel:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids + 1, np.int64)
        for batch in batches:
            _, ids = get_offsets_and_values(batch["ids"], np.min_scalar_type(n_ids))
            for start in range(0, len(ids), MIB):
                counts += np.bincount(ids[start : start + MIB], minlength=n_ids + 1)
            counts[n_ids] += len(batch)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        rows.select("ids")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ids, sums = (column.to_numpy() for column in totals.toArrow().columns)
    # Append entries for the EOS and unknown symbols, each with a count of at least 1.
    counts = np.append(np.zeros(n_ids, np.int64), [1, 1])
    counts[ids] = sums
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(order)))
    id_to_symbol[order] = np.arange(len(order))
    id_to_symbol[counts == 0] = id_to_symbol[-1]
    log_shares = np.zeros(len(order))
    log_shares[id_to_symbol[-1]] = -math.log(max(len(counts) - len(order), 1))
    weights = init_weights(
        counts[order], config.width, config.context, config.n_classes
    )
    return LanguageModel(weights, counts[order], id_to_symbol[:-1], log_shares)


def _train_phase(
    rows: DataFrame,
    model: LanguageModel,
    n_shards: int,
    config: ModelConfig,
    learning_rate: float,
) -> Weights:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def train_replica(shard: pa.Table) -> pa.Table:
        weights, counts, id_to_symbol, _ = broadcast_model.value
        network = AttentionModel(weights, counts, config.n_classes)
        shard = shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        offsets, symbols = _unpack_sequences(
            shard["ids"].combine_chunks(), id_to_symbol
        )
        windows = build_windows(offsets, config.context, overlap=0)
        order = np.random.default_rng(0).permutation(len(windows.starts))
        shuffled = Windows(*(values[order] for values in windows))
        network.train(symbols, shuffled, config.windows_per_step, learning_rate)
        flat_weights = np.concatenate(
            [values.ravel() for values in network.weights.values()]
        )
        return _build_replica_row(shard, len(symbols), flat_weights)

    shard_id = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(n_shards))
    replicas = (
        rows.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(train_replica, _REPLICA_SCHEMA)
    )
    while n_shards > AVERAGE_FAN_IN:
        n_shards = -(-n_shards // AVERAGE_FAN_IN)
        replicas = replicas.withColumn("shard", F.col("shard") % n_shards)
        replicas = replicas.groupBy("shard").applyInArrow(
            _average_replicas, _REPLICA_SCHEMA
        )
    final_replicas = materialise(replicas).toArrow()
    broadcast_model.destroy()
    if not len(final_replicas):
        return model.weights
    flat_weights = np.frombuffer(
        _average_replicas(final_replicas)["weights"][0].as_py(), np.float32
    )
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in model.weights.values()])
    )
    return {
        name: new.reshape(old.shape)
        for (name, old), new in zip(model.weights.items(), parts)
    }


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average model replicas, weighted by the number of tokens each was trained on."""
    _, flat_weights = get_offsets_and_values(
        copies["weights"].combine_chunks(), np.float32
    )
    n_tokens = copies["n_tokens"].to_numpy()
    mean_weights = np.average(
        flat_weights.reshape(len(copies), -1), axis=0, weights=n_tokens
    )
    return _build_replica_row(copies, n_tokens.sum(), mean_weights)


def _build_replica_row(
    group: pa.Table, n_tokens: int, flat_weights: np.ndarray
) -> pa.Table:
    weights = flat_weights.astype(np.float32).tobytes()
    return pa.table(
        {"shard": group["shard"][:1], "n_tokens": [n_tokens], "weights": [weights]}
    )


def _unpack_sequences(
    ids: pa.Array, id_to_symbol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack id sequences into offsets and symbols, adding EOS before and after each sequence."""
    id_offsets, values = get_offsets_and_values(
        ids, np.min_scalar_type(len(id_to_symbol) - 1)
    )
    offsets = id_offsets + 2 * np.arange(len(id_offsets))
    symbols = np.full(offsets[-1], id_to_symbol[-1])
    is_subword = np.ones(len(symbols), bool)
    is_subword[offsets[:-1]] = is_subword[offsets[1:] - 1] = False
    symbols[is_subword] = id_to_symbol.take(values)
    return offsets, symbols
