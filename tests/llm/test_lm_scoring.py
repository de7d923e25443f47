"""Tests for attention-model and word-count scoring against naive reference implementations."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellgrid.llm import attention
from dwellgrid.llm.attention import AttentionModel, build_windows, init_weights
from dwellgrid.llm.batches import lengths_to_offsets
from dwellgrid.llm.lm_scoring import (
    ModelConfig,
    encode_subwords,
    score_texts,
    train_model,
)
from dwellgrid.llm.subwords import SubwordEncoder, read_ranks
from dwellgrid.llm.word_counts import score_by_word_counts
from dwellgrid.llm.word_packs import hash_to_buckets
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_documents_df, tokenise_words, generate_text
from tests.test_shuffle_volume import collect_shuffle_metrics

COUNTS = np.array([90, 40, 20, 9, 8, 5, 3, 2, 2, 1, 1])
CONTEXT, OVERLAP = 6, 2


@pytest.fixture
def network() -> AttentionModel:
    rng = np.random.default_rng(1)
    initial_weights = init_weights(COUNTS, 4, CONTEXT, 3)
    weights = {
        name: rng.normal(0, 0.6, x.shape).astype(x.dtype)
        for name, x in initial_weights.items()
    }
    return AttentionModel(weights, COUNTS, 3)


def log_probs(
    network: AttentionModel, *sequences: list[int], overlap: int = OVERLAP
) -> np.ndarray:
    windows = build_windows(
        lengths_to_offsets(list(map(len, sequences))), CONTEXT, overlap
    )
    return network.score(
        np.concatenate(sequences).astype(np.uint8), windows, batch_size=3
    )


def test_next_token_probabilities_sum_to_one(network):
    next_log_probs = [
        log_probs(network, [0, 4, 2, token_id])[-1] for token_id in range(len(COUNTS))
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_scores_each_token_once_from_preceding_window_context(network):
    rng = np.random.default_rng(2)
    sequences = [
        rng.integers(len(COUNTS), size=n).tolist() for n in (2, 3, 7, 8, 11, 12, 30)
    ]
    expected = []
    for sequence in sequences:
        for position in range(len(sequence) - 1):
            start = (
                max(position - OVERLAP, 0) // (CONTEXT - OVERLAP) * (CONTEXT - OVERLAP)
            )
            expected.append(log_probs(network, sequence[start : position + 2])[-1])
    assert log_probs(network, *sequences) == pytest.approx(expected, abs=1e-4)
    assert log_probs(network, [1, 2, 3])[-1] != pytest.approx(
        log_probs(network, [5, 2, 3])[-1]
    )


def test_gradients_match_finite_differences(network):
    sequences = [[0, 3, 1, 9, 1, 2, 10], [0, 7, 7, 4]]
    inputs = np.array([sequences[0][:-1], [0, 7, 7, 4, 5, 5]], np.uint8)
    targets = np.array(sequences[0][1:] + sequences[1][1:], np.uint8)
    gradients = network.gradients(inputs, np.arange(len(targets)), targets)
    assert gradients.keys() == network.weights.keys()
    for name, values in network.weights.items():
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (0.005, -0.01, 0.005):
                values[index] += delta
                losses.append(
                    -log_probs(network, *sequences, overlap=0).sum(dtype=float)
                )
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 0.01, abs=0.01
            )


def test_batch_subword_encoding_round_trips_each_text():
    texts = [None, "", " ", "a", "a  ", "  a  b\n\x00", "梦🫠" * 300_000]
    texts.append(generate_text(random.Random(5), 900))
    ranks = read_ranks()
    vocabulary = sorted(ranks, key=ranks.get)
    encoder = SubwordEncoder(ranks)
    for text, packed_ids in zip(
        texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        text_bytes = b"".join(
            vocabulary[i] for i in np.frombuffer(packed_ids, np.uint16)
        )
        assert text_bytes.decode() == (f" {text}" if text else "")
        assert encoder.encode(pa.array([text], pa.string())).to_pylist() == [packed_ids]


def test_training_is_partition_invariant_and_beats_unigram_baseline(spark):
    rng = random.Random(3)
    rows = [(i, generate_text(rng, 300)) for i in range(200)]
    config = ModelConfig(windows_per_step=32)

    def score_held_out(n_partitions: int, config: ModelConfig) -> list[float]:
        subwords = encode_subwords(
            make_documents_df(spark, rows, n_partitions), F.col("doc_id") >= 20
        )
        scores = score_texts(
            subwords, train_model(subwords, config, tokens_per_shard=3000), config
        )
        return [
            score
            for _, score in collect_sorted_tuples(
                scores.filter("NOT is_training"), "doc_id", "score"
            )
        ]

    trained_scores = score_held_out(1, config)
    assert score_held_out(5, config) == pytest.approx(trained_scores, rel=1e-4)
    baseline_scores = score_held_out(1, ModelConfig(n_phases=1, learning_rate=0))
    assert all(
        0 > score > 0.95 * baseline
        for score, baseline in zip(trained_scores, baseline_scores, strict=True)
    )


def test_edge_case_rows_get_finite_scores_without_training_data(spark):
    rows = [(1, None), (2, ""), (None, "a 🫠"), (None, "a 🫠"), (3, "long " * 300_000)]
    subwords = encode_subwords(
        make_documents_df(spark, rows), F.lit(None).cast("boolean")
    )
    scores = collect_dicts(
        score_texts(subwords, train_model(subwords, ModelConfig(n_phases=1)))
    )
    assert sorted(row["n_subwords"] for row in scores) == [0, 0, 4, 4, 300_001]
    for row in scores:
        expected = row["n_subwords"] * math.log10(0.5 / subwords.n_ids) + math.log10(
            0.5
        )
        assert row["score"] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("max_frequent_words", [1, 300, 10**6])
def test_word_scores_are_exact_for_any_broadcast_limit(spark, max_frequent_words):
    rng = random.Random(4)
    texts = [None, "", " \n", "É é A a\x0ba\xa0a", "z" * 5000 + " " + "z" * 5000]
    texts += [generate_text(rng, rng.choice([2, 40, 3000])) for _ in range(40)]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (9, texts[9]),
        (7, "same id"),
        (None, "no id"),
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    counts = Counter(
        token for text in training_texts for token in [*tokenise_words(text), 0]
    )
    denominator = counts.total() + len(counts) + 1

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*tokenise_words(text), 0]]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(score, 5),
        )

    docs = make_documents_df(spark, rows)
    scores = score_by_word_counts(docs, F.col("doc_id") % 3 > 0, max_frequent_words)
    rounded = scores.withColumn("base_score", F.round("base_score", 5)).drop(
        "text_hash"
    )
    assert Counter(collect_sorted_tuples(rounded)) == Counter(
        build_expected_row(*row) for row in set(rows)
    )


def test_skips_hidden_states_for_context_only_positions(network, monkeypatch):
    state_counts, tanh = [], np.tanh

    def tanh_spy(values: np.ndarray, out: np.ndarray) -> np.ndarray:
        state_counts.append(values.size // network.width)
        return tanh(values, out=out)

    monkeypatch.setattr(np, "tanh", tanh_spy)
    n_scored = CONTEXT + 20 * (CONTEXT - OVERLAP)
    assert (
        len(log_probs(network, [1] * (n_scored + 1))) == sum(state_counts) == n_scored
    )


def test_scores_are_independent_of_batch_size(network):
    token_ids = np.random.default_rng(6).integers(
        len(COUNTS), size=30_000, dtype=np.uint8
    )
    windows = build_windows(np.array([0, 2, 11_000, len(token_ids)]), CONTEXT, OVERLAP)
    single_batch_scores = network.score(token_ids, windows, batch_size=10_000)
    np.testing.assert_allclose(
        single_batch_scores, network.score(token_ids, windows, batch_size=7), atol=1e-5
    )


def test_exp2_is_used_only_when_vectorised_and_preserves_scores(network, monkeypatch):
    token_ids = np.random.default_rng(7).integers(len(COUNTS), size=200, dtype=np.uint8)
    windows = build_windows(np.array([0, len(token_ids)]), CONTEXT, 0)
    exp2 = np.exp2

    def train_and_score(cpu_target: str) -> tuple[np.ndarray, bool]:
        dispatch_info = {"exp2": {"ff": {"current": cpu_target}}}
        spy = Mock(wraps=exp2)
        monkeypatch.setattr(
            attention, "opt_func_info", lambda _: dispatch_info, raising=False
        )
        monkeypatch.setattr(np, "exp2", spy)
        model = AttentionModel(network.weights, COUNTS, 3)
        model.train(token_ids, windows, batch_size=10, rate=0.03)
        return model.score(token_ids, windows, batch_size=10), spy.called

    scores, exp2_called = zip(
        train_and_score("AVX512_SKX"), train_and_score("baseline(SSE SSE2 SSE3)")
    )
    assert exp2_called == (True, False)
    np.testing.assert_allclose(*scores, atol=1e-5)


def test_training_updates_embeddings_only_for_seen_tokens(network, monkeypatch):
    token_ids = np.random.default_rng(8).choice(
        np.array([1, 4, 9], np.uint8), 4 * CONTEXT + 1
    )
    dense_model = AttentionModel(network.weights, COUNTS, 3)
    optimisers = {
        name: attention._Adam(values, 0.03)
        for name, values in dense_model.weights.items()
    }
    for inputs, targets in zip(
        token_ids[:-1].reshape(4, 1, -1), token_ids[1:].reshape(4, -1)
    ):
        for name, gradient in dense_model.gradients(
            inputs, np.arange(CONTEXT), targets
        ).items():
            optimisers[name].step(gradient)

    monkeypatch.setattr(np, "sqrt", Mock(wraps=np.sqrt))
    network.train(
        token_ids,
        build_windows(np.array([0, len(token_ids)]), CONTEXT, 0),
        1,
        rate=0.03,
    )
    n_updated = sum(call.args[0].size for call in np.sqrt.call_args_list) / 4
    n_weights = sum(values.size for values in network.weights.values())
    assert n_weights - n_updated == (len(COUNTS) - 3) * network.width
    for name, values in dense_model.weights.items():
        np.testing.assert_allclose(network.weights[name], values, atol=1e-6)


@pytest.mark.parametrize("width", [4, 5])
def test_batch_gradients_equal_sum_of_window_gradients(width, monkeypatch):
    monkeypatch.setattr(attention, "_ODDS_PER_CHUNK", 200)
    rng = np.random.default_rng(9)
    initial_weights = init_weights(COUNTS, width, CONTEXT, 3)
    weights = {
        name: rng.normal(0, 0.6, x.shape).astype(x.dtype)
        for name, x in initial_weights.items()
    }
    model = AttentionModel(weights, COUNTS, 3)
    inputs, targets = rng.integers(len(COUNTS), size=(2, 400, CONTEXT), dtype=np.uint8)
    is_scored = np.arange(CONTEXT) < rng.integers(CONTEXT + 1, size=(400, 1))

    def compute_gradients(rows: slice) -> dict[str, np.ndarray]:
        scored_positions = np.flatnonzero(is_scored[rows])
        return model.gradients(
            inputs[rows], scored_positions, targets[rows].take(scored_positions)
        )

    window_gradients = [compute_gradients(slice(row, row + 1)) for row in range(400)]
    for name, batch_gradient in compute_gradients(slice(None)).items():
        np.testing.assert_allclose(
            batch_gradient,
            sum(gradients[name] for gradients in window_gradients),
            atol=1e-3,
        )


def test_special_token_literal_is_encoded_as_plain_text():
    ranks = read_ranks()
    (packed_ids,) = SubwordEncoder(ranks).encode(pa.array(["a<|unused|>"])).to_pylist()
    vocabulary = sorted(ranks, key=ranks.get)
    assert (
        b"".join(vocabulary[i] for i in np.frombuffer(packed_ids, np.uint16))
        == b" a<|unused|>"
    )


def test_rare_words_are_not_shuffled_as_individual_rows(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(5000))) for i in range(6)]
    scores = score_by_word_counts(make_documents_df(spark, rows), F.col("doc_id") < 4)
    assert 0 < sum(n_rows for _, n_rows in collect_shuffle_metrics(scores)) < 300
    assert collect_sorted_tuples(scores, "doc_id", "n_known") == [
        (i, 5001 if i < 4 else 1) for i in range(6)
    ]


@pytest.mark.parametrize(
    ("texts", "is_training", "expected"),
    [
        ([], True, []),
        ([None, " "], True, [(1, 1, 2, 3 / 4)] * 2),
        (["a b", "a"], False, [(3, 0, 0, 1), (2, 0, 0, 1)]),
        (["a A a"], True, [(4, 4, 4, (4 / 7) ** 3 * 2 / 7)]),
    ],
    ids=["no rows", "no words", "no training rows", "no rare words"],
)
def test_word_scoring_handles_empty_stage_inputs(spark, texts, is_training, expected):
    scores = score_by_word_counts(
        make_documents_df(spark, list(enumerate(texts))), F.lit(is_training)
    )
    actual = collect_sorted_tuples(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert [(*row[1:4], 10 ** row[4]) for row in actual] == list(
        map(pytest.approx, expected)
    )


def test_similar_words_hash_uniformly_regardless_of_input_order():
    words = [f"{'x' * n}{i:b}{'y' * n}" for i in range(4000) for n in (0, 3, 8, 40)]
    buckets = hash_to_buckets(pa.array(words), 32)
    assert buckets.tolist() == hash_to_buckets(pa.array(words[::-1]), 32).tolist()[::-1]
    assert np.bincount(buckets).max() < 1.2 * len(words) / 32
