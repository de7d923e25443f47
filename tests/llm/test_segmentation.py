"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece library."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from dwellgrid.llm.pieces import read_model, parse_vocabulary
from dwellgrid.llm.segmentation import (
    decode_pieces,
    encode_pieces,
    sample_segmentations,
)
from tests.building import make_df
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_documents_df, generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces  ",
    "tab\tline\r\n\x00",
    "</s><unk>",
    "ﬁ Éß 梦 🫠 ꙮ",
]


def enumerate_segmentations(text: str, alpha: float) -> dict[tuple, float]:
    vocabulary = parse_vocabulary(read_model())
    surfaces = enumerate(vocabulary.surfaces.to_pylist())
    piece_ids = {
        surface: piece_id
        for piece_id, surface in surfaces
        if vocabulary.is_ordinary[piece_id]
    }

    def segment(suffix: bytes) -> list[tuple]:
        prefixes = [
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids
        ]
        return (
            [
                (piece_ids[x], *tail)
                for x in prefixes
                for tail in segment(suffix[len(x) :])
            ]
            if suffix
            else [()]
        )

    paths = segment(f" {text}".encode())
    weights = [
        math.exp(alpha * vocabulary.log_probs[list(path)].sum()) for path in paths
    ]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def test_samples_are_distinct_and_round_trip(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a ▁ mark",
        generate_text(random.Random(1), 40_000, "fr"),
        "ab" * 3000,
    ]
    samples = sample_segmentations(
        make_documents_df(spark, enumerate(texts)), n_samples=4
    )
    processor = SentencePieceProcessor(model_proto=read_model())
    paths_by_text = defaultdict(list)
    for row in collect_dicts(decode_pieces(samples)):
        assert (
            row["text"] == processor.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        )
        assert row["round_trip"]
        assert -math.inf < row["inclusion_score"] <= 0
        paths_by_text[texts[row["doc_id"]]].append(tuple(row["ids"]))
    assert all(len(set(paths)) == len(paths) for paths in paths_by_text.values())
    assert [len(paths_by_text[text]) for text in texts] == [1, 1, 2, 2] + [4] * 3 + [
        2
    ] + [4] * 3


def test_oversized_sample_returns_all_segmentations_with_probabilities(spark):
    expected = enumerate_segmentations("the cat", 0.3)
    samples = collect_dicts(
        sample_segmentations(make_documents_df(spark, [(1, "the cat")]), 500, alpha=0.3)
    )
    assert len(samples) == len(expected) > 30
    assert {row["inclusion_score"] for row in samples} == {0}
    actual = {tuple(row["ids"]): math.exp(row["log_prob"]) for row in samples}
    assert actual == pytest.approx(expected, rel=1e-4)


def test_samples_without_replacement_with_unbiased_inclusion_scores(spark):
    n = 20_000
    path_probs = enumerate_segmentations("to a", 0.05)
    inclusion_probs = Counter()
    for draws in permutations(path_probs, 3):
        p1, p2, p3 = (path_probs[path] for path in draws)
        joint_prob = p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
        inclusion_probs.update(dict.fromkeys(draws, joint_prob))

    docs = make_documents_df(spark, [(i, "to a") for i in range(n)])
    first_draw_freqs = Counter()
    inclusion_freqs = Counter()
    estimated_probs = Counter()
    for row in collect_dicts(sample_segmentations(docs, 3, alpha=0.05)):
        first_draw_freqs[tuple(row["ids"])] += (row["sample_no"] == 1) / n
        inclusion_freqs[tuple(row["ids"])] += 1 / n
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["inclusion_score"]) / n
        )
    assert dict(first_draw_freqs) == pytest.approx(path_probs, abs=0.01)
    assert dict(inclusion_freqs) == pytest.approx(dict(inclusion_probs), abs=0.015)
    assert dict(estimated_probs) == pytest.approx(path_probs, abs=0.01)


def test_samples_depend_on_key_and_seed_but_not_other_rows(spark):
    rng = random.Random(2)
    text = generate_text(rng, 80)
    other_rows = [(i, generate_text(rng, 50)) for i in range(10, 60)]

    def sample_paths(rows, doc_id, **options) -> list[list[int]]:
        samples = collect_dicts(
            sample_segmentations(make_documents_df(spark, rows, 2), **options)
        )
        return sorted(row["ids"] for row in samples if row["doc_id"] == doc_id)

    baseline = sample_paths([(None, text)], None)
    assert sample_paths([*other_rows, (None, text), (None, text)], None) == sorted(
        baseline * 2
    )
    assert (
        sample_paths([(1, text)], 1)
        != baseline
        != sample_paths([(None, text)], None, seed=1)
    )


def test_decoding_skips_control_null_and_out_of_range_ids(spark):
    processor = SentencePieceProcessor(model_proto=read_model())
    invalid_utf8_id = processor.piece_to_id("<0xFF>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, *processor.encode("Hi"), None, -5, 10**6, invalid_utf8_id, 2]),
    ]
    decoded = decode_pieces(
        make_df(spark, "doc_id bigint, ids array<int>, text string", rows)
    )
    assert collect_sorted_tuples(decoded, "doc_id", "text") == [
        (0, None),
        (1, ""),
        (2, "Hi�"),
    ]


def test_default_encoding_matches_sentencepiece_and_round_trips(spark):
    texts = [None, *EDGE_CASE_TEXTS, generate_text(random.Random(3), 9000, "de")]
    decoded = decode_pieces(encode_pieces(make_documents_df(spark, enumerate(texts))))
    processor = SentencePieceProcessor(model_proto=read_model())
    expected = [
        (i, text or "", processor.encode(text or "")) for i, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(decoded, "doc_id", "text", "ids") == expected
