"""Tests for the tiled top-k search against a brute-force sort of all inner products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from dwellgrid.llm.top_k import quantise, top_inner_products
from tests.building import make_df
from tests.comparing import collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def run_top_k_search(spark, rows, k: int, **options) -> list[tuple]:
    conflicting_columns = dict.fromkeys(
        ["vector", "score", "rank", "shard", "id"], F.lit("extra")
    )
    vectors = quantise(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(conflicting_columns)
    )
    return collect_sorted_tuples(
        top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k, **options)
    )


def brute_force_top_k(rows, k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 50 == 0):
        candidates = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("size", [0.01, 1, 500, 3e6])
def test_top_k_is_exact_with_ties_across_magnitudes(spark, monkeypatch, size):
    monkeypatch.setattr("dwellgrid.llm.top_k._TILE_QUERIES", 3)
    monkeypatch.setattr("dwellgrid.llm.top_k._TILE_CANDIDATES", 7)
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-size, size) for _ in range(4)]) for i in range(-200, 300)]
    rows += [(i, [size] * 4) for i in range(300, 520)]
    assert run_top_k_search(spark, rows, 5) == brute_force_top_k(rows, 5)


def test_top_k_is_exact_with_multiple_query_blocks_and_merge_levels(spark):
    rng = random.Random(5)
    rows = [(10 * i, [rng.uniform(-1, 1) for _ in range(3)]) for i in range(150)]
    assert run_top_k_search(spark, rows, 5, rows_per_shard=8) == brute_force_top_k(
        rows, 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, -1.0]), (1, [0.5]), (2, []), (3, [-0.001, 0.5, 9.0])]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
    ]
    assert run_top_k_search(
        spark, [*valid_rows, *valid_rows, *invalid_rows], 5
    ) == brute_force_top_k(valid_rows, 5)


def test_scores_clamp_to_long_range_and_single_vector_has_no_matches(spark):
    rows = [(0, [1e300]), (1, [1e300]), (2, [-1e300])]
    assert run_top_k_search(spark, rows, 5) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 1 - 2**63),
    ]
    assert run_top_k_search(spark, rows[:1], 5) == []
