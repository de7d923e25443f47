"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from dwellgrid.llm.components import label_components
from dwellgrid.llm.jaccard import JaccardJoin, drop_near_duplicates
from dwellgrid.llm.shingle_order import map_encoded_sets
from tests.brute_force import find_connected_components
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    tokenise_words,
    generate_text,
    build_shingle_set,
)

SETTINGS = [(3, "0.9"), (5, "0.8"), (1, "0.5")]


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one ", "one two", "ONE\x0btwo"]
    texts += ["É a b", "é a b", "a\xa0b c"]
    cluster_text, chain_text, shared_prefix, long_text = (
        generate_text(rng, n) for n in (120, 150, 60, 30_000)
    )
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(1, 3)) for _ in range(60)
    ]
    for _ in range(12):
        texts += [chain_text := replace_random_words(rng, chain_text, 2)] * rng.randint(
            1, 2
        )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(12))}" for _ in range(25)
    ]
    texts += [" ".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(60)]
    numbered_words = [f"w{i}" for i in range(22)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        *(" ".join(numbered_words[:n]) for n in (22, 20, 17)),
    ]
    rng.shuffle(texts)
    rows = [(7 * index - 300, text) for index, text in enumerate(texts)]
    return [*rows, *rows[:9], (None, cluster_text), (5000, "x y z"), (5000, "u v w")]


def brute_force_jaccard(
    rows: list[tuple], shingle_size: int, threshold: str
) -> tuple[dict, dict]:
    shingle_sets = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            shingle_sets[doc_id] |= build_shingle_set(
                tokenise_words(text), shingle_size
            )
    similarities = {
        (a, b): Fraction(
            n_shared, len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
    }
    return shingle_sets, {
        pair: x for pair, x in similarities.items() if x >= Fraction(threshold)
    }


@pytest.fixture(scope="module", params=SETTINGS, ids=str)
def joined(request, spark) -> tuple[JaccardJoin, dict, dict]:
    shingle_size, threshold = request.param
    join = JaccardJoin(
        make_documents_df(spark, make_corpus()), shingle_size, float(threshold)
    )
    return join, *brute_force_jaccard(make_corpus(), shingle_size, threshold)


def test_groups_match_connected_components(joined):
    join, shingle_sets, similar_pairs = joined
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while unmerged_pairs := [
        pair
        for pair in similar_pairs
        if component_ids[pair[0]] != component_ids[pair[1]]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert collect_sorted_tuples(join.groups()) == sorted(
        (i, len(shingle_sets[i]), component_ids[i]) for i in shingle_sets
    )


def test_links_and_membership_cover_all_similar_pairs(joined):
    join, shingle_sets, similar_pairs = joined
    representatives = {
        i: (
            min(j for j in shingle_sets if shingle_sets[j] == shingle_sets[i])
            if shingle_sets[i]
            else i
        )
        for i in shingle_sets
    }
    assert (
        dict(collect_sorted_tuples(join.membership(), "doc_id", "representative"))
        == representatives
    )
    expected = [
        (*pair, float(x))
        for pair, x in similar_pairs.items()
        if set(pair) <= set(representatives.values())
    ]
    assert collect_sorted_tuples(join.links()) == sorted(expected)


@pytest.mark.parametrize("min_crowd", [4, 10**6])
def test_encoding_preserves_overlap_for_frequent_and_rare_shingles(spark, min_crowd):
    def to_arrow_table(encoded_sets):
        return pa.table(
            list(map(list, zip(*encoded_sets))), ["doc_id", "size", "codes"]
        )

    rows = [(i, f"all own{i} pair{i // 2} third{i % 3}") for i in range(60)]
    schema = "doc_id long, size long, codes array<long>"
    encoded_rows = map_encoded_sets(
        make_documents_df(spark, rows), 1, to_arrow_table, schema, min_crowd
    ).collect()
    assert {row["size"] for row in encoded_rows} == {4}
    for (a, _, codes_a), (b, _, codes_b) in combinations(encoded_rows, 2):
        assert len(set(codes_a) & set(codes_b)) == 1 + (a // 2 == b // 2) + (
            a % 3 == b % 3
        )


def test_labels_chain_and_star_components_across_small_partitions(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)]
    edges += [rng.sample(range(2000, 2300), 2) for _ in range(150)]
    edges_df = make_df(spark, "src bigint, dst bigint", edges)
    labels = dict(collect_sorted_tuples(label_components(edges_df, links_per_task=40)))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = make_documents_df(
        spark, [(3, "a b"), (2, "A b"), (2, "A b"), (4, None), (5, ""), (None, "c")]
    )
    deduplicated = drop_near_duplicates(docs, JaccardJoin(docs).groups())
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (2, "A b"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
