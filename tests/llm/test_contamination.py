"""Tests for benchmark contamination detection against a brute-force containment search."""

import random
import re

import pytest

from dwellgrid.llm.contamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    build_shingle_set,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> set[tuple]:
    return build_shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), 5)


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.5, 2**20), (0.8, 9000), (0.2, 2**20)]
)
def test_finds_all_matches_with_exact_containment(spark, threshold, block_bytes):
    rng = random.Random(2)
    items = [
        generate_text(rng, n)
        for n in (5, 6, 7, 12, 14, 19, 20, 36, 59, 130, 400)
        for _ in range(3)
    ]
    texts = [
        None,
        "",
        "?!",
        "Just three words",
        "not just three words",
        generate_text(rng, 50_000),
    ]
    for item in items:
        words = item.split()
        halves = (
            " ".join(words[: len(words) // 2]),
            " ".join(words[len(words) // 2 :]),
        )
        reformatted = "“" + "!!\n".join(words).upper() + "”"
        for variant in (
            item,
            reformatted,
            replace_random_words(rng, item, 2),
            f" {generate_text(rng, 900)} ".join(halves),
        ):
            texts.append(
                f"{generate_text(rng, rng.choice([0, 3, 4000]))} {variant} {generate_text(rng, 9)}"
            )
    items += [None, "", "just three words.", "la " * 40]
    texts.append(f"{items[0]} {'la ' * 7} {items[9]}")
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items), (0, items[0])])

    docs = make_documents_df(spark, enumerate(texts))
    matches = find_benchmark_matches(
        docs, benchmark, threshold, item_block_bytes=block_bytes
    )
    shingled_items = [
        (item_id, item_shingles)
        for item_id, item_shingles in enumerate(map(shingles, items))
        if item_shingles
    ]
    containments = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingled_items
    ]
    expected = [row for row in containments if row[2] >= threshold]
    assert (
        collect_sorted_tuples(matches, "doc_id", "item_id", "containment") == expected
    )


def test_flags_and_drops_rows_by_text_with_duplicate_or_null_ids(spark):
    item = "what is the capital of nowhere"
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    docs = make_documents_df(spark, rows)
    matches = find_benchmark_matches(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(8, item), (None, item)])
    )
    assert collect_sorted_tuples(
        flag_contaminated(docs, matches), "doc_id", "contaminated", "item_ids"
    ) == [
        (1, False, ""),
        (1, True, "8"),
        (1, True, "8"),
        (2, False, ""),
        (None, False, ""),
        (None, True, "8"),
    ]
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (None, "clean"),
    ]


def test_empty_benchmark_returns_no_matches(spark):
    docs = make_documents_df(spark, [(1, "a b c d e f")])
    assert find_benchmark_matches(docs, make_df(spark, BENCHMARK_SCHEMA, [])).isEmpty()
