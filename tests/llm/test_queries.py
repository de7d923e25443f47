"""Tests for full-table queries (SQL parity, empty inputs) and the end-to-end pipeline."""

import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellgrid.definitions import build_definition_sql
from dwellgrid.llm import queries
from dwellgrid.llm.chat import (
    audit_conversations,
    format_conversations,
    parse_markdown_parts,
)
from dwellgrid.llm.corpus import read_table
from dwellgrid.llm.segmentation import decode_pieces
from tests.building import table
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_random_words, generate_text

SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, key string, row string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def audited_conversations(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations")
    parsed_turns = turns.withColumn("parts", parse_markdown_parts(turns["text"]))
    return audit_conversations(format_conversations(parsed_turns))


SQL_DEFINED_QUERIES = (
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.benchmark_leaks,
    queries.similar_documents,
)
FOLD_BASED_QUERIES = (queries.document_languages, queries.document_scores)
OTHER_QUERIES = (
    queries.personal_data,
    queries.document_licences,
    queries.sampled_pieces,
)
ALL_QUERIES = (
    corpus_pipeline.run,
    *SQL_DEFINED_QUERIES,
    *FOLD_BASED_QUERIES,
    *OTHER_QUERIES,
    audited_conversations,
)


def save_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def supplied() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def results(spark, supplied, tmp_path_factory):
    """Yield result futures keyed by (query, dataset) for the supplied and empty datasets."""
    data_dirs = {
        "supplied": supplied,
        "empty": save_corpus(tmp_path_factory.mktemp("corpus")),
    }
    cases = [(query, "empty") for query in ALL_QUERIES] + [
        (x, "supplied") for x in SQL_DEFINED_QUERIES + FOLD_BASED_QUERIES
    ]

    def run_query(query, dataset):
        return query(spark, data_dirs[dataset]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_empty_result(results, query):
    assert results[query, "empty"].result().num_rows == 0


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(results, supplied, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{supplied}/{name}.parquet").create(name)
        expected = connection.sql(build_definition_sql(query.__name__)).to_arrow_table()
    assert_same_rows(results[query, "supplied"].result(), expected)


def test_predicts_language_of_held_out_documents(results, supplied):
    labels = dict(
        collect_sorted_tuples(
            pq.read_table(f"{supplied}/documents.parquet"), "doc_id", "lang"
        )
    )
    rows = collect_dicts(results[queries.document_languages, "supplied"].result())
    predictions = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert set(predictions) == {
        i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0
    }
    assert len(predictions.items() & labels.items()) >= 0.97 * len(predictions)


def test_model_generalises_to_held_out_documents(results):
    scores = results[queries.document_scores, "supplied"].result().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 7 == 2 for i in scores.doc_id
    ]
    totals = scores.groupby("held_out").sum()
    training_score, held_out_score = totals.score / totals.n_subwords
    assert 0 > held_out_score > 1.05 * training_score > -2.2


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {i: generate_text(rng, 120) for i in range(20)}
    benchmark_item, null_id_text, long_text = (
        generate_text(rng, n_words) for n_words in (25, 50, 30_000)
    )
    # The email address is synthetic test data.
    edge_case_rows = [
        (20, "12345 67890"),
        (21, None),
        (22, ""),
        (23, clean_texts[3]),
        (24, replace_random_words(rng, clean_texts[4], 1)),
        (25, f"{generate_text(rng, 500)} {benchmark_item} {generate_text(rng, 500)}"),
        (26, f"{long_text} nobody@example.org"),
        (5, clean_texts[5]),
        (None, null_id_text),
    ]
    rows = [
        (doc_id, text, "en") for doc_id, text in [*clean_texts.items(), *edge_case_rows]
    ]
    data_dir = save_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])
    samples = corpus_pipeline.run(spark, data_dir).where("sample_no = 1")
    expected = [
        *clean_texts.items(),
        (26, f"{long_text} [EMAIL]"),
        (None, null_id_text),
    ]
    assert collect_sorted_tuples(decode_pieces(samples), "doc_id", "text") == expected
