"""Queries that run each operator with its production settings on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.llm.contamination import find_benchmark_matches, flag_contaminated
from dwellgrid.llm.corpus import in_fold, read_table
from dwellgrid.llm.jaccard import JaccardJoin
from dwellgrid.llm.language import identify_language, train_profiles
from dwellgrid.llm.licences import scan_licences
from dwellgrid.llm.lm_scoring import encode_subwords, score_texts, train_model
from dwellgrid.llm.pii import find_spans, summarise_spans
from dwellgrid.llm.segmentation import sample_segmentations
from dwellgrid.llm.top_k import quantise, top_inner_products
from dwellgrid.llm.warc import (
    mark_revisits,
    read_archives,
    summarise_records,
    write_archives,
)
from dwellgrid.llm.word_counts import score_by_word_counts
from dwellgrid.sources.scratch import create_scratch_folder

_PAGE_URN = "urn:page:"


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC archives, then read them back and summarise each page.

    Identical payloads of 1000 bytes or more are deduplicated: the page with the largest ``page_id``
    becomes the response record and the others become revisit records. Without an ``output_dir``,
    the archives are written to a scratch folder that lasts as long as the session.
    """
    records = read_table(spark, data_dir, "pages").select(
        F.concat(F.lit(_PAGE_URN), "page_id").alias("record_id"),
        F.col("page_id").alias("priority"),
        F.col("url").alias("target_uri"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.col("html").cast("binary").alias("payload"),
    )
    archives = write_archives(
        mark_revisits(records), output_dir or create_scratch_folder(spark, "warc")
    )

    def parse_page_id(column_name: str) -> Column:
        return F.regexp_extract(column_name, f"^{_PAGE_URN}(.*)", 1).try_cast("long")

    return summarise_records(read_archives(archives)).select(
        parse_page_id("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        parse_page_id("refers_to").alias("refers_to"),
        *("n_chunks", "is_intact"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans for each row of ``documents``, with counts for each base kind."""
    documents = read_table(spark, data_dir, "documents")
    return summarise_spans(documents, find_spans(documents))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each row of ``documents``, with the matching sentences."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on all but one ``held_out`` fold of five."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    prediction = identify_language(
        spark, "text", train_profiles(documents.filter(~held_out))
    )
    classified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector in ``embeddings``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items that contaminate each row of ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(documents, matches)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip check."""
    return sample_segmentations(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and attention models.

    Both models are trained on all but one ``held_out`` fold of seven.
    """
    documents = read_table(spark, data_dir, "documents")
    is_training = ~in_fold(7, 2)
    word_scores = score_by_word_counts(documents, is_training)
    subwords = encode_subwords(documents, is_training)
    attention_scores = score_texts(subwords, train_model(subwords))

    join_key = F.struct("doc_id", "text_hash")
    keyed_word_scores = word_scores.withColumn("key", join_key).drop("doc_id")
    return (
        attention_scores.withColumn("key", join_key)
        .join(keyed_word_scores, "key")
        .select(
            "doc_id",
            (~F.col("is_training")).alias("held_out"),
            *(
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                "score",
                "n_subwords",
            ),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate ``documents`` by Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin(documents, shingle_words=3, min_similarity=0.9).groups()
