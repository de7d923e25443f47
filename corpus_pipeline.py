"""Five-stage pipeline that converts raw documents to subword token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve the input columns, including any extra ones. Empty input produces
empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from dwellgrid.llm.contamination import drop_contaminated, find_benchmark_matches
from dwellgrid.llm.corpus import read_table
from dwellgrid.llm.jaccard import JaccardJoin, drop_near_duplicates
from dwellgrid.llm.language import filter_identified_languages, train_profiles
from dwellgrid.llm.pii import find_spans, redact
from dwellgrid.llm.segmentation import sample_segmentations
from dwellgrid.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles trained on the labelled documents.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled in.
    Null IDs and duplicate rows are preserved.
    """
    return filter_identified_languages(docs, train_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group.

    The Jaccard similarity threshold is 0.8 on five-word shingles. One row is kept per duplicate ID,
    and all rows with a null ID are kept. Null and empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs, JaccardJoin(docs).groups())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of an item in the ``benchmark`` table.

    Null and empty texts are never flagged. Each row is checked on its own text, regardless of ID.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and null values."""
    return redact(docs, find_spans(docs))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct segmentations of each text, one per row, and verify that they decode.

    A null or empty text yields one row with no token IDs. Duplicate rows yield identical samples.
    """
    return sample_segmentations(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
