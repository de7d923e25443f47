"""Language identification using rank-order n-gram profiles.

A profile ranks the most frequent character n-grams of length one to three. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-gram-based text categorization", 1994).
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.llm.batches import (
    MIB,
    concat_ranges,
    run_offsets,
    value_counts,
    split_text_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_BLOCK_BYTES = 2 * MIB
_CODE_POINT_BITS = 21
_SPACE = 0x20


class LanguageProfiles(NamedTuple):
    """Up to ``size`` n-grams per language, most frequent first, stored as packed code points."""

    ngrams: dict[str, list[int]]
    size: int


def train_profiles(documents: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build language profiles from the n-gram counts of rows with non-null ``text`` and ``lang``.

    Ties are broken by n-gram length, then alphabetically. Rows are not deduplicated. A language
    whose texts contain no letters gets no profile. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` profiles.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = labelled.mapInArrow(_count_ngrams, "lang string, ngram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    ranked = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
    )
    sorted_ngrams = F.array_sort(F.collect_list(F.struct("place", "ngram")))["ngram"]
    profiles = ranked.filter(F.col("place") <= size).groupBy("lang").agg(sorted_ngrams)
    rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(rows), size)


def identify_language(
    spark: SparkSession, text: Column | str, profiles: LanguageProfiles
) -> Column:
    """Predict the language of the full text, returning a struct of ``lang_pred`` and ``score``.

    The score is 1 minus the out-of-place distance normalised by its maximum: 0 if the text shares
    no n-grams with the profile, 1 if all ranks match. Ties go to the language that sorts first.
    Returns ``und`` with a score of 0 if the text is null or has no letters, or if there are no
    profiles.
    """
    broadcast_profiles = spark.sparkContext.broadcast(tuple(profiles))

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ProfileIndex(LanguageProfiles(*broadcast_profiles.value))
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [index.nearest(text.as_py() or "") for text in texts], result_type
            )

    return predict_language(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def filter_identified_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Keep rows with an identified language, filling null ``lang`` values with the prediction.

    Drops texts that are ``und`` or score below ``min_score``, such as those in an unknown script.
    All columns are preserved.
    """
    # Wrap the UDF in a generator so it is evaluated once per row for both the filter and the label.
    prediction = F.explode(
        F.array(identify_language(documents.sparkSession, "text", profiles))
    )
    scored = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
    is_identified = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "found.lang_pred")
    )
    return (
        scored.filter(is_identified).select(labelled_row.alias("row")).select("row.*")
    )


class _NgramCounter:
    """Count lowercased character n-grams, treating each run of non-letters as a single space."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, _SPACE
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams within space-padded words, and their counts."""
        code_points = self._letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        code_points = code_points.astype(np.int64)
        is_letter = code_points != _SPACE
        bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
        counts_by_length = [
            value_counts(code_points.compress(is_letter)),
            value_counts(bigrams.compress(is_letter[:-1] | is_letter[1:])),
            value_counts(trigrams.compress(is_letter[1:-1])),
        ]
        ngrams, counts = zip(*counts_by_length)
        return np.concatenate(ngrams), np.concatenate(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in split_text_batches(batches, _BLOCK_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = counter.count(" ".join(texts.to_pylist()))
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "ngram": ngrams, "n": counts})


class _ProfileIndex:
    """Inverted index mapping each n-gram to its languages and profile ranks."""

    def __init__(self, profiles: LanguageProfiles):
        self._counter = _NgramCounter()
        self._names = sorted(profiles.ngrams)
        self._size = profiles.size
        postings = sorted(
            (ngram, lang_idx, rank)
            for lang_idx, lang in enumerate(self._names)
            for rank, ngram in enumerate(profiles.ngrams[lang])
        )
        ngrams, self._languages, self._places = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._offsets = run_offsets(ngrams)
        self._ngrams = ngrams[self._offsets[:-1]]

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the best-matching language and its score."""
        ngrams, counts = self._counter.count(text)
        if not len(ngrams) or not self._names:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        ngram_indices = self._ngrams.searchsorted(profile, "right") - 1
        ranks = np.flatnonzero(self._ngrams[ngram_indices] == profile)
        starts = self._offsets[ngram_indices[ranks]]
        ends = self._offsets[ngram_indices[ranks] + 1]
        postings = concat_ranges(starts, ends - starts)
        # An n-gram missing from a language's profile gets the maximum penalty and contributes 0.
        similarity = self._size - np.abs(
            self._places[postings] - np.repeat(ranks, ends - starts)
        )
        totals = np.bincount(self._languages[postings], similarity, len(self._names))
        best_idx = totals.argmax()
        return self._names[best_idx], totals[best_idx] / (self._size * len(profile))
