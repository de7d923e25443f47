"""Tests for language identification against reference n-gram counts and on unseen texts."""

import random
from collections import Counter

import pytest

from dwellgrid.llm.language import (
    identify_language,
    filter_identified_languages,
    train_profiles,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text


def make_labelled_rows(seed: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, n_words, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]


def rank_ngrams(texts: list[str], profile_size: int) -> dict[str, int]:
    words = "".join(c if c.isalpha() else " " for c in " ".join(texts).lower()).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    counts.pop(" ", None)
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:profile_size])}


def run_language_identification(spark, rows, profiles) -> list[tuple]:
    prediction_col = identify_language(spark, "text", profiles).alias("result")
    return collect_sorted_tuples(
        make_documents_df(spark, rows)
        .select("doc_id", prediction_col)
        .select("doc_id", "result.*")
    )


def test_predicts_language_with_minimum_out_of_place_distance(spark):
    training_rows = make_labelled_rows(1, 40)
    profile_size = 60
    profiles = {
        lang: rank_ngrams([t for _, t, x in training_rows if x == lang], profile_size)
        for lang in SYLLABLES
    }
    texts = [text for _, text, _ in make_labelled_rows(2, 3)] + [
        "ÜBER-eau, 3rd!",
        "ж",
        "x" * 300_000,
    ]
    predictions = run_language_identification(
        spark,
        enumerate(texts),
        train_profiles(make_documents_df(spark, training_rows), profile_size),
    )
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        doc_ranks = rank_ngrams([text], profile_size)
        distance, expected_lang = min(
            (
                sum(
                    (
                        abs(lang_ranks[x] - doc_ranks[x])
                        if x in lang_ranks
                        else profile_size
                    )
                    for x in doc_ranks
                ),
                name,
            )
            for name, lang_ranks in profiles.items()
        )
        assert (lang, score) == (
            expected_lang,
            pytest.approx(1 - distance / (profile_size * len(doc_ranks))),
        )


def test_identifies_unseen_documents_using_full_text(spark):
    edge_case_rows = [(None, None, "en"), (None, "eau eau", None), (3, "123", "digits")]
    profiles = train_profiles(
        make_documents_df(spark, make_labelled_rows(1, 200) + edge_case_rows)
    )
    rng = random.Random(3)
    unseen_rows = [
        *make_labelled_rows(2, 15),
        (
            99,
            f"{generate_text(rng, 500, 'fr')} {generate_text(rng, 20_000, 'de')}",
            "de",
        ),
    ]
    assert set(profiles.ngrams) == set(SYLLABLES)
    assert [
        row[1] for row in run_language_identification(spark, unseen_rows, profiles)
    ] == [row[2] for row in unseen_rows]


def test_language_is_undetermined_without_letters_or_profiles(spark):
    profiles = train_profiles(make_documents_df(spark, make_labelled_rows(1, 20)))
    no_letters = run_language_identification(
        spark, enumerate([None, "", "12 + 3 = ½ 🙂"]), profiles
    )
    no_profiles = run_language_identification(
        spark, [(0, "words")], train_profiles(make_documents_df(spark, []))
    )
    assert [row[1:] for row in no_letters + no_profiles] == [("und", 0)] * 4


def test_filter_drops_only_unidentified_documents(spark):
    rows = [
        (1, "ther ing", None),
        (2, None, "en"),
        (3, "404", "en"),
        (4, "совсем другой", "en"),
    ]
    docs = make_documents_df(
        spark, [*rows, (None, "schung keit", "de"), (None, "schung keit", "de")]
    )
    identified_docs = filter_identified_languages(
        docs, train_profiles(make_documents_df(spark, make_labelled_rows(1, 100)))
    )
    assert identified_docs.columns == docs.columns
    assert collect_sorted_tuples(identified_docs, "doc_id", "lang") == [
        (1, "en"),
        (None, "de"),
        (None, "de"),
    ]
