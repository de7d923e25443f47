"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er ing on an re ed nd ha at tion ly wh sh".split(),
    "fr": "eau oi é è ment eux ç que elle ier ou ai".split(),
    "de": "sch ung keit ü ö ß ver ge ein lich pf zu".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row found kind start end spans cuts value label code place score ids held_out text_hash "
    "n_shingles component_id licences redacted row_seed is_training word item_id pos col"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random words, each made of one to four syllables of the given language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned ``DOCUMENTS_SCHEMA`` DataFrame with extra, conflicting columns."""
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(n_partitions)
        .withColumns(conflicting_columns)
    )


def tokenise_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def build_shingle_set(words: list[str], width: int) -> set[tuple]:
    """Return the set of word n-grams, or one shingle of all words if there are too few."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }
