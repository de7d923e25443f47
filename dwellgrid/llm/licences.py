"""Licence detection using sentence matching.

Text is split into sentences. Those containing a legal keyword are normalised and mapped to the ids
of known licence sentences, and ordered rules are then matched against the id sequence (German,
Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files", 2010). The scan runs as a single projection, with no shuffle or Python UDFs.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.corpus import select_text_columns
from dwellgrid.llm.licence_rules import (
    BINDING_WORDS,
    FAMILIES,
    LEGAL_WORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "UNKNOWN"

# Don't split on a single newline (licence texts are hard-wrapped) or on the dot in "v. 2.0".
_SENTENCE_END = r"""[.!?](?<!\b[Vv]\.)["')\]]*+\s++|\n[ \t\r]*+\n"""


def scan_licences(documents: DataFrame) -> DataFrame:
    """Detect licences in the full ``text``, returning one row per input row with its ``doc_id``.

    ``sentence_ids`` lists the legal sentences in order, with ``UNKNOWN`` for unrecognised ones that
    mention licence terms. ``licences`` lists the distinct licences in order of appearance, using
    SPDX identifiers where available. ``family`` is the most restrictive of their families. If no
    licence matches, it is ``unrecognised`` when there are legal sentences and ``none`` otherwise,
    including for null or empty text. Null ids and duplicate rows are preserved, and other columns
    are ignored.
    """
    legal_regex = f"(?i){LEGAL_WORDS}"
    sentences = F.filter(
        F.split("text", _SENTENCE_END), lambda sentence: sentence.rlike(legal_regex)
    )
    normalised = F.transform(
        F.when(F.col("text").rlike(legal_regex), sentences), _normalise
    )
    tagged = F.transform(normalised, _tag_known_parts)
    ids = F.coalesce(F.flatten(F.transform(tagged, _extract_sentence_ids)), F.array())
    with_sentence_ids = select_text_columns(documents).select(
        "doc_id", ids.alias("sentence_ids")
    )
    with_licences = with_sentence_ids.withColumn(
        "licences", _apply_rules(F.col("sentence_ids"))
    )

    ranks = {rule.licence: FAMILIES.index(rule.family) for rule in RULES}
    rank_map = F.create_map(*map(F.lit, chain.from_iterable(ranks.items())))
    max_rank = F.array_max(F.transform("licences", lambda licence: rank_map[licence]))
    strictest_family = F.get(F.lit(list(FAMILIES)), max_rank)
    fallback_family = F.when(F.size("sentence_ids") > 0, "unrecognised").otherwise(
        "none"
    )
    return with_licences.withColumn(
        "family", F.coalesce(strictest_family, fallback_family)
    )


def _normalise(sentence: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _tag_known_parts(sentence: Column) -> Column:
    """Replace known phrases with their sentence ids, the only uppercase text in the result."""
    for sentence_id, pattern in SENTENCE_PATTERNS.items():
        sentence = F.regexp_replace(sentence, rf"\b(?:{pattern})\b", sentence_id)
    return sentence


def _extract_sentence_ids(tagged: Column) -> Column:
    is_unknown = ~tagged.rlike("[A-Z]") & tagged.rlike(BINDING_WORDS)
    known_ids = F.regexp_extract_all(tagged, F.lit("[A-Z][A-Z0-9_]+"), 0)
    return F.when(is_unknown, F.lit([UNKNOWN])).otherwise(known_ids)


def _apply_rules(sentence_ids: Column) -> Column:
    """Match the rules against the sentence ids and return the distinct licences.

    The ids are encoded as ``<A><B>``, and each rule in turn replaces matches with ``[licence]``.
    """
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in RULES:
        tokens = (
            token.partition("?") for token in f"{PREAMBLE} {rule.sentences}".split()
        )
        pattern = "".join(
            f"(?:<{sentence_id}>){quantifier}" for sentence_id, quantifier, _ in tokens
        )
        sequence = F.regexp_replace(sequence, pattern, f"[{rule.licence}]")
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1))
