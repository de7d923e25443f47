"""Tests for PII detection against reference regexes and the label model against ground truth.

All names, addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from dwellgrid.llm.pii import find_spans, redact, summarise_spans, label_candidates
from dwellgrid.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.building import make_df
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_documents_df, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return (
        pii_type == "email"
        or (pii_type == "ip" and all(int(octet) <= 255 for octet in value.split(".")))
        or (pii_type == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
        or (pii_type == "phone" and 9 <= len(digits) <= 15)
    )


def find_reference_labels(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{pii_type}:{match.start()}:{match.end()}")
        for pattern_index, (pii_type, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return [label for *_, label in sorted(matches)]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(7)
    fragments = [
        *"0123456789" * 2,
        *"..  --+@@_()aé🙂\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "00",
        ".1",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999", "+411111111117"]
    texts = [None, "", "a@b.c_d@e.f"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    docs = make_documents_df(spark, enumerate(texts))
    rows = collect_dicts(summarise_spans(docs, find_spans(docs)))
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_reference_labels(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            x for x in row["spans"].split(",") if x.split(":")[0] in REFERENCE_PATTERNS
        ] == expected
        for pii_type in REFERENCE_PATTERNS:
            assert row[f"n_{pii_type}"] == sum(
                label.startswith(pii_type) for label in expected
            )


def test_detects_pii_after_long_runs_without_stack_overflow(spark):
    n = 150_000
    runs = ["77" * n, "7 " * n, "aa" * n + "@", "+1" + "((" * n, "Ab " * n]
    docs = make_documents_df(
        spark, [(len(run), f"{run}, me@example.org") for run in runs]
    )
    actual = collect_sorted_tuples(
        summarise_spans(docs, find_spans(docs)), "doc_id", "spans"
    )
    assert actual == sorted(
        (len(run), f"email:{len(run) + 2}:{len(run) + 16}") for run in runs
    )


def test_weak_supervision_redacts_pii_without_false_positives(spark):
    pii_cases = {
        "Ask Maria Exampleton today": "Ask [NAME] today",
        "signed: Qwer Tyuiop": "signed: [NAME]",
        "she lives at 12 Fictional Street, alone": "she lives at [ADDRESS], alone",
        "call me at 030 555 0199.": "call me at [LOCAL_PHONE].",
        "SSN 219-09-9999": "SSN [NATIONAL_ID]",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        "born on 1980-02-29": "born on [BIRTH_DATE]",
        'api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'api_key = "[SECRET]"',
        "me [at] example [dot] org": "[MASKED_EMAIL]",
        "🙂 +1 (212) 555-0100 or +411111111117!": "🙂 [PHONE] or [PHONE]!",
    }
    non_pii_texts = [
        "the Apache License applies",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "published 1980-02-29",
        "pay DE00 3704 0044 0532 0130 00 soon",
        "4111 1111 1111 1112 and 1.2.3.256",
    ]
    rng = random.Random(8)
    non_pii_texts += [
        f"{generate_text(rng, 3)} {generate_text(rng, 2).title()} {generate_text(rng, 3)}"
        for _ in range(2000)
    ]
    docs = make_documents_df(spark, enumerate([*pii_cases, *non_pii_texts]))
    redacted = collect_sorted_tuples(redact(docs, find_spans(docs)), "doc_id", "text")
    assert redacted == list(enumerate([*pii_cases.values(), *non_pii_texts]))


def test_redaction_keeps_every_row_and_column(spark):
    rows = [(1, "a@b.c!", "en", "s", 6)] * 2
    rows += [(1, "x a@b.c"), (None, "1.2.3.4"), (2, None), (3, "")]
    docs = make_documents_df(spark, rows)
    redacted = redact(docs, find_spans(docs))
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_tuples(redacted, "doc_id", "text", "n_chars") == [
        *[(1, "[EMAIL]!", 8)] * 2,
        (1, "x [EMAIL]", 9),
        (2, None, None),
        (3, "", None),
        (None, "[IP]", 4),
    ]


def test_fully_redacts_text_with_many_spans(spark):
    docs = make_documents_df(spark, [(1, "\ufeffé a@b.co" * 50_000)])
    assert collect_sorted_tuples(redact(docs, find_spans(docs)), "text") == [
        ("\ufeffé [EMAIL]" * 50_000,)
    ]


def test_query_plans_contain_no_python_operators(spark, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "concat('a@b.c', id) AS text")
    label_candidates(docs).explain()
    redact(docs, find_spans(docs)).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_recovers_reliabilities_and_classifies_rows_without_votes(spark):
    rng = np.random.default_rng(9)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], 20_000)
    votes = labels[:, None] * np.where(
        rng.random((len(labels), 4)) < true_reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.6
    rows = [(label, list(row), [f"looks {label}"]) for label, row in zip(labels, votes)]
    votes_df = make_df(
        spark, "label int, votes array<int>, features array<string>", rows
    )

    reliabilities = estimate_reliabilities(votes_df, 4)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    abstained_df = votes_df.where("votes = array(0, 0, 0, 0)")
    predictions = abstained_df.select(
        "label", train_classifier(votes_df, reliabilities).probability() > 0.5
    )
    assert set(collect_sorted_tuples(predictions)) == {(-1, False), (1, True)}
