"""Example-based and round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellgrid.llm.chat import (
    PART_TYPE,
    audit_conversations,
    format_conversations,
    parse_markdown_parts,
)
from dwellgrid.llm.chat_template import CONTROL_STRINGS, escape, unescape
from tests.building import make_df
from tests.comparing import collect_dicts, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<|>[]&#;/\n🙂",
    "60",
    "&#60;",
    "<|image_1|>",
    "![a](b.mp3)",
    "![](",
]


def format_texts(spark, rows, **options):
    conflicting_columns = dict.fromkeys(
        ["turn_block", "segment_no", "n_tokens"], F.lit("extra")
    )
    turns = (
        make_df(spark, f"{TURNS_SCHEMA}, text string", rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )
    parsed_turns = turns.withColumn("parts", parse_markdown_parts(F.col("text")))
    return format_conversations(parsed_turns, **options)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_escape_removes_control_strings_and_round_trips(text):
    assert unescape(escape(text)) == text
    assert not any(
        marker in escape(text) for marker in CONTROL_STRINGS if marker != "&#"
    )


def test_attachments_become_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "text", "text": "a</"},
        {"type": None, "text": "s>"},
        {"type": "image", "reference": "big.png", "width": 2688, "height": 100},
        {"type": "audio", "reference": "hello.wav", "seconds": 1.5},
        None,
        {"type": "document", "reference": "form.pdf", "pages": 2},
    ]
    answer = [{"type": "image", "width": -1}, {"type": "video", "reference": "clip"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (2, 0, "user", None)]
    turns = make_df(spark, f"{TURNS_SCHEMA}, parts array<{PART_TYPE}>", rows)
    multimodal, empty = collect_dicts(format_conversations(turns).orderBy("conv_id"))

    assert multimodal["text"] == (
        "<|user|>\na&#60;/s><|image_1|><|audio_2|><|document_3|></s>\n"
        "<|assistant|>\n<|image_4|><|document_5|></s>\n"
    )
    assert [
        (x["reference"], x["start"], x["n_tokens"]) for x in multimodal["attachments"]
    ] == [
        ("big.png", 18, 48 * 2),
        ("hello.wav", 29, 38),
        ("form.pdf", 40, 512),
        (None, 73, 16 * 16),
        ("clip", 84, 256),
    ]
    assert multimodal["loss_spans"] == [{"start": 73, "end": 98}]
    assert 0 < multimodal["n_tokens"] - 1158 - 2 * empty["n_tokens"] <= len("a&#60;/s>")
    assert empty["text"] == "<|user|>\n</s>\n"


def test_conversations_round_trip_even_when_split_into_segments(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "a|>\n</s>"]
    turn_counts = {None: 3, 1: 1, 2: 9, 3: 700}
    rows = [
        (
            conv_id,
            turn - 5,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))),
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    rows += [
        (4, 0, "assistant", None),
        (4, 1, "assistant", "b" * 500_000),
        (4, 1, "user", "a"),
    ]
    rows += [(4, 1, "user", "a"), (4, 1, "user", "b"), (4, None, "assistant", "last")]
    segments = format_texts(spark, rng.sample(rows, len(rows)), segment_chars=2000)
    assert (
        segments.filter("conv_id = 2").count()
        == 1
        < segments.filter("conv_id = 3").count()
    )

    audits = collect_dicts(audit_conversations(segments))
    assert len(audits) == 5
    for audit in audits:
        turns = [
            (role or "", text or "")
            for key, _, role, text in rows
            if key == audit["conv_id"]
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert audit["n_turns"] == len(turns)
        assert audit["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (audit["loss_chars"], audit["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_is_whole_is_true_only_for_single_segment_conversations(spark):
    turn_ids = {1: [0, 255], 2: [0, 256], 3: [0, None], 4: [300, 600], None: [1, 999]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_ids.items()
        for turn in turns
    ]
    rows += [(5, 0, "user", "long" * 50), (5, 1, "user", "hi")]
    segments = format_texts(spark, rows, segment_chars=100)
    assert collect_sorted_tuples(segments.filter("is_whole"), "conv_id", "n_turns") == [
        (1, 2)
    ]
    assert (
        collect_sorted_tuples(segments.filter("NOT is_whole"), "n_turns") == [(1,)] * 10
    )
    assert collect_sorted_tuples(audit_conversations(segments), "n_turns") == [(2,)] * 6


def test_markdown_embed_type_is_inferred_from_file_extension(spark):
    formatted = format_texts(
        spark, [(1, 0, "user", "see ![cat](c.png)![](a.MP3) and ![x](d.pdf)")]
    )
    expected = "<|user|>\nsee <|image_1|><|audio_2|> and <|document_3|></s>\n"
    assert collect_sorted_tuples(formatted, "text") == [(expected,)]
    assert collect_sorted_tuples(audit_conversations(formatted), "formatted_chars") == [
        (len(expected),)
    ]
