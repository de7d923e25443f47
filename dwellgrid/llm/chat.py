"""Format multimodal conversations for training and audit the formatted output."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dwellgrid.llm.batches import MIB, arrow_schema
from dwellgrid.llm.chat_template import (
    Flattener,
    TokenCosts,
    parse_turns,
    part_from,
    restore_markdown,
)
from dwellgrid.llm.pieces import read_model

PART_TYPE = (
    "struct<type: string, text: string, reference: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
SEGMENT_SCHEMA = (
    "conv_id long, turn_block long, segment_no long, is_whole boolean, n_turns long, text string, "
    "n_tokens long, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, reference: string, caption: string, "
    "start: long, n_tokens: long>>"
)
TURNS_PER_BLOCK = 256
SEGMENT_CHARS = MIB
TRAINED_ROLE = "assistant"

_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, n_tokens long"
)
_EMBED_PATTERN = r"!\[([^\[\]\n]*+)\]\(([^()\s]++)\)"
# File extensions of non-image Markdown embeds, by attachment type.
_FILE_EXTENSIONS = {
    "audio": "flac|m4a|mp3|ogg|opus|wav",
    "document": "docx?|epub|odt|pdf|pptx?",
}


def parse_markdown_parts(text: Column) -> Column:
    """Parse text into typed parts, turning each ``![caption](reference)`` into an attachment."""

    def make_part(kind: Column, content: Column, reference: Column) -> Column:
        return F.struct(kind, content, reference, *[F.lit(None)] * 4).cast(PART_TYPE)

    def to_parts(preceding_text: Column, embed: Column) -> Column:
        caption, reference = (
            F.regexp_extract(embed, _EMBED_PATTERN, group) for group in (1, 2)
        )
        kinds = (
            F.when(reference.rlike(rf"(?i)\.({x})$"), kind)
            for kind, x in _FILE_EXTENSIONS.items()
        )
        attachment = make_part(F.coalesce(*kinds, F.lit("image")), caption, reference)
        text_part = make_part(F.lit("text"), preceding_text, F.lit(None))
        return F.when(embed.isNull(), F.array(text_part)).otherwise(
            F.array(text_part, attachment)
        )

    embeds = F.regexp_extract_all(text, F.lit(_EMBED_PATTERN), 0)
    return F.flatten(F.zip_with(F.split(text, _EMBED_PATTERN), embeds, to_parts))


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    model_path: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into training texts.

    See ``PART_TYPE`` and ``SEGMENT_SCHEMA``. Offsets are in code points. The loss spans cover the
    content of assistant turns. ``n_tokens`` counts the text's SentencePiece tokens plus the tokens
    each placeholder expands to.

    A typical conversation produces one row, flagged ``is_whole``. Very large ones are partitioned
    by ``turn_block``, the turn number divided by ``TURNS_PER_BLOCK``, and split at the next turn
    boundary after ``segment_chars``. Concatenating the segments in order gives the full text.

    Ties on turn number are broken by role and then content, null turn numbers sort last, and
    duplicate rows are kept as separate turns. A null role or content is treated as empty, rows with
    a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    broadcast_model = turns.sparkSession.sparkContext.broadcast(read_model(model_path))

    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for (conv_id, block), group in groupby(
            rows, itemgetter("conv_id", "turn_block")
        ):
            segments = _iter_segments(
                group, lambda x: len(processor.encode(x)), costs, segment_chars
            )
            for segment_no, (segment, is_whole) in enumerate(segments):
                fields = ("n_turns", "text", "n_tokens", "loss_spans", "attachments")
                key = {
                    "conv_id": conv_id,
                    "turn_block": block,
                    "segment_no": segment_no,
                }
                yield key | {"is_whole": is_whole} | {
                    x: getattr(segment, x) for x in fields
                }

    typed = turns.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn DIV {TURNS_PER_BLOCK}").alias("turn_block"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.col("parts").cast(f"array<{PART_TYPE}>"),
    )
    # Add a marker row with a null role to block 0 of each conversation that has other blocks.
    markers = typed.filter("turn_block IS DISTINCT FROM 0").select("conv_id").distinct()
    rows = typed.unionByName(
        markers.withColumn("turn_block", F.lit(0)), allowMissingColumns=True
    )
    ordered = rows.repartition("conv_id", "turn_block").sortWithinPartitions(
        typed.columns
    )
    return _map_partitions(ordered, format_partition, SEGMENT_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse the formatted training texts and compute counts and checksums per conversation.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.

    Conversations flagged ``is_whole`` are aggregated map-side. Only the remaining texts are
    shuffled, because segments must be hashed in order. Hashing is incremental to bound memory use.
    """
    partials = _map_partitions(
        segments,
        _audit_single_segment_conversations,
        f"{SEGMENT_SCHEMA}, sums struct<{_AUDIT_SCHEMA}>",
    )
    sort_keys = ("conv_id", F.asc_nulls_last("turn_block"), "segment_no")
    ordered = partials.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return _map_partitions(ordered, _finalise_audits, _AUDIT_SCHEMA)


def _iter_segments(
    turns: Iterable[dict],
    count_tokens: Callable[[str], int],
    costs: TokenCosts,
    max_chars: int,
) -> Iterator[tuple[Flattener, bool]]:
    """Yield each segment of a block and whether it is known to be the whole conversation."""
    segment = Flattener(count_tokens, costs)
    is_whole = True
    for turn in turns:
        is_whole &= turn["turn_block"] == 0 and turn["role"] is not None
        if turn["role"] is None:
            continue
        if segment.n_chars >= max_chars:
            yield segment, False
            segment = Flattener(count_tokens, costs)
            is_whole = False
        parts = map(part_from, turn["parts"] or ())
        segment.add_turn(turn["role"], parts, is_trained=turn["role"] == TRAINED_ROLE)
    if segment.n_turns:
        yield segment, is_whole


def _audit_single_segment_conversations(segments: Iterator[dict]) -> Iterator[dict]:
    for segment in segments:
        key = segment["conv_id"]
        yield (
            {"conv_id": key, "sums": _audit_conversation(key, [segment])}
            if segment["is_whole"]
            else segment
        )


def _finalise_audits(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, audit), segments in groupby(rows, itemgetter("conv_id", "sums")):
        yield audit or _audit_conversation(conv_id, segments)


def _audit_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    metrics = ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens")
    totals = dict.fromkeys(metrics, 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for segment in segments:
        text = segment["text"]
        attachments = segment["attachments"]
        for role, content in parse_turns(text, attachments):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            content = restore_markdown(text[span["start"] : span["end"]], attachments)
            loss_hash.update(content.encode())
            totals["loss_chars"] += len(content)
        totals["formatted_chars"] += len(text)
        totals["n_attachments"] += len(attachments)
        totals["n_tokens"] += segment["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting Arrow batches of bounded size."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            size += 256 + len(row.get("text", ""))
            if size >= 4 * MIB:
                yield pa.RecordBatch.from_pylist(buffer, output_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, output_schema)

    return rows.mapInArrow(process_batches, schema)
