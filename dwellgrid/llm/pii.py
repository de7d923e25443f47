"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regex patterns generate candidates. Regex, gazetteer and context labelers vote on them, EM estimates
each labeler's reliability, and a classifier trained on the weighted votes makes the final
prediction. Well-formed email addresses, IP addresses, card numbers and phone numbers are base
spans, which are kept regardless of the prediction.
"""

import codecs

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.llm.corpus import row_key
from dwellgrid.llm.pii_labelers import (
    BASE_KINDS,
    LABELERS,
    VOTED_KINDS,
    candidate_features,
    is_well_formed,
    labeler_votes,
)
from dwellgrid.llm.weak_supervision import estimate_reliabilities, train_classifier
from dwellgrid.sources.scratch import materialise

CONTEXT_CHARS = 40

_KINDS = (*BASE_KINDS, *VOTED_KINDS)


def find_spans(documents: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Find the PII spans in the full text of each document.

    Each row has the document's ``key``, the ``kind``, ``start`` and exclusive ``end`` in code
    points, ``is_base`` and the classifier's ``probability``. Non-base spans contained in another
    span are dropped. Null and empty texts have no spans. The key combines ``doc_id`` with a hash of
    the text, so documents with null or duplicate ids stay separate, while spans from duplicate rows
    are deduplicated.
    """
    candidates = materialise(label_candidates(documents))
    classifier = train_classifier(
        candidates, estimate_reliabilities(candidates, len(LABELERS))
    )
    scored = candidates.withColumn("probability", classifier.probability())
    is_predicted = (F.col("kind_no") >= len(BASE_KINDS)) & (
        F.col("probability") >= min_probability
    )

    span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind_no")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = scored.filter(F.col("is_base") | is_predicted).withColumn(
        "reach", F.nvl(prev_max_end, F.lit(0))
    )
    return spans.filter("is_base OR end > reach").drop("votes", "features")


def label_candidates(documents: DataFrame) -> DataFrame:
    """Extract the leftmost non-overlapping matches per kind, with ``votes`` and ``features``."""
    prefilters = {kind.clue: f"clue_{kind_no}" for kind_no, kind in enumerate(_KINDS)}
    text = F.col("text").cast("string")
    texts = documents.select(
        row_key(),
        text.alias("text"),
        *(text.rlike(pattern).alias(name) for pattern, name in prefilters.items()),
    )
    matches = (
        F.when(
            F.col(prefilters[kind.clue]),
            F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        )
        for kind in _KINDS
    )
    kind_matches = F.posexplode(F.array(*matches)).alias("kind_no", "values")
    by_kind = texts.select("key", "text", kind_matches)

    # The gaps between matches provide context and, through a running sum of lengths, offsets.
    gaps = F.split("text", F.lit([kind.pattern for kind in _KINDS])[F.col("kind_no")])
    with_gaps = by_kind.filter(F.size("values") > 0).select(
        "key", "kind_no", "values", gaps.alias("gaps")
    )
    exploded = with_gaps.select("*", F.posexplode("values").alias("number", "value"))
    gap = F.col("gaps")[F.col("number")]
    with_context = exploded.select(
        *("key", "kind_no", "number", "value"),
        (F.length(gap) + F.length("value")).alias("advance"),
        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.col("gaps")[F.col("number") + 1], F.lit(CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("key", "kind_no").orderBy("number"))
    kind = F.lit([kind.name for kind in _KINDS])[F.col("kind_no")]
    candidates = (
        with_context.repartition("key")
        .distinct()
        .withColumns({"end": end, "kind": kind})
    )
    annotations = F.struct(
        ((F.col("kind_no") < len(BASE_KINDS)) & is_well_formed()).alias("is_base"),
        labeler_votes().alias("votes"),
        candidate_features().alias("features"),
    )
    # A lambda makes Spark interpret the labelers; codegen costs far more than evaluating them.
    interpreted = F.transform(F.array("kind"), lambda _: annotations)
    start = (F.col("end") - F.length("value")).alias("start")
    return candidates.select(
        "key", "kind_no", "kind", start, "end", F.inline(interpreted)
    )


def summarise_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document row's base span counts by kind, base span digest and full span list.

    Spans are formatted as ``kind:start:end``, sorted by start and then kind, and comma-separated.
    """
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", "is_base", label))
    )
    spans_by_key = spans.groupBy("key").agg(sorted_spans.alias("spans"))
    all_spans = F.coalesce("spans", F.array())
    base_spans = F.filter(all_spans, lambda span: span["is_base"])

    def count_spans(kind_no: int) -> Column:
        return F.size(
            F.filter(base_spans, lambda span: span["kind_no"] == kind_no)
        ).cast("long")

    return (
        documents.select(row_key())
        .join(spans_by_key, "key", "left")
        .select(
            "key.doc_id",
            *(
                count_spans(kind_no).alias(f"n_{kind.name}")
                for kind_no, kind in enumerate(BASE_KINDS)
            ),
            F.sha2(F.concat_ws(",", base_spans["label"]), 256).alias("base_sha256"),
            F.concat_ws(",", all_spans["label"]).alias("spans"),
        )
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans share one placeholder, and null texts stay
    null. If an ``n_chars`` column exists, it is recomputed for redacted texts.
    """
    placeholder = F.when(
        F.expr("start >= reach"), F.format_string("[%s]", F.upper("kind"))
    ).alias("mark")
    redactions = (
        spans.filter("end > reach")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("reach", "start", placeholder))).alias(
                "cuts"
            ),
            F.max("end").alias("last_end"),
        )
    )
    text = F.col("row.text")

    def apply_redactions(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), utf32_slice), "UTF-32")

        parts = F.transform(
            "cuts", lambda x: F.concat(slice_text(x["reach"], x["start"]), x["mark"])
        )
        return F.concat_ws("", parts, slice_text(F.col("last_end"), F.length(text)))

    # Encode once as fixed-width UTF-32 so that each slice does not have to rescan the text.
    redacted = F.transform(F.array(F.encode(text, "UTF-32")), apply_redactions)[0]
    # Redactions grow with the corpus, so never broadcast them; a hash join avoids sorting texts.
    rows = documents.select(row_key(), F.struct("*").alias("row"))
    rows = rows.join(redactions.hint("shuffle_hash"), "key", "left")
    rows = rows.select(
        "row", F.when(F.col("cuts").isNotNull(), redacted).alias("redacted")
    )
    row = F.col("row").withField("text", F.coalesce("redacted", text))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.coalesce(F.length("redacted"), "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")
