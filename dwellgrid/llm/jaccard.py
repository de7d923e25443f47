"""Exact Jaccard similarity self-join on word shingle sets using vertical partitioning.

The global shingle ordering is partitioned into fragments, which split every set into segments. The
overlap of two sets is computed per fragment and then summed (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", 2017).

Prefix and positional filters limit verification to pairs that could meet the threshold: those that
share one of their rarest shingles at an early enough position in both sets. Identical sets are
deduplicated before the join and represented by their minimum ``doc_id``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dwellgrid.llm.batches import arrow_schema
from dwellgrid.llm.components import label_components
from dwellgrid.llm.shingle_order import EncodedSet, map_encoded_sets
from dwellgrid.llm.shingles import mix64
from dwellgrid.operators.partitioning import salted_join
from dwellgrid.sources.scratch import materialise

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Codes are frequency ranks, so by Zipf's law these pivots roughly balance load across fragments.
FRAGMENT_PIVOTS = tuple(8**power for power in range(3, 14))
MEMBERS_PER_SALT = 100

_PARITY_WORDS = 8
_SET_SCHEMA = (
    "doc_id long, n_shingles long, n_private long, digest binary, parity array<long>, "
    "segments array<array<long>>"
)


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle
    becomes a single shingle. A text that is null or has no words has an empty set and never
    matches. Rows with the same ``doc_id`` form one document with the union of their shingles. Rows
    with a null ``doc_id`` are dropped, other columns are ignored, and texts are never truncated.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_similarity: float = MIN_SIMILARITY,
    ):
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        self._threshold = threshold = Fraction(min_similarity).limit_denominator(10**6)
        self._doc_ids = documents.select(F.col("doc_id").cast("long")).dropna()
        schema = arrow_schema(_SET_SCHEMA)

        def build_table(sets: Iterator[EncodedSet]) -> pa.Table:
            return pa.Table.from_pylist(
                [_build_set_row(*encoded, threshold) for encoded in sets], schema
            )

        all_sets = materialise(
            map_encoded_sets(documents, shingle_words, build_table, _SET_SCHEMA)
        )
        eligible = all_sets.filter("digest IS NOT NULL")
        min_id_row = F.min_by(F.struct("*"), "doc_id").alias("first")
        self._sets = materialise(
            eligible.groupBy("digest").agg(min_id_row).select("first.*")
        )
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        self._copies = eligible.join(representatives, "digest").select(
            "doc_id", "representative"
        )
        self._sizes = all_sets.select("doc_id", "n_shingles")

    def membership(self) -> DataFrame:
        """Return each ``doc_id``, ``n_shingles`` and the ``representative`` of identical sets."""
        return self._for_every_document(self._copies)

    def links(self) -> DataFrame:
        """Return all edges (``src`` < ``dst``) between representatives, with ``similarity``."""
        entries = self._prefix_entries().withColumn("label", F.col("doc_id"))
        return self._verify(self._pairs_across_labels(entries))

    def groups(self) -> DataFrame:
        """Return each ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

        A cluster of near-duplicates has far more edges than are needed to connect it, so sets that
        share a prefix shingle are first compared with their hub (the most central set). All
        remaining pairs are then compared, except those already in the same connected component,
        which cannot change the result.
        """
        spokes = self._spokes()
        hub_pairs = spokes.select(
            F.struct("*").alias("one"), F.col("hub").alias("other")
        )
        star_labels = label_components(self._verify(self._early_enough(hub_pairs)))

        remaining = _join_labels(
            spokes.filter("n_members > 2"), "doc_id", star_labels
        ).drop("hub", "n_members")
        cross_edges = self._verify(self._pairs_across_labels(remaining))
        for side in ("src", "dst"):
            cross_edges = (
                _join_labels(cross_edges, side, star_labels)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        merged_labels = label_components(cross_edges)

        members = _join_labels(
            self._copies, "representative", star_labels
        ).withColumnRenamed("label", "star")
        members = materialise(
            _join_labels(members, "star", merged_labels).select("doc_id", "label")
        )
        component_ids = members.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        return self._for_every_document(
            members.join(materialise(component_ids), "label").drop("label")
        )

    def _for_every_document(self, assignments: DataFrame) -> DataFrame:
        """Return every document with its shingle count and assigned id, defaulting to its own."""
        _, id_col = assignments.columns
        combined = self._doc_ids.unionByName(self._sizes, True).unionByName(
            assignments, True
        )
        return combined.groupBy("doc_id").agg(
            F.coalesce(F.max("n_shingles"), F.lit(0)).alias("n_shingles"),
            F.coalesce(F.max(id_col), "doc_id").alias(id_col),
        )

    def _prefix_entries(self) -> DataFrame:
        """Return the shared shingles in each set's rarest-first prefix.

        Any similar set must contain at least one of them.
        """
        size = F.col("n_shingles")
        max_distance = 1 - self._threshold
        max_missing = F.expr(
            f"n_shingles * {max_distance.numerator} DIV {max_distance.denominator}"
        )
        prefix = F.slice(
            F.reverse(F.flatten("segments")), 1, max_missing + 1 - F.col("n_private")
        )
        entries = self._sets.select("doc_id", size, "n_private", F.posexplode(prefix))
        position = (F.col("n_private") + F.col("pos")).alias("position")
        return entries.select(F.col("col").alias("code"), position, "doc_id", size)

    def _spokes(self) -> DataFrame:
        """Return the non-hub prefix entries that could match, each with its shingle's ``hub``."""
        entries = self._prefix_entries()
        size = F.col("n_shingles")
        hubs = entries.groupBy("code").agg(
            F.min(F.struct("position", "doc_id", size)).alias("hub"),
            F.min(size).alias("least_size"),
            F.count("*").alias("n_members"),
        )
        # Materialise aggregates before joining them back so that Spark can split skewed keys.
        spokes = entries.join(materialise(hubs.filter("n_members > 1")), "code")
        is_candidate = self._is_enough(
            size - F.col("position"), size + F.col("least_size")
        )
        spokes = spokes.filter(is_candidate).filter("doc_id != hub.doc_id")
        return materialise(spokes.drop("least_size"))

    def _pairs_across_labels(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs of sets that share a prefix shingle but differ in ``label``.

        For each shingle, sets with the most frequent label are never joined with each other.
        """
        label_counts = entries.groupBy("code", "label").agg(F.count("*").alias("n"))
        top_label = F.max(F.struct("n", "label"))["label"].alias("commonest")
        code_stats = label_counts.groupBy("code").agg(
            top_label, F.count("*").alias("n_labels")
        )
        members = entries.join(
            materialise(code_stats.filter("n_labels > 1").drop("n_labels")), "code"
        )
        members = materialise(
            members.join(self._sets.select("doc_id", "parity"), "doc_id")
        )
        all_members = members.select("code", F.struct("*").alias("one"))
        minority_members = members.filter("label != commonest").select(
            "code", F.struct("*").alias("other")
        )
        pairs = salted_join(all_members, minority_members, ["code"], MEMBERS_PER_SALT)
        pairs = pairs.filter("one.label = one.commonest OR one.label < other.label")

        # Each differing parity bit implies at least one shingle in the symmetric difference.
        hamming_distance = sum(
            F.bit_count(F.col("one.parity")[i].bitwiseXOR(F.col("other.parity")[i]))
            for i in range(_PARITY_WORDS)
        )
        size_sum = F.col("one.n_shingles") + F.col("other.n_shingles")
        max_overlap = F.shiftright(size_sum - hamming_distance, 1)
        return self._early_enough(pairs.filter(self._is_enough(max_overlap, size_sum)))

    def _early_enough(self, pairs: DataFrame) -> DataFrame:
        """Apply the positional filter and deduplicate the pairs.

        Both sets must have enough shingles from the shared one onwards to meet the threshold.
        """
        sides = (F.col("one"), F.col("other"))
        max_overlap = F.least(
            *(side["n_shingles"] - side["position"] for side in sides)
        )
        size_sum = sides[0]["n_shingles"] + sides[1]["n_shingles"]
        ids = [side["doc_id"] for side in sides]
        candidates = pairs.filter(self._is_enough(max_overlap, size_sum))
        columns = (F.least(*ids), F.greatest(*ids), size_sum)
        return candidates.select(*columns).toDF("src", "dst", "both_sizes").distinct()

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        segments = self._sets.select(
            "doc_id", F.posexplode("segments").alias("fragment", "codes")
        )
        segments = segments.filter(F.size("codes") > 0).hint("merge")
        fragments = F.lit(list(range(len(FRAGMENT_PIVOTS) + 1)))
        pairs = candidates.withColumn("fragment", F.explode(fragments))
        for side in ("src", "dst"):
            pairs = pairs.join(
                segments.toDF(side, "fragment", f"{side}_codes"), [side, "fragment"]
            )
        partial_overlap = F.size(F.array_intersect("src_codes", "dst_codes"))
        by_pair = pairs.groupBy("src", "dst", "both_sizes")
        overlaps = by_pair.agg(F.sum(partial_overlap).alias("overlap"))
        matches = overlaps.filter(
            self._is_enough(F.col("overlap"), F.col("both_sizes"))
        )
        return matches.selectExpr(
            "src", "dst", "overlap / (both_sizes - overlap) AS similarity"
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        threshold = self._threshold
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns.

    If several rows have that id, keep the one whose text sorts first. Rows with a null id are
    always kept.
    """
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    keyed_rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    ranked = keyed_rows.join(canonical_ids, "doc_id", "left_semi").withColumn(
        "place", rank
    )
    return (
        ranked.filter("place = 1")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def _build_set_row(
    doc_id: int, n_shingles: int, codes: np.ndarray, threshold: Fraction
) -> dict:
    """Build a set's row, with only the id and counts if it has too few shared shingles to match."""
    row = {
        "doc_id": doc_id,
        "n_shingles": n_shingles,
        "n_private": n_shingles - len(codes),
    }
    if len(codes) * threshold.denominator < n_shingles * threshold.numerator:
        return row
    # Generate placeholder codes for the shingles unique to this document.
    private_codes = mix64(np.full(row["n_private"], doc_id)) + np.arange(
        row["n_private"], dtype="u8"
    )
    hashes = np.concatenate([mix64(codes), ~mix64(private_codes)])
    slots = (hashes % (64 * _PARITY_WORDS)).astype(int)
    return row | {
        "digest": xxh3_128_digest(hashes),
        "parity": np.packbits(
            np.bincount(slots, minlength=64 * _PARITY_WORDS) % 2
        ).view(np.int64),
        "segments": np.split(codes, codes.searchsorted(FRAGMENT_PIVOTS)),
    }


def _join_labels(df: DataFrame, join_key: str, labels: DataFrame) -> DataFrame:
    """Left join ``labels`` on ``join_key``, defaulting ``label`` to the key's value."""
    labelled = df.join(labels.toDF(join_key, "label"), join_key, "left")
    return labelled.withColumn("label", F.coalesce("label", join_key))
