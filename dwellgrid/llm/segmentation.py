"""Sample distinct SentencePiece segmentations of each text for subword regularisation.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them
without replacement. A* search finds those k without enumerating the rest: noise is sampled
top-down, so the maximum perturbed value in each branch is known (Maddison, Tarlow and Minka,
"A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dwellgrid.llm.batches import (
    MIB,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from dwellgrid.llm.corpus import select_text_columns
from dwellgrid.llm.lattice import Lattice, Trie, build_trie
from dwellgrid.llm.pieces import (
    Vocabulary,
    decode,
    read_model,
    pretokenise,
    parse_vocabulary,
)

SAMPLE_SCHEMA = (
    "doc_id long, sample_no int, ids array<int>, log_prob double, inclusion_score double, "
    "round_trip boolean"
)
_BLOCK_BYTES = 2 * MIB


def sample_segmentations(
    documents: DataFrame,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Sample up to ``n_samples`` distinct segmentations of each text, one per output row.

    ``sample_no`` is the 1-based sampling order. ``log_prob`` is the natural logarithm of the
    segmentation's probability; a lower ``alpha`` flattens the distribution. ``inclusion_score`` is
    the log inclusion probability, for importance weighting. ``round_trip`` indicates whether the
    ``ids`` decode back to the text.

    Random draws depend only on ``seed`` and ``doc_id``, so reruns, task retries and duplicate rows
    produce the same samples; a null id is treated like any other key. A text with fewer than
    ``n_samples`` segmentations yields all of them, with an inclusion score of 0. A null or empty
    text yields one sample with no ids. Texts are never truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be at least 1")
    vocabulary = parse_vocabulary(read_model(model_path))
    tables = (tuple(vocabulary), tuple(build_trie(vocabulary)))
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(tables)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_fields, trie_fields = broadcast_tables.value
        for block in split_text_batches(batches, _BLOCK_BYTES):
            yield _sample_block(
                block, Vocabulary(*vocab_fields), Trie(*trie_fields), n_samples, alpha
            )

    row_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("row_seed")
    return select_text_columns(documents, row_seed).mapInArrow(
        sample_batches, SAMPLE_SCHEMA
    )


def encode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode ``text`` into ``ids`` with the model's deterministic segmentation, as for evaluation.

    All other columns are preserved. A null or empty text yields an empty array.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for texts in batches:
            encoded = (
                np.array(processor.encode(text.as_py() or ""), np.int32)
                for text in texts
            )
            yield pa.array(encoded, pa.list_(pa.int32()))

    return df.withColumn("ids", encode_texts("text"))


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's piece ``ids`` into ``text``, preserving all other columns.

    Null ``ids`` yield a null text. Control pieces, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        tuple(parse_vocabulary(read_model(model_path)))
    )

    @F.arrow_udf("string")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*broadcast_vocab.value)
        ids = sequences.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(vocabulary.surfaces))
        offsets = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        decoded = decode(
            vocabulary, lengths_to_offsets(is_known)[offsets], ids[is_known]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded], pa.string()
        )

    return df.withColumn("text", F.when(F.col("ids").isNotNull(), decode_ids("ids")))


@dataclass(order=True)
class _SearchBranch:
    """The segmentations that start with ``prefix`` and whose next edge is not in ``spent``."""

    negated_value: float
    prefix: np.ndarray = field(compare=False)
    spent: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """A* search over the segmentations of a single text.

    A branch's best segmentation has the same perturbed value as the branch and is an ordinary
    random walk through it. Each branch popped from the priority queue therefore yields a complete
    sample, and branches that diverge from its path are queued with Gumbel values truncated at the
    sample's value.
    """

    def __init__(self, lattice: Lattice, seed: int, n_samples: int):
        self.random = np.random.default_rng(seed % 2**64)
        self.samples: list[tuple[np.ndarray, float]] = []
        self._lattice = lattice
        self._n_samples = n_samples
        self._agenda = [_SearchBranch(-self.random.gumbel(), np.empty(0, np.int32), ())]

    def dive(self, sampled_edges: np.ndarray) -> None:
        """Draw the next sample, if any; ``sampled_edges`` holds a new path through each word."""
        if not self._agenda:
            return
        branch = heapq.heappop(self._agenda)
        deviation, remaining_prob = self._turn_off(branch.spent)
        head = np.concatenate([branch.prefix, deviation])
        tail = sampled_edges[self._lattice.lengths.take(head).sum() :]
        path = np.concatenate([head, tail.compress(tail >= 0)])

        edge_log_probs = self._lattice.log_shares.take(path)
        log_probs = edge_log_probs.cumsum(dtype=np.float64)
        self.samples.append((path, log_probs[-1] if len(path) else 0.0))

        prefix_len = len(branch.prefix)
        deviation_probs = -np.expm1(edge_log_probs[prefix_len:])
        if branch.spent:
            deviation_probs[0] = remaining_prob
        exp_noise = self.random.standard_exponential(len(deviation_probs))
        gumbels = (log_probs - edge_log_probs)[prefix_len:] + np.log(
            deviation_probs / exp_noise
        )
        # Queue only the top branches; the rest can neither be sampled nor set the threshold.
        for _ in range(min(self._n_samples + 1 - len(self.samples), len(gumbels))):
            step = gumbels.argmax()
            if gumbels[step] == -math.inf:
                break
            excluded = (*(() if step else branch.spent), path[prefix_len + step])
            priority = np.logaddexp(branch.negated_value, -gumbels[step])
            heapq.heappush(
                self._agenda,
                _SearchBranch(priority, path[: prefix_len + step], excluded),
            )
            gumbels[step] = -math.inf

    def inclusion_score(self, log_prob: float) -> float:
        """Return the log probability that a perturbed value exceeds the best unsampled one."""
        if not self._agenda:
            return 0.0
        margin = log_prob + self._agenda[0].negated_value
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _turn_off(self, excluded: tuple[int, ...]) -> tuple[np.ndarray, float]:
        """Sample a path to the end of the word whose first edge is not in ``excluded``.

        Return the path and the total probability of the remaining allowed first edges.
        """
        if not excluded:
            return np.empty(0, np.int32), 0.0
        lattice = self._lattice
        allowed = [
            e
            for e in lattice.edges_from(lattice.source_of(excluded[0]))
            if e not in excluded
        ]
        path = [self._choose(allowed)]
        while (node := lattice.targets[path[-1]]) >= lattice.n_words:
            path.append(self._choose(lattice.edges_from(node)))
        return np.array(path, np.int32), sum(
            lattice.shares[e] for e in allowed if e != path[0]
        )

    def _choose(self, edges: list[int] | range) -> int:
        return max(
            edges,
            key=lambda edge: self._lattice.log_shares[edge] + self.random.gumbel(),
        )


def _sample_block(
    block: pa.RecordBatch,
    vocabulary: Vocabulary,
    trie: Trie,
    n_samples: int,
    alpha: float,
) -> pa.RecordBatch:
    words = pretokenise(block["text"])
    lattice = Lattice(words.distinct, vocabulary, trie, alpha)
    searches = [
        _AStarSearch(lattice, seed, n_samples) for seed in block["row_seed"].to_pylist()
    ]
    byte_offsets = words.word_offsets[words.text_offsets].tolist()
    spans = list(zip(searches, byte_offsets, byte_offsets[1:]))
    start_nodes = lattice.starts[words.places]
    draws = np.empty(byte_offsets[-1], np.float32)
    with np.errstate(divide="ignore"):
        for _ in range(n_samples):
            for search, start, end in spans:
                search.random.random(dtype=np.float32, out=draws[start:end])
            sampled_edges = lattice.draw_paths(
                start_nodes, words.word_offsets[:-1], draws
            )
            for search, start, end in spans:
                search.dive(sampled_edges[start:end])

    row_indices, sample_numbers, paths, log_probs, inclusion_scores = zip(
        *(
            (row_index, sample_no, path, log_prob, search.inclusion_score(log_prob))
            for row_index, search in enumerate(searches)
            for sample_no, (path, log_prob) in enumerate(search.samples, 1)
        )
    )
    source_rows = block.take(list(row_indices))
    offsets = lengths_to_offsets(list(map(len, paths)))
    ids = lattice.pieces.take(np.concatenate(paths))
    texts = source_rows["text"].cast(pa.binary()).fill_null(b"")
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"],
            "sample_no": pa.array(sample_numbers, pa.int32()),
            "ids": to_list_array(offsets, ids),
            "log_prob": pa.array(log_probs, pa.float64()),
            "inclusion_score": pa.array(inclusion_scores, pa.float64()),
            "round_trip": pc.equal(decode(vocabulary, offsets, ids), texts),
        }
    )
