"""Lattice of all possible subword segmentations for a batch of words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from dwellgrid.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_values,
)
from dwellgrid.llm.pieces import Vocabulary


class Trie(NamedTuple):
    """Byte-level trie of the ordinary vocabulary pieces. State 0 is the root.

    ``steps[i]`` encodes the transition into state ``i + 1`` as ``256 * state + byte``.
    ``pieces[i]`` is the id of the piece ending at that state, or -1 if there is none, and
    ``is_character[i]`` indicates whether that piece is a single character.
    """

    steps: np.ndarray
    pieces: np.ndarray
    is_character: np.ndarray


def build_trie(vocabulary: Vocabulary) -> Trie:
    """Build a trie from the vocabulary's ordinary pieces."""
    surfaces = vocabulary.surfaces.to_pylist()
    transitions: dict[int, int] = {}
    terminals = {}
    for piece in np.flatnonzero(vocabulary.is_ordinary).tolist():
        state = 0
        for byte in surfaces[piece]:
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        terminals[state - 1] = piece
    pieces = np.full(len(transitions), -1, np.int32)
    pieces[list(terminals)] = list(terminals.values())
    is_character = np.zeros(len(transitions), bool)
    is_character[list(terminals)] = [
        len(surfaces[piece].decode()) == 1 for piece in terminals.values()
    ]
    return Trie(np.array(list(transitions)), pieces, is_character)


class Lattice:
    """Segmentation graph with a node per byte position in each word and an edge per matching piece.

    A path's weight is the product of its piece probabilities, each raised to the power ``alpha``.
    ``log_shares`` holds each edge's log transition probability: its fraction of the total weight of
    all paths from its source node to the end of the word. The product of the transition
    probabilities along a path is therefore the path's probability.

    Nodes are ordered by distance from the end of the word, so the first ``n_words`` nodes are
    terminal nodes. ``starts`` holds the start node of each word.
    """

    def __init__(
        self, words: pa.BinaryArray, vocabulary: Vocabulary, trie: Trie, alpha: float
    ):
        offsets, data = get_offsets_and_values(words)
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        level_sizes = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]
        level_offsets = lengths_to_offsets(level_sizes)
        distances = np.repeat(np.arange(len(level_sizes)), level_sizes)
        word_ranks = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        positions = offsets[1:][longest_first][word_ranks] - distances

        self.n_words = len(words)
        self.starts = np.empty(len(words), np.int64)
        self.starts[longest_first] = level_offsets[sizes[longest_first]] + np.arange(
            len(words)
        )

        matches = list(
            _iter_piece_matches(data, positions, distances, vocabulary, trie)
        )
        out_degrees = np.zeros(len(positions), np.uint8)
        for _, nodes, _ in matches:
            out_degrees[nodes] += 1
        self.first_edges = lengths_to_offsets(out_degrees)
        self.pieces, self.targets = np.empty((2, self.first_edges[-1]), np.int32)
        self.lengths = np.empty(len(self.pieces), np.uint16)
        # Fill edges in reverse so that the longest (most likely) piece is tried first.
        write_offsets = self.first_edges[1:].copy()
        for length, nodes, pieces in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.pieces[edges], self.lengths[edges] = pieces, length
            self.targets[edges] = (
                level_offsets[distances[nodes] - length] + word_ranks[nodes]
            )
        self.log_shares = self._share_out(
            alpha * vocabulary.log_probs, level_offsets, out_degrees
        )
        self.shares = np.exp(self.log_shares)

    def edges_from(self, node: int) -> range:
        """Return the indices of a node's outgoing edges."""
        return range(self.first_edges[node], self.first_edges[node + 1])

    def source_of(self, edge: int) -> int:
        """Return the source node of an edge."""
        return self.first_edges.searchsorted(np.int64(edge), "right") - 1

    def draw_paths(
        self, nodes: np.ndarray, positions: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Sample a path from each node to the end of its word, vectorised across words.

        ``positions`` holds the nodes' byte offsets in the text, and ``draws`` holds one uniform
        random value per byte. Returns the sampled edge starting at each byte, or -1 if none does.
        """
        sampled_edges = np.full(len(draws), -1, np.int32)
        while len(nodes):
            edges = self.first_edges.take(nodes)
            residuals = draws.take(positions) - self.shares.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals[pending]
            last_edges = self.first_edges.take(nodes[pending] + 1) - 1
            while len(pending):
                edges[pending] = next_edges = np.minimum(edges[pending] + 1, last_edges)
                residuals -= self.shares.take(next_edges)
                remaining = np.flatnonzero((residuals >= 0) & (next_edges < last_edges))
                pending = pending[remaining]
                residuals = residuals[remaining]
                last_edges = last_edges[remaining]
            sampled_edges[positions] = edges
            nodes = self.targets.take(edges)
            active = np.flatnonzero(nodes >= self.n_words)
            nodes = nodes[active]
            positions = positions[active] + self.lengths.take(edges[active])
        return sampled_edges

    def _share_out(
        self,
        log_weights: np.ndarray,
        level_offsets: np.ndarray,
        out_degrees: np.ndarray,
    ):
        """Compute log transition probabilities with a backward pass, one level at a time."""
        log_beta = np.zeros(len(out_degrees))
        edge_log_probs = np.empty(len(self.pieces), np.float32)
        for start, end in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            sources = np.repeat(np.arange(end - start), out_degrees[start:end])
            scores = log_weights.take(self.pieces[edges]) + log_beta.take(
                self.targets[edges]
            )
            shifts = scores[self.first_edges[start:end] - edges.start]
            scores -= shifts[sources]
            log_totals = np.log(np.bincount(sources, np.exp(scores)))
            log_beta[start:end] = shifts + log_totals
            edge_log_probs[edges] = scores - log_totals[sources]
        return edge_log_probs


def _iter_piece_matches(
    data: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
    vocabulary: Vocabulary,
    trie: Trie,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse the trie from all nodes at once, yielding (length, nodes, piece ids) for matches."""
    transitions = pd.Index(trie.steps)
    needs_byte_fallback = distances > 0
    nodes = np.flatnonzero(needs_byte_fallback)
    trie_indices, length = np.full(len(nodes), -1), 0
    while len(nodes):
        trie_indices = transitions.get_indexer(
            256 * (trie_indices + 1) + data[positions[nodes] + length]
        )
        length += 1
        pieces = trie.pieces[trie_indices]
        matched = np.flatnonzero((trie_indices >= 0) & (pieces >= 0))
        yield length, nodes[matched], pieces[matched]
        needs_byte_fallback[
            nodes[matched[trie.is_character[trie_indices[matched]]]]
        ] = False
        active = np.flatnonzero((trie_indices >= 0) & (distances[nodes] > length))
        nodes = nodes[active]
        trie_indices = trie_indices[active]
    nodes = np.flatnonzero(needs_byte_fallback)
    yield 1, nodes, vocabulary.byte_ids[data[positions[nodes]]]
