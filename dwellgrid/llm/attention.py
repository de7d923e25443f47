"""A small causal self-attention model in numpy: forward pass, gradients and optimiser.

The model has a single attention head, so the query and key projections are fused into one matrix,
as are the value and output projections. The output layer is a class-factored softmax: it predicts
the next symbol's frequency class, then the symbol within that class. This is exact and far cheaper
than a full softmax (Goodman, "Classes for fast maximum entropy training", 2001).
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view

from dwellgrid.llm.batches import lengths_to_offsets, concat_ranges, run_offsets

Weights = dict[str, np.ndarray]

# Scores and logits are kept within these bounds, so exp() is safe without subtracting a maximum.
_MAX_SCORE = 30.0
_MAX_LOGIT = 64.0

# Chunks are sized to fit in the CPU cache. The window count must not be a power of two, or the rows
# of a window's attention matrix would compete for the same cache lines.
_WINDOWS_PER_CHUNK = 171
_ODDS_PER_CHUNK = 60_000


class Windows(NamedTuple):
    """Sliding windows, each with a start offset, scored position range and sequence index."""

    starts: np.ndarray
    scored_from: np.ndarray
    scored_to: np.ndarray
    owners: np.ndarray


def build_windows(offsets: np.ndarray, context: int, overlap: int) -> Windows:
    """Build windows that score every symbol exactly once, except the first of each sequence.

    After the first window of a sequence, the leading ``overlap`` positions only provide context.
    """
    stride = context - overlap
    n_windows = np.maximum(-((overlap + 1 - np.diff(offsets)) // stride), 1)
    seq_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    window_idx = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = offsets[seq_ids] + window_idx * stride
    scored_to = np.minimum(offsets[seq_ids + 1] - 1 - starts, context)
    return Windows(starts, np.where(window_idx > 0, overlap, 0), scored_to, seq_ids)


def init_weights(
    counts: np.ndarray, width: int, context: int, n_classes: int
) -> Weights:
    """Initialise weights to predict the unigram distribution. Expects descending ``counts``."""
    rng = np.random.default_rng(0)
    weights = {
        "symbols": rng.normal(0, 0.3, (len(counts), width)),
        "positions": rng.normal(0, 0.1, (context, width)),
        "query_key": rng.normal(0, 1 / width, (width, width)),
        "value_output": rng.normal(0, 1 / width, (width, width)),
        "classes": np.zeros((len(_class_offsets(counts, n_classes)) - 1, width)),
        "members": np.zeros((len(counts), width)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _ForwardPass(NamedTuple):
    """Activations saved for the backward pass. ``attention`` has shape (key, window, query)."""

    embedded: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _SoftmaxTargets(NamedTuple):
    """The target option of each hidden state, as a ragged array with one item per softmax group."""

    offsets: list[int]
    options: np.ndarray


class AttentionModel:
    """A single-head attention language model that holds its own copy of the weights."""

    def __init__(self, weights: Weights, counts: np.ndarray, n_classes: int):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.context, self.width = weights["positions"].shape

        offsets = _class_offsets(counts, n_classes)
        sizes = np.diff(offsets)
        totals = np.add.reduceat(counts, offsets[:-1])
        self._class_of = np.arange(
            len(sizes), dtype=np.min_scalar_type(n_classes)
        ).repeat(sizes)
        self._log_priors = np.log(counts / counts.sum()).astype(np.float32)
        self._classes = _Softmax(totals, np.array([0, len(totals)]), self.width)
        self._members = _Softmax(counts, offsets, self.width)

    def score(
        self, symbols: np.ndarray, windows: Windows, batch_size: int
    ) -> np.ndarray:
        """Return the natural log probability of each scored symbol, in window order."""
        # Continuation windows need no hidden states for their leading, context-only positions.
        lengths = windows.scored_to - windows.scored_from
        prefix_per_score = np.repeat(windows.scored_from.astype(np.int32), lengths)
        scores = np.empty(len(prefix_per_score), np.float32)
        views = self._views(symbols)
        for prefix_len in np.unique(windows.scored_from).tolist():
            indices = np.flatnonzero(windows.scored_from == prefix_len)
            batches = np.split(
                windows.starts[indices], range(batch_size, len(indices), batch_size)
            )
            log_probs = [
                self._score_windows(views[i], views[i + 1, prefix_len:])
                for i in batches
            ]
            is_scored = np.arange(self.context - prefix_len) < lengths[indices, None]
            scores[prefix_per_score == prefix_len] = np.concatenate(log_probs)[
                is_scored
            ]
        return scores

    def train(
        self, symbols: np.ndarray, windows: Windows, batch_size: int, rate: float
    ) -> None:
        """Run one Adam step per batch of windows."""
        # Symbols absent from the input get no gradient, so leave their embeddings out of training.
        embeddings = self.weights["symbols"]
        is_present = np.bincount(symbols, minlength=len(embeddings)) > 0
        id_map = (np.cumsum(is_present) - is_present).astype(symbols.dtype)
        self.weights["symbols"] = embeddings[is_present]
        optimisers = {
            name: _Adam(values, rate) for name, values in self.weights.items()
        }
        bound = _MAX_LOGIT / self.width
        try:
            for inputs, scored, targets in self._batches(symbols, windows, batch_size):
                for name, gradient in self.gradients(
                    id_map.take(inputs), scored, targets
                ).items():
                    optimisers[name].step(gradient)
                for name in ("classes", "members"):
                    self.weights[name].clip(-bound, bound, out=self.weights[name])
        finally:
            embeddings[is_present] = self.weights["symbols"]
            self.weights["symbols"] = embeddings

    def gradients(
        self, inputs: np.ndarray, scored: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute gradients of the targets' negative log-likelihood at the scored positions."""
        if not len(targets):
            return {
                name: np.zeros_like(values) for name, values in self.weights.items()
            }
        grads = {
            name: np.zeros_like(self.weights[name])
            for name in ("query_key", "value_output")
        }
        hidden = np.empty((*inputs.shape, self.width), np.float32)
        chunks = list(_chunks(0, len(inputs), _WINDOWS_PER_CHUNK))
        forward_passes = [
            self._attend(inputs[chunk], hidden[chunk]) for chunk in chunks
        ]

        order, levels = self._sort_by_class(targets)
        rows = scored.take(order)
        states = hidden.reshape(-1, self.width).take(rows, axis=0)
        d_states = {}
        for name, softmax, choices in levels:
            grads[name], d_states[name] = softmax.gradients(
                self.weights[name], states, choices
            )
        state_idx = np.full(inputs.size, -1)
        state_idx[rows] = np.arange(len(rows))
        d_rows = np.add(*d_states.values(), out=states).take(state_idx, axis=0)
        d_rows[np.flatnonzero(state_idx < 0)] = 0

        d_sum = d_rows.reshape(hidden.shape)
        for chunk, forward in zip(chunks, forward_passes):
            self._attend_backwards(forward, d_sum[chunk], grads)
        grads["positions"] = d_sum.sum(axis=0)
        grads["symbols"] = _sum_by_key(
            d_rows, inputs.ravel(), len(self.weights["symbols"])
        )
        return grads

    def _batches(
        self, symbols: np.ndarray, windows: Windows, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's input windows, flat indices of scored positions, and targets."""
        padded = np.pad(symbols, (0, self.context))
        positions = np.arange(self.context)
        suffix_mask = positions >= np.arange(self.context + 1)[:, None]
        for batch in _chunks(0, len(windows.starts), batch_size):
            starts, low, high, _ = (values[batch] for values in windows)
            indices = starts[:, None] + positions
            scored = np.flatnonzero(
                suffix_mask.take(low, axis=0) & ~suffix_mask.take(high, axis=0)
            )
            yield padded.take(indices), scored, padded[1:].take(indices.take(scored))

    def _views(self, symbols: np.ndarray) -> np.ndarray:
        return sliding_window_view(np.pad(symbols, (0, self.context)), self.context)

    def _attend(self, inputs: np.ndarray, hidden: np.ndarray) -> _ForwardPass:
        """Run the forward pass, writing the states of each window's last positions to ``hidden``.

        Earlier positions serve only as keys and values.
        """
        n_windows, n_queries, _ = hidden.shape
        embedded = self.weights["symbols"].take(inputs, axis=0)
        embedded += self.weights["positions"]
        query_inputs = np.ascontiguousarray(embedded[:, -n_queries:])
        queries = _batched_matmul(query_inputs, self.weights["query_key"])
        attention = _attention_scores(embedded, queries)
        if max(attention.max(), -attention.min()) > _MAX_SCORE:
            attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention)
        np.exp(attention, out=attention)
        attention *= _causal_mask(self.context, n_queries)[:, :n_windows]
        attention *= np.reciprocal(attention.sum(axis=0))
        mixed = attention.transpose(1, 2, 0) @ embedded
        outputs = _batched_matmul(mixed, self.weights["value_output"])
        outputs += query_inputs
        return _ForwardPass(
            embedded, queries, attention, mixed, np.tanh(outputs, out=hidden)
        )

    def _attend_backwards(
        self, forward: _ForwardPass, d_sum: np.ndarray, grads: Weights
    ) -> None:
        """Backpropagate ``d_sum`` in place from states to embeddings; accumulate into ``grads``."""
        embedded, queries, attention, mixed, hidden = forward
        np.square(hidden, out=hidden)
        d_sum *= np.subtract(1, hidden, out=hidden)
        grads["value_output"] += _sum_of_outer_products(mixed, d_sum)
        d_mixed = _batched_matmul(d_sum, self.weights["value_output"].T)
        d_sum += attention.swapaxes(0, 1) @ d_mixed

        d_scores = _attention_scores(embedded, d_mixed)
        d_scores *= attention
        d_scores -= np.multiply(attention, d_scores.sum(axis=0), out=attention)
        d_sum += d_scores.swapaxes(0, 1) @ queries
        d_queries = d_scores.transpose(1, 2, 0) @ embedded
        grads["query_key"] += _sum_of_outer_products(embedded, d_queries)
        d_sum += _batched_matmul(d_queries, self.weights["query_key"].T)

    def _score_windows(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probabilities of the targets at the last positions of each window."""
        hidden = np.empty((*targets.shape, self.width), np.float32)
        for chunk in _chunks(0, len(inputs), _WINDOWS_PER_CHUNK):
            self._attend(inputs[chunk], hidden[chunk])

        order, levels = self._sort_by_class(targets.ravel())
        states = hidden.reshape(-1, self.width).take(order, axis=0)
        gains = np.empty(len(order), np.float32)
        gains[order] = sum(
            softmax.gains(self.weights[name], states, choices)
            for name, softmax, choices in levels
        )
        return self._log_priors.take(targets) + gains.reshape(targets.shape)

    def _sort_by_class(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return the class sort order and a (weight name, softmax, targets) tuple per level."""
        classes = self._class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order)
        starts = classes.searchsorted(
            np.arange(len(self.weights["classes"]), dtype=classes.dtype)
        )
        offsets = [*starts.tolist(), len(order)]
        return order, [
            ("classes", self._classes, _SoftmaxTargets([0, len(order)], classes)),
            ("members", self._members, _SoftmaxTargets(offsets, targets.take(order))),
        ]


class _Softmax:
    """A grouped softmax where an option's probability is proportional to count * exp(logit).

    The exponentiated logits (odds) are the largest array, so the priors are multiplied into the
    weights instead.
    """

    def __init__(self, counts: np.ndarray, offsets: np.ndarray, width: int):
        sizes = np.diff(offsets)
        totals = np.add.reduceat(counts, offsets[:-1])
        self._groups = [slice(start, end) for start, end in pairwise(offsets.tolist())]
        self._n_columns = (16 * np.maximum(_ODDS_PER_CHUNK // (16 * sizes), 1)).tolist()
        self._priors = (counts / totals.repeat(sizes)).astype(np.float32)
        self._priors_by_weight = self._priors[:, None].repeat(width, axis=1)
        self._places = concat_ranges(0 * sizes, sizes)
        self._power, self._log_e = _select_exp_function()

    def gains(
        self, weights: np.ndarray, states: np.ndarray, choices: _SoftmaxTargets
    ) -> np.ndarray:
        """Return each target's log probability minus its log prior."""
        scaled_weights = weights * self._log_e
        chunks = self._pieces(choices)
        target_idx = self._cells(chunks, choices, first_cells=0)
        logits, normalisers = np.empty((2, len(states)), np.float32)
        for group, batch in chunks:
            block = scaled_weights[group] @ states[batch].T
            logits[batch] = block.take(target_idx[batch])
            self._priors[group].dot(self._power(block, block), normalisers[batch])
        return logits / self._log_e - np.log(normalisers)

    def gradients(
        self, weights: np.ndarray, states: np.ndarray, choices: _SoftmaxTargets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute negative log-likelihood gradients with respect to the weights and states."""
        scaled_weights = weights * self._log_e
        chunks = self._pieces(choices)
        shapes = [
            (group.stop - group.start, batch.stop - batch.start)
            for group, batch in chunks
        ]
        offsets = lengths_to_offsets(list(map(math.prod, shapes)))
        errors = np.empty(offsets[-1], np.float32)
        blocks = [
            errors[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets.tolist()), shapes)
        ]
        for (group, batch), odds in zip(chunks, blocks):
            np.matmul(scaled_weights[group], states[batch].T, odds)
            odds /= self._priors[group].dot(self._power(odds, odds))
        target_idx = self._cells(chunks, choices, offsets[:-1])
        np.subtract.at(
            errors, target_idx, np.reciprocal(self._priors.take(choices.options))
        )

        prior_weighted = np.multiply(
            weights, self._priors_by_weight, out=scaled_weights
        )
        d_weights = np.zeros(weights.shape, np.float32)
        d_states = np.empty_like(states)
        for (group, batch), block in zip(chunks, blocks):
            np.matmul(block.T, prior_weighted[group], d_states[batch])
            d_weights[group] += block @ states[batch]
        d_weights *= self._priors_by_weight
        return d_weights, d_states

    def _pieces(self, choices: _SoftmaxTargets) -> list[tuple[slice, slice]]:
        """Return an (option group, state batch) pair of slices for each cache-sized block."""
        return [
            (group, slice(i, min(i + step, end)))
            for group, step, (start, end) in zip(
                self._groups, self._n_columns, pairwise(choices.offsets)
            )
            for i in range(start, end, step)
        ]

    def _cells(
        self,
        chunks: list[tuple[slice, slice]],
        choices: _SoftmaxTargets,
        first_cells: np.ndarray | int,
    ) -> np.ndarray:
        """Return the flat index of each target in blocks of shape (option, state)."""
        starts = np.array([batch.start for _, batch in chunks])
        widths = np.array([batch.stop for _, batch in chunks]) - starts
        indices = self._places.take(choices.options)
        indices *= widths.repeat(widths)
        indices += (first_cells - starts).repeat(widths)
        indices += np.arange(len(indices))
        return indices


class _Adam:
    """In-place Adam for one array. Moments are decaying sums, normalised through the step size."""

    _DECAY, _SQUARE_DECAY = 0.8, 0.99

    def __init__(self, values: np.ndarray, rate: float):
        self._values, self._rate = values, rate
        self._sums = np.zeros_like(values)
        self._squares = np.zeros_like(values)
        self._n_sums = self._n_squares = 0.0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update, overwriting ``gradient`` as a scratch buffer."""
        self._n_sums = self._DECAY * self._n_sums + 1
        self._n_squares = self._SQUARE_DECAY * self._n_squares + 1
        self._sums *= self._DECAY
        # The epsilon keeps the sums of rare symbols from decaying into slow subnormal floats.
        self._sums += np.add(gradient, 1e-15, out=gradient)
        self._squares *= self._SQUARE_DECAY
        self._squares += np.square(gradient, out=gradient)
        np.sqrt(np.add(self._squares, 0.01, out=gradient), out=gradient)
        np.divide(self._sums, gradient, out=gradient)
        gradient *= self._rate * math.sqrt(self._n_squares) / self._n_sums
        self._values -= gradient


def _class_offsets(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Return offsets of classes balanced by sqrt(count), so frequent symbols get small classes."""
    mass = np.sqrt(counts)
    return run_offsets((np.cumsum(mass) - mass) * n_classes // mass.sum())


def _chunks(start: int, end: int, size: int) -> Iterator[slice]:
    return (slice(i, min(i + size, end)) for i in range(start, end, size))


@cache
def _causal_mask(context: int, n_queries: int) -> np.ndarray:
    """Return a chunk's (key, window, query) mask: 1 where the key is at or before the query."""
    return (
        np.tri(context, dtype=np.float32)
        .T[:, None, -n_queries:]
        .repeat(_WINDOWS_PER_CHUNK, 1)
    )


def _attention_scores(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return dot products as (key, window, query), so sums over keys add long contiguous rows."""
    scores = np.empty((keys.shape[1], *queries.shape[:2]), np.float32)
    np.matmul(keys, queries.swapaxes(1, 2), out=scores.swapaxes(0, 1))
    return scores


def _select_exp_function() -> tuple[np.ufunc, np.float32]:
    """Return the faster of exp() and exp2(), and the logarithm of e in its base.

    exp2() is faster where numpy has a SIMD implementation of it, and much slower elsewhere.
    """
    targets = opt_func_info("^exp2$").get("exp2", {}).get("ff", {})
    if targets.get("current", "baseline").startswith("baseline"):
        return np.exp, np.float32(1)
    return np.exp2, np.float32(1 / math.log(2))


def _batched_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (vectors.reshape(-1, len(matrix)) @ np.ascontiguousarray(matrix)).reshape(
        vectors.shape
    )


def _sum_of_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sum_by_key(rows: np.ndarray, keys: np.ndarray, n_keys: int) -> np.ndarray:
    # A complex view adds two columns at a time. add.at() is only fast with flat indices.
    columns = rows.view(np.float32 if rows.shape[1] % 2 else np.complex64)
    sums = np.zeros((n_keys, columns.shape[1]), columns.dtype)
    indices = np.arange(sums.size).reshape(sums.shape).take(keys, axis=0)
    np.add.at(sums.ravel(), indices.ravel(), columns.ravel())
    return sums.view(np.float32)
