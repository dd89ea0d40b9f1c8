"""Forward and backward passes of a small causal self-attention model, run by a task on one batch of windows.

The model has one single-head attention layer. The query and key projections are fused into one matrix, as are the
value and output projections. A two-level hierarchical softmax predicts the next token's group and then its index
within the group, which takes ``2 * branching`` logits instead of ``branching ** 2``. Softmax is computed along
axis 0, where numpy is fastest.

The matrices are so narrow that packing them costs more than multiplying them. OpenBLAS can skip packing for small
matmuls, except when only the right operand is transposed. Matmuls therefore run in row blocks and avoid that layout.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from staymix.llm.batches import lengths_to_offsets, ranges

# Clip logits to this magnitude so that their exponentials, and sums of them, fit in float32.
_LOGIT_LIMIT = 40
# Adam updates all entries of the query matrix at once. Without scaling, attention saturates too early in training.
_QUERY_SCALE = 1 / 64
# Exponent for polynomial-decay averaging of the weights: step t is weighted by roughly t to this power.
_RECENCY_BIAS = 8
# At the default sizes, a matmul with this many rows stays under the small-matrix limit of a million multiplications.
_BLOCK_ROWS = 1920


class Weights(NamedTuple):
    """Views into a flat vector. ``outputs[0]`` predicts the group, and ``outputs[1 + g]`` the index within group g."""

    embeddings: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: embedding ``width``, ``context`` length and hierarchical softmax ``branching`` factor."""

    width: int = 16
    context: int = 16
    branching: int = 32

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.branching**2

    def unpack(self, vector: np.ndarray) -> Weights:
        """Split a flat weight or gradient vector into named views."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Initialize small random weights, with output biases set to predict the unigram distribution."""
        vector = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(math.prod, self._shapes)))
            .astype(np.float32)
        )
        probs_by_group = unigram_probs.reshape(self.branching, self.branching)
        self.unpack(vector).outputs[:, :, -1] = np.log(
            np.vstack([probs_by_group.sum(axis=1), probs_by_group]) + 1e-12
        )
        return vector

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        dims = [
            (self.symbols,),
            (self.context,),
            (self.width,),
            (self.width,),
            (self.branching + 1, self.branching),
        ]
        return [(*leading_dims, self.width) for leading_dims in dims]


class Windows(NamedTuple):
    """Windows of ``context + 1`` tokens, with a loss mask (``scored``) and source sequence indices (``owners``)."""

    symbols: np.ndarray
    scored: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        """Select windows by index or slice."""
        return Windows(
            self.symbols[indices], self.scored[indices], self.owners[indices]
        )

    def shuffled(self, rng: np.random.Generator) -> "Windows":
        """Return the windows in random order."""
        order = rng.permutation(len(self.owners))
        return Windows(*(array.take(order, axis=0) for array in self))


def split_into_windows(
    symbols: np.ndarray, lengths: np.ndarray, context: int, overlap: int
) -> Windows:
    """Split concatenated sequences into sliding windows, scoring every token except a sequence's first exactly once.

    Each window repeats the previous window's last ``overlap`` targets as context only. Positions past the end of a
    sequence are excluded from the loss, and scored positions can't attend to them.
    """
    stride = context - overlap
    window_counts = np.maximum(-((overlap + 1 - lengths) // stride), 1)
    seq_ids = np.repeat(np.arange(len(lengths)), window_counts)
    starts = ranges(0, window_counts) * stride
    pos = np.arange(context)
    loss_mask = (pos >= np.where(starts > 0, overlap, 0)[:, None]) & (
        pos < (lengths[seq_ids] - 1 - starts)[:, None]
    )
    views = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, (0, context)), context + 1
    )
    return Windows(
        views[lengths_to_offsets(lengths)[seq_ids] + starts], loss_mask, seq_ids
    )


class ForwardPass:
    """The forward pass over a batch of windows.

    The two hierarchical softmax levels are computed lazily, one at a time, so that each stays in the CPU cache.
    """

    def __init__(self, weights: Weights, windows: Windows):
        self._weights = weights._replace(query=_QUERY_SCALE * weights.query)
        self._inputs = windows.symbols[:, :-1].astype(np.intp)
        self._sort(
            self._attend(),
            windows.symbols[:, 1:].ravel(),
            np.flatnonzero(windows.scored),
        )

    def log_likelihoods(self) -> np.ndarray:
        """Return the log-likelihood (natural log) of each window's scored targets."""
        batch_size, context = self._inputs.shape
        group_log_probs, within_group_log_probs = (
            self._log_chances(*level) for level in self._steps
        )
        log_probs = np.zeros(batch_size * context)
        log_probs[self._rows] = group_log_probs + within_group_log_probs
        return log_probs.reshape(batch_size, context) @ np.ones(context)

    def backpropagate(self, gradient: Weights) -> None:
        """Overwrite ``gradient`` with the gradient of the batch's negative log-likelihood."""
        gradient.outputs.fill(0)
        d_inputs = self._backpropagate_attention(
            self._backpropagate_steps(gradient), gradient
        )
        gradient.positions[:] = d_inputs.sum(axis=0)
        gradient.embeddings[:] = _sum_by_symbol(
            self._inputs, d_inputs, len(gradient.embeddings)
        )

    def _attend(self) -> np.ndarray:
        weights = self._weights
        self._vectors = weights.embeddings.take(self._inputs, axis=0)
        self._vectors += weights.positions
        self._attention = _softmax_numerators(
            _key_query_products(self._vectors, self._vectors, weights.query)
        )
        self._attention *= _visible(*self._inputs.shape)
        self._attention *= 1 / self._attention.sum(axis=0)
        self._mixed = self._attention.transpose(1, 2, 0) @ self._vectors
        hidden = _matmul(_flatten_batch(self._mixed), weights.value)
        hidden += _flatten_batch(self._vectors)
        return hidden

    def _sort(self, hidden: np.ndarray, targets: np.ndarray, rows: np.ndarray) -> None:
        """Sort the scored rows by target group so that each group is a contiguous slice for a single matmul."""
        branching = self._weights.outputs.shape[1]
        self._rows = rows.take(
            np.argsort(
                (targets.take(rows) // branching).astype(np.uint8), kind="stable"
            )
        )
        targets = targets.take(self._rows)
        groups = targets // branching
        self._states = hidden.take(self._rows, axis=0)
        # Fix the last feature at 1 so that the last column of each output matrix acts as the bias.
        self._states[:, -1] = 1
        bounds = np.searchsorted(
            groups, np.arange(branching + 1, dtype=groups.dtype)
        ).tolist()
        group_slices = {
            node: slice(start, end)
            for node, (start, end) in enumerate(pairwise(bounds), 1)
            if start < end
        }
        self._steps = [
            ({0: slice(0, len(rows))}, groups),
            (group_slices, targets - groups * branching),
        ]

    def _predict(
        self, node_slices: dict[int, slice], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one level's softmax numerators, one column per target, and the flat indices of the true labels."""
        outputs = self._weights.outputs
        states = self._states.T
        num_targets = len(labels)
        column_major = (
            outputs[: max(node_slices, default=0) + 1]
            .transpose(0, 2, 1)
            .copy()
            .transpose(0, 2, 1)
        )
        logits = np.empty((outputs.shape[1], num_targets), outputs.dtype)
        for node, rows in node_slices.items():
            # A single state makes this a matrix-vector product, which reads the matrix in row-major order.
            matrix = column_major[node] if rows.stop - rows.start > 1 else outputs[node]
            for block in _blocks(rows):
                np.matmul(matrix, states[:, block], out=logits[:, block])
        return _softmax_numerators(logits), labels.astype(
            np.intp
        ) * num_targets + np.arange(num_targets)

    def _log_chances(
        self, node_slices: dict[int, slice], labels: np.ndarray
    ) -> np.ndarray:
        numerators, label_indices = self._predict(node_slices, labels)
        return np.log(numerators.take(label_indices) / numerators.sum(axis=0))

    def _backpropagate_steps(self, gradient: Weights) -> np.ndarray:
        d_states, d_states_within_group = (
            self._backpropagate_step(*level, gradient) for level in self._steps
        )
        d_states += d_states_within_group
        gather_indices = np.full(self._inputs.size, len(self._rows))
        gather_indices[self._rows] = np.arange(len(self._rows))
        d_hidden = d_states.take(gather_indices, axis=0)
        d_hidden[:, -1] = 0
        return d_hidden

    def _backpropagate_step(
        self, node_slices: dict[int, slice], labels: np.ndarray, gradient: Weights
    ) -> np.ndarray:
        outputs = self._weights.outputs
        states = self._states
        d_logits, label_indices = self._predict(node_slices, labels)
        d_logits *= 1 / d_logits.sum(axis=0)
        d_logits.ravel()[label_indices] -= 1
        # The extra last row holds a zero gradient for unscored positions.
        d_states = np.empty((len(states) + 1, states.shape[1]), states.dtype)
        d_states[-1] = 0
        d_logits_by_target = d_logits.T
        for node, rows in node_slices.items():
            np.matmul(d_logits[:, rows], states[rows], out=gradient.outputs[node])
            for block in _blocks(rows):
                np.matmul(d_logits_by_target[block], outputs[node], out=d_states[block])
        return d_states

    def _backpropagate_attention(
        self, d_hidden: np.ndarray, gradient: Weights
    ) -> np.ndarray:
        weights = self._weights
        vectors = self._vectors
        attention = self._attention
        gradient.value[:] = _flatten_batch(self._mixed).T @ d_hidden
        d_inputs = attention.transpose(1, 0, 2) @ _matmul(
            d_hidden, weights.value.T
        ).reshape(vectors.shape)
        d_scores = _key_query_products(
            vectors, d_hidden.reshape(vectors.shape), weights.value.T
        )
        d_scores -= np.einsum("kwq,kwq->wq", d_scores, attention)
        d_scores *= attention
        d_inputs += d_scores.transpose(1, 0, 2) @ _matmul(
            _flatten_batch(vectors), weights.query
        ).reshape(vectors.shape)
        d_queries = _flatten_batch(d_scores.transpose(1, 2, 0) @ vectors)
        gradient.query[:] = _QUERY_SCALE * (_flatten_batch(vectors).T @ d_queries)
        d_inputs += _matmul(d_queries, weights.query.T).reshape(vectors.shape)
        d_inputs += d_hidden.reshape(vectors.shape)
        return d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a weight vector in place.

    ``average`` is a polynomial-decay average (Shamir and Zhang, 2013) that favors recent steps and smooths out noise.
    """

    def __init__(self, params: np.ndarray):
        self._vector = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self.average = params.copy()
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step."""
        self.steps += 1
        # Add an epsilon so that the moments of unused weights don't decay into subnormal floats, which are slow.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self._vector -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-3)
        self.average += (
            (_RECENCY_BIAS + 1)
            / (_RECENCY_BIAS + self.steps)
            * (self._vector - self.average)
        )


def _flatten_batch(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


@lru_cache(maxsize=4)
def _visible(count: int, context: int) -> np.ndarray:
    """Return the causal mask (1 where key <= query), indexed like ``_key_query_products`` and cached per shape."""
    return np.tri(context, dtype=np.float32).T[:, None, :].repeat(count, axis=1)


def _blocks(rows: slice) -> list[slice]:
    """Split a row slice into roughly equal blocks of at most ``_BLOCK_ROWS`` rows."""
    num_rows = rows.stop - rows.start
    if num_rows <= _BLOCK_ROWS:
        return [rows]
    num_blocks = math.ceil(num_rows / _BLOCK_ROWS)
    return [
        slice(*span)
        for span in pairwise(
            [rows.start + num_rows * i // num_blocks for i in range(num_blocks + 1)]
        )
    ]


def _matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply ``rows`` by a square matrix, one row block at a time."""
    matrix = np.ascontiguousarray(matrix)
    products = np.empty_like(rows)
    for block in _blocks(slice(0, len(rows))):
        np.matmul(rows[block], matrix, out=products[block])
    return products


def _key_query_products(
    keys: np.ndarray, vectors: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute dot products of keys and queries (``vectors @ projection``), indexed by (key, window, query)."""
    batch_size, context, _ = keys.shape
    queries = np.asfortranarray(projection.T) @ vectors.transpose(0, 2, 1)
    products = np.empty((context, batch_size, context), keys.dtype)
    np.matmul(keys, queries, out=products.transpose(1, 0, 2))
    return products


@lru_cache(maxsize=4)
def _cells(symbols: int, width: int) -> np.ndarray:
    """Return the flat index of each element of a ``(symbols, width)`` array."""
    return np.arange(symbols * width).reshape(symbols, width)


def _sum_by_symbol(
    token_ids: np.ndarray, vectors: np.ndarray, symbols: int
) -> np.ndarray:
    """Sum the vectors by token id (scatter-add) in float64."""
    # View pairs of floats as complex numbers to add two elements at once.
    values = vectors.astype(np.float64).view(
        np.float64 if vectors.shape[-1] % 2 else np.complex128
    )
    sums = np.zeros((symbols, values.shape[-1]), values.dtype)
    np.add.at(
        sums.ravel(),
        _cells(*sums.shape).take(token_ids, axis=0).ravel(),
        values.ravel(),
    )
    return sums.view(np.float64)


def _softmax_numerators(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax numerators. May overwrite ``logits``.

    For float32, a fast exp approximation writes each scaled logit directly into a float's bits (Schraudolph, 1999).
    It is accurate to within 3% up to a common factor, and the probabilities still sum to one after normalization.
    """
    if logits.min(initial=0) < -_LOGIT_LIMIT or logits.max(initial=0) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits)
    logits *= 2**23 / math.log(2)
    scaled = logits.ravel()
    bits = scaled.view(np.int32)
    np.copyto(bits, scaled, casting="unsafe")
    bits += 127 << 23
    return scaled.reshape(logits.shape)
