"""A small causal self-attention model in NumPy: what one task needs to train it and to score with it.

The network has one masked attention head with a residual connection and a ReLU. A softmax over a whole subword
vocabulary would cost a thousand times the rest, so it is factored by classes (Goodman, 2001): the network predicts the
next token's class, and the token's share within its class comes from counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.batches import concat_ranges

_SAFE_EXPONENT = np.float32(30)
_SMOOTHING = 0.01

# By how much the bits of a 32-bit float grow for a factor of e, and the bits of 1.0, lowered to centre the error.
_BITS_PER_NAT = np.float32(2**23 / np.log(2))
_BITS_OF_ONE = np.int32(127 * 2**23 - 366_393)


@dataclass(frozen=True)
class Architecture:
    """The size of the model. Its cost for a token grows with ``width`` times the sum of the first three."""

    width: int = 16
    context: int = 16
    classes: int = 48
    overlap: int = 4
    """The tokens that a window repeats from the one before it, as context only."""
    embeddings: int = 1024
    """The most frequent subwords have an embedding each, and all others share the last."""

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("windows must overlap by less than their length")

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Those of the fields of ``Weights``."""
        square = (self.width, self.width)
        inputs = [(self.embeddings, self.width), (self.context, self.width)]
        return [*inputs, square, square, (self.width, self.classes), (self.classes,)]


class Vocabulary(NamedTuple):
    """By subword id: its embedding, its class, and the log of its share of that class. Then the classes' own logs."""

    embedding: np.ndarray
    token_class: np.ndarray
    within_class: np.ndarray
    class_prior: np.ndarray

    @classmethod
    def of(
        cls, counts: np.ndarray, opens_word: np.ndarray, architecture: Architecture
    ) -> Vocabulary:
        """Classes of about equal mass, by frequency, with subwords that open a word apart from those that go on."""
        mass = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum()
        embedding = np.minimum(
            np.argsort(np.argsort(-counts, kind="stable")), architecture.embeddings - 1
        )
        order = np.lexsort((-counts, opens_word))
        filled = np.cumsum(mass[order])
        token_class = np.empty(len(counts), np.int16)
        first = 0
        for number in range(architecture.classes):
            token_class[order[first:]] = number
            before = filled[first - 1] if 0 < first <= len(filled) else 0
            first = max(
                first + 1,
                np.searchsorted(
                    filled, before + (1 - before) / (architecture.classes - number)
                ),
            )
        class_mass = np.bincount(token_class, mass, architecture.classes)
        prior = np.log(np.maximum(class_mass, mass.min()))
        return cls(
            embedding.astype(np.int32),
            token_class,
            np.log(mass / class_mass[token_class]),
            prior,
        )


class Windows(NamedTuple):
    """Rows of ``context`` tokens: what the model sees, the classes that follow, and which of those are counted."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    document: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        bounds: np.ndarray,
        vocabulary: Vocabulary,
        context: int,
        overlap: int,
    ) -> Windows:
        """Windows that count each token once. Every document ends in the same id, which also stands before the first.

        A last window may run on into the next document, but those tokens are neither counted nor attended to. The
        documents' first windows come first, so that the later batches count nothing within the overlap.
        """
        sizes, stride = np.diff(bounds), context - overlap
        per_document = np.maximum(-((overlap - sizes) // stride), 1)
        document = np.repeat(np.arange(len(sizes)), per_document)
        offsets = concat_ranges(np.zeros_like(sizes), per_document) * stride
        order = np.argsort(offsets > 0, kind="stable")
        document, offsets = document[order], offsets[order]

        def rows(values: np.ndarray) -> np.ndarray:
            return sliding_window_view(np.pad(values, (0, context)), context)[
                bounds[document] + offsets
            ]

        counted = np.tri(context + 1, context, -1, bool)[
            np.minimum(sizes[document] - offsets, context)
        ]
        counted[offsets > 0, :overlap] = False
        inputs = rows(np.roll(vocabulary.embedding.take(ids), 1))
        return cls(inputs, rows(vocabulary.token_class.take(ids)), counted, document)

    def batches(self, size: int) -> Iterator[Windows]:
        """The rows, ``size`` at a time."""
        return (
            Windows(*(field[at : at + size] for field in self))
            for at in range(0, len(self.inputs), size)
        )

    def shuffled(self, seed: int) -> Windows:
        """The rows in a random order."""
        order = np.random.default_rng(seed).permutation(len(self.inputs))
        return Windows(*(field.take(order, axis=0) for field in self))


class Weights(NamedTuple):
    """Views of one flat vector. With a single head, the query and key matrices only matter as their product."""

    embedding: np.ndarray
    position: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray, architecture: Architecture) -> Weights:
        """The views of ``flat``."""
        parts = np.split(
            flat, np.cumsum([np.prod(shape) for shape in architecture.shapes])[:-1]
        )
        return cls(
            *(part.reshape(shape) for part, shape in zip(parts, architecture.shapes))
        )


def initialize_weights(
    architecture: Architecture, vocabulary: Vocabulary
) -> np.ndarray:
    """Seeded weights with which the model is exactly the unigram model of the counts.

    Attention starts even and without effect. Random values would be noise, which it first learns to look away from.
    """
    size = sum(np.prod(shape) for shape in architecture.shapes)
    flat = (
        np.random.default_rng(0)
        .normal(0, architecture.width**-0.5, size)
        .astype(np.float32)
    )
    weights = Weights.of(flat, architecture)
    weights.query_key[:] = weights.value[:] = weights.output[:] = 0
    weights.bias[:] = vocabulary.class_prior
    return flat


class _Activations(NamedTuple):
    tokens: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class Network:
    """The model with its own copy of the weights, which are in ``flat``.

    A ``rough`` one, for 32-bit weights, approximates its exponentials. That is good enough to train, but not to score.
    """

    def __init__(
        self, architecture: Architecture, flat: np.ndarray, rough: bool = False
    ) -> None:
        self._exp: Callable[[np.ndarray], np.ndarray] = _approx_exp if rough else _exp
        self.flat = flat.copy()
        self._weights = Weights.of(self.flat, architecture)
        # By the width, not its root (Yang et al., 2022): else attention saturates before the values mean anything.
        self._scale = 1 / architecture.width
        self._causal = np.tri(architecture.context, dtype=flat.dtype)
        self._embedding_cells = np.arange(self._weights.embedding.size).reshape(
            self._weights.embedding.shape
        )

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """The natural log of the probability of each target's class, and 0 where it is not counted."""
        first = windows.counted.any(axis=0).argmax()
        odds = self._forward(windows.inputs, first).odds
        chances = odds.take(
            _flat_target_indices(windows.targets[:, first:], odds)
        ) / _row_sums(odds)
        logs = np.zeros(windows.counted.shape, odds.dtype)
        logs[:, first:] = np.log(chances).reshape(len(logs), -1)
        return logs * windows.counted

    def gradient(self, windows: Windows) -> np.ndarray:
        """That of the summed negative log probabilities, laid out like ``flat``."""
        weights = self._weights
        tokens, queries, keys, attention, gathered, hidden, odds = self._forward(
            windows.inputs
        )
        counted = windows.counted.ravel().astype(odds.dtype)
        d_logits = np.multiply(odds, (counted / _row_sums(odds))[:, None], out=odds)
        d_logits.ravel()[_flat_target_indices(windows.targets, odds)] -= counted
        d_hidden = d_logits @ _transpose_copy(weights.output)
        d_hidden *= hidden > 0
        d_gathered = (d_hidden @ _transpose_copy(weights.value)).reshape(tokens.shape)
        d_scores = d_gathered @ keys
        d_scores -= _row_sums(d_scores * attention)[..., None]
        d_scores *= attention
        d_queries = _rows(d_scores @ tokens)
        d_tokens = attention.mT @ d_gathered
        d_tokens += d_scores.mT @ queries
        d_tokens += (
            d_queries @ _transpose_copy(self._scale * weights.query_key) + d_hidden
        ).reshape(tokens.shape)
        cells = self._embedding_cells.take(windows.inputs, axis=0)
        gradients = Weights(
            embedding=np.bincount(
                cells.ravel(), d_tokens.ravel(), weights.embedding.size
            ),
            position=d_tokens.sum(axis=0),
            query_key=self._scale * (_rows(tokens).T @ d_queries),
            value=gathered.T @ d_hidden,
            output=hidden.T @ d_logits,
            bias=counted @ d_logits,
        )
        return np.concatenate(gradients, axis=None, dtype=self.flat.dtype)

    def _forward(self, inputs: np.ndarray, first: int = 0) -> _Activations:
        """Predict at the places from ``first`` on. Earlier ones are only attended to."""
        weights = self._weights
        tokens = weights.embedding.take(inputs, axis=0)
        tokens += weights.position
        asking = np.ascontiguousarray(tokens[:, first:])
        queries = (_rows(asking) @ (self._scale * weights.query_key)).reshape(
            asking.shape
        )
        keys = _transpose_copy(tokens)
        attention = self._exp(queries @ keys)
        attention *= self._causal[first:]
        attention /= _row_sums(attention)[..., None]
        gathered = _rows(attention @ tokens)
        hidden = gathered @ weights.value
        hidden += _rows(asking)
        np.maximum(hidden, 0, out=hidden)
        logits = hidden @ weights.output
        logits += weights.bias
        return _Activations(
            tokens, queries, keys, attention, gathered, hidden, self._exp(logits)
        )


class Adam:
    """The optimizer of Kingma and Ba (2015), which changes ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Move against a gradient."""
        self._steps += 1
        # The offset keeps the moments of unused embeddings from decaying into subnormal numbers, which are slow.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= rate * self._mean / (np.sqrt(self._square) + 1e-7)


def _exp(values: np.ndarray) -> np.ndarray:
    return np.exp(_clip(values), out=values)


def _approx_exp(values: np.ndarray) -> np.ndarray:
    """Within 3%, by writing the scaled values into the exponent bits of floats (Schraudolph, 1999)."""
    bits = np.multiply(_clip(values), _BITS_PER_NAT, out=values).astype(np.int32)
    bits += _BITS_OF_ONE
    return bits.view(np.float32)


def _clip(values: np.ndarray) -> np.ndarray:
    if max(values.max(), -values.min()) > _SAFE_EXPONENT:
        values.clip(-_SAFE_EXPONENT, _SAFE_EXPONENT, out=values)
    return values


def _transpose_copy(matrices: np.ndarray) -> np.ndarray:
    """A copy, by which a product of small matrices is three times as fast as by a view."""
    return np.ascontiguousarray(matrices.mT)


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """As a product, which is several times faster than a sum along a short axis."""
    return (_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        values.shape[:-1]
    )


def _flat_target_indices(targets: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.arange(0, odds.size, odds.shape[1]) + targets.ravel()
