"""A linear-chain conditional random field (CRF) that labels words from their spelling and context."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import (
    sizes_to_bounds,
    flatten_to_bytes,
    bounds_to_group_ids,
    chunk_by_size,
)

# Character features are hashed to this many bits. Lexicon feature ids start after the hashed range.
HASH_BITS = 17
HASH_FACTOR = np.uint32(0x9E3779B1)
MAX_NGRAM, MAX_AFFIX = 3, 4
NGRAM, PREFIX, SUFFIX = (np.uint32(kind << 24) for kind in (1, 2, 3))

BYTES_PER_PASS = 1 << 18


class Lexicon(NamedTuple):
    """Known words, each with a list of feature ids in ``range(size)``."""

    words: pa.Array
    entries: pa.Array
    size: int


def word_features(words: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Extract (word id, feature id) pairs for character n-grams, prefixes, suffixes and lexicon entries."""
    code_points = np.frombuffer(
        flatten_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bounds = sizes_to_bounds(pc.utf8_length(words).to_numpy())
    word_ids = bounds_to_group_ids(bounds)
    remaining = bounds[word_ids + 1] - np.arange(len(code_points))
    hashes, pairs = np.zeros(len(code_points), np.uint32), []
    for length in range(1, MAX_AFFIX + 1):
        hashes = (hashes + np.roll(code_points, 1 - length)) * HASH_FACTOR
        hashes ^= hashes >> 15
        eligible_ids = np.flatnonzero(np.diff(bounds) >= length)
        starts = {
            PREFIX: bounds[eligible_ids],
            SUFFIX: bounds[eligible_ids + 1] - length,
        }
        if length <= MAX_NGRAM:
            starts[NGRAM] = np.flatnonzero(remaining >= length)
        pairs += [
            (word_ids[idx], (hashes[idx] ^ kind) * HASH_FACTOR >> 32 - HASH_BITS)
            for kind, idx in starts.items()
        ]
    entries = lexicon.entries.take(pc.index_in(words, lexicon.words))
    pairs.append(
        (
            pc.list_parent_indices(entries).to_numpy(),
            entries.flatten().to_numpy() + (1 << HASH_BITS),
        )
    )
    return tuple(np.concatenate(arrays, dtype=np.int64) for arrays in zip(*pairs))


def _scatter_add_rows(
    targets: np.ndarray, table: np.ndarray, sources: np.ndarray, num_rows: int
) -> np.ndarray:
    """Accumulate each ``table[sources[i]]`` into row ``targets[i]`` of a new array with ``num_rows`` rows."""
    return np.column_stack(
        [np.bincount(targets, column[sources], num_rows) for column in table.T]
    ).astype(np.float32)


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


class ForwardBackwardMessages(NamedTuple):
    """The forward (alpha) and backward (beta) messages for each word and label, up to a per-word scale factor."""

    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word."""
        weights = self.forward * self.backward
        return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> ForwardBackwardMessages:
    """Run forward-backward on a batch of sequences. ``transitions[a, b]`` is the potential of label ``b`` after ``a``.

    Words are packed in time-major order, longest sequence first, so each time step is one slice across all sequences.
    """
    lengths = np.diff(bounds)
    sequence_ids = bounds_to_group_ids(bounds)
    positions = np.arange(len(potentials)) - bounds[sequence_ids]
    starts = sizes_to_bounds(np.bincount(positions))
    packed_indices = (
        starts[positions]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    )
    step_bounds = starts.tolist()
    time_steps = range(1, len(step_bounds) - 1)

    def get_step_slices(position: int) -> tuple[slice, slice]:
        prev_start, start, stop = step_bounds[position - 1 : position + 2]
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    packed = np.empty_like(potentials)
    packed[packed_indices] = potentials
    forward = packed.copy()
    backward = np.ones_like(packed)
    sum_matrix = np.ones_like(transitions)
    for prev, curr in map(get_step_slices, time_steps):
        weights = forward[prev] @ transitions * packed[curr]
        forward[curr] = weights / (weights @ sum_matrix)
    for prev, curr in map(get_step_slices, reversed(time_steps)):
        weights = (backward[curr] * packed[curr]) @ transitions.T
        backward[prev] = weights / (weights @ sum_matrix)
    return ForwardBackwardMessages(
        forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)
    )


@dataclass
class Tagger:
    """A CRF tagger with an emission weight per (feature, label) pair and a transition weight per label pair."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, lexicon: Lexicon, num_labels: int) -> "Tagger":
        """Create a tagger with zero weights, so that all label sequences are equally likely."""
        shapes = ((1 << HASH_BITS) + lexicon.size, num_labels), (num_labels, num_labels)
        return cls(lexicon, *(np.zeros(shape, np.float32) for shape in shapes))

    def potentials(self, words: pa.Array) -> np.ndarray:
        """Compute each word's emission potentials, scaled so that its highest-scoring label gets 1."""
        scores = np.empty((len(words), len(self.transitions)), np.float32)
        for chunk in chunk_by_size(pc.binary_length(words).to_numpy(), BYTES_PER_PASS):
            word_ids, features = word_features(words[chunk], self.lexicon)
            scores[chunk] = _scatter_add_rows(
                word_ids, self.weights, features, chunk.stop - chunk.start
            )
        return _stable_exp(scores)

    def gradients(
        self, words: pa.Array, codes: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for the weights and transitions over sequences of ``words[codes]``."""
        word_ids, features = word_features(words, self.lexicon)
        potentials = _stable_exp(
            _scatter_add_rows(word_ids, self.weights, features, len(words))
        )[codes]
        exp_transitions = np.exp(self.transitions)
        messages = forward_backward(potentials, bounds, exp_transitions)
        one_hot = np.eye(len(exp_transitions), dtype=np.float32)[labels]
        errors = _scatter_add_rows(
            codes, one_hot - messages.marginals(), np.arange(len(codes)), len(words)
        )

        non_initial = np.setdiff1d(np.arange(len(codes)), bounds)
        prev_alpha = messages.forward[non_initial - 1]
        weighted_beta = (potentials * messages.backward)[non_initial]
        expected_counts = exp_transitions * (
            (
                prev_alpha
                / (prev_alpha @ exp_transitions * weighted_beta).sum(
                    axis=1, keepdims=True
                )
            ).T
            @ weighted_beta
        )
        return (
            _scatter_add_rows(features, errors, word_ids, len(self.weights)),
            one_hot[non_initial - 1].T @ one_hot[non_initial] - expected_counts,
        )
