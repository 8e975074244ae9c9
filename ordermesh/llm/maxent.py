"""A maximum-entropy next-symbol model with feature hashing and a hierarchical softmax.

A symbol is predicted in steps along its path in the class tree, from the top-level class to the
leaf (Goodman, "Classes for fast maximum entropy training", 2001). Each context feature is hashed
to one weight row per class on that path (Mikolov et al., "Strategies for training large
scale neural network language models", 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import Self

import numpy as np

from ordermesh.llm import arrays
from ordermesh.llm.class_tree import BRANCHING_FACTOR, ClassTree

# Context offsets of each feature: a bigram, a trigram, and two skip bigrams.
_FEATURE_OFFSETS = ((1,), (1, 2), (2,), (3,))
# These features use only token shapes, which stay informative when the context token is rare.
_SHAPE_FEATURE_OFFSETS = ((1,), (2,))
_MINIBATCH_SIZE = 1_024
_LEARNING_RATE = 0.7
# Added to each row's sum of squared gradients to keep updates small for rare features.
_DAMPING = 10.0
# Tree steps per chunk, sized so that their scores stay in the CPU cache while being summed.
_CACHED_STEPS = 1_024
_BOS_SYMBOL = np.iinfo(np.int64).max


@dataclass
class MaxEnt:
    """Model parameters. Negative (out-of-vocabulary) symbols are used as context but not predicted.

    Attributes:
        tree: the class hierarchy, with fixed log priors for the children of each class.
        weights: the contribution of each hashed feature, added to the log priors.
        evidence: the AdaGrad accumulator, holding the sum of squared gradients per weight row.
    """

    tree: ClassTree
    weights: np.ndarray
    evidence: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, feature_bits: int, sizes: np.ndarray | int = 1
    ) -> Self:
        """Create a zero-weight model, equivalent to a unigram model of the positive ``counts``.

        Args:
            sizes: run lengths, i.e. the number of consecutive symbols with each count.
        """
        return cls(
            ClassTree.of(counts, np.broadcast_to(sizes, counts.shape)),
            np.zeros((1 << feature_bits, BRANCHING_FACTOR), np.float32),
            np.zeros(1 << feature_bits, np.float32),
        )

    def __setstate__(self, state: dict) -> None:
        """Realign arrays on copy or unpickle so each weight row spans the fewest cache lines."""
        self.tree = state["tree"]
        self.weights, self.evidence = _aligned_copy(state["weights"]), _aligned_copy(
            state["evidence"]
        )

    def log_probabilities(
        self, symbols: np.ndarray, bounds: np.ndarray, shapes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text.

        Out-of-vocabulary symbols get 0.
        """
        features = _hashed_features(symbols, bounds, shapes)
        positions, classes, prior_ids, targets = self.tree.steps(symbols)
        step_probs = np.empty(len(positions), np.float32)
        row_starts = BRANCHING_FACTOR * np.arange(_CACHED_STEPS)
        for chunk in _step_slices(len(positions)):
            odds = self._odds(
                self._rows(features, positions[chunk], classes[chunk]), prior_ids[chunk]
            )
            target_odds = odds.ravel().take(row_starts[: len(odds)] + targets[chunk])
            step_probs[chunk] = target_odds / np.einsum("ij->i", odds)
        return np.bincount(positions, np.log(step_probs), len(symbols))

    def learn(
        self, symbols: np.ndarray, bounds: np.ndarray, shapes: np.ndarray | None = None
    ) -> None:
        """Take one AdaGrad step per minibatch, with minibatches strided across all texts.

        The exact gradient raises the target and lowers every child by its probability. Lowering
        one child sampled from that distribution is unbiased and updates only two weights per row.
        """
        num_batches = -(-len(symbols) // _MINIBATCH_SIZE)
        if not num_batches:
            return
        batches = [
            np.arange(start, len(symbols), num_batches) for start in range(num_batches)
        ]
        order = np.concatenate(batches)
        features = _hashed_features(symbols, bounds, shapes).take(order, axis=0)
        positions, classes, prior_ids, targets = self.tree.steps(symbols.take(order))
        splits = np.searchsorted(
            positions, arrays.lengths_to_bounds([len(b) for b in batches])
        )
        uniforms = np.random.default_rng(len(symbols)).random(
            len(positions), np.float32
        )
        for batch in starmap(slice, pairwise(splits.tolist())):
            rows = self._rows(features, positions[batch], classes[batch])
            self._step(
                rows,
                targets[batch],
                self._draw(rows, prior_ids[batch], uniforms[batch]),
            )

    def _rows(
        self, features: np.ndarray, positions: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the weight row index for each feature and tree step."""
        rows = np.add(features.take(positions, axis=0).T, classes, order="C")
        rows &= len(self.weights) - 1
        return rows

    def _odds(self, rows: np.ndarray, prior_ids: np.ndarray) -> np.ndarray:
        """Return the unnormalized probabilities of all children at each tree step."""
        logits = self.tree.priors.take(prior_ids, axis=0)
        buffer = np.empty_like(logits)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0, out=buffer, mode="clip")
        return np.exp(logits.clip(-60, 20, out=logits), out=logits)

    def _draw(
        self, rows: np.ndarray, prior_ids: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Sample one child per tree step using inverse transform sampling."""
        cdf = np.empty((BRANCHING_FACTOR, len(prior_ids)), np.float32)
        for chunk in _step_slices(len(prior_ids)):
            cdf[:, chunk] = self._odds(rows[:, chunk], prior_ids[chunk]).T
        for previous, current in pairwise(cdf):
            current += previous
        return (
            (cdf[:-1] <= uniforms * cdf[-1]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )

    def _step(self, rows: np.ndarray, targets: np.ndarray, samples: np.ndarray) -> None:
        """Increase the target's weights and decrease the sample's wherever the two differ.

        A weight's gradient is its number of increments minus decrements. These are accumulated in
        place in the weight, which is already in the CPU cache, to avoid a sort.
        """
        weights = self.weights.ravel()
        mismatches = np.flatnonzero(samples != targets)
        rows = rows.take(mismatches, axis=1)
        children = np.array([targets.take(mismatches), samples.take(mismatches)])
        indices = (BRANCHING_FACTOR * rows + children[:, None]).reshape(2, rows.size)
        old_weights = weights.take(indices, mode="clip")
        np.add.at(weights, indices[0], np.float32(1))
        np.subtract.at(weights, indices[1], np.float32(1))
        gradient = np.rint(weights.take(indices, mode="clip") - old_weights)

        # Summed over all updates to one weight, these terms equal its squared gradient.
        np.add.at(self.evidence, rows.ravel(), gradient[0] - gradient[1])
        gradient *= _LEARNING_RATE / np.sqrt(
            _DAMPING + self.evidence.take(rows.ravel())
        )
        weights[indices.ravel()] = (old_weights + gradient).ravel()


def _step_slices(num_steps: int) -> Iterator[slice]:
    return (
        slice(start, start + _CACHED_STEPS)
        for start in range(0, num_steps, _CACHED_STEPS)
    )


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a copy whose memory address is aligned to the size of a weight row."""
    buffer = np.empty(values.size + BRANCHING_FACTOR, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR
    aligned = buffer[start : start + values.size].reshape(values.shape)
    aligned[...] = values
    return aligned


def _hashed_features(
    symbols: np.ndarray, bounds: np.ndarray, shapes: np.ndarray | None
) -> np.ndarray:
    """Hash each symbol's context features, left-padding every text with the BOS symbol."""
    features = [(symbols, offsets) for offsets in _FEATURE_OFFSETS]
    if shapes is not None:
        features += [
            (shapes.astype(np.int64), offsets) for offsets in _SHAPE_FEATURE_OFFSETS
        ]
    positions = arrays.places(bounds)
    hashes = np.empty((len(symbols), len(features)), np.uint32)
    for feature_id, (values, offsets) in enumerate(features):
        keys = np.array([feature_id + 1], np.uint64)
        for offset in offsets:
            lagged = np.where(positions >= offset, np.roll(values, offset), _BOS_SYMBOL)
            keys = arrays.mix64(keys * arrays.GOLDEN_RATIO_64 + lagged.view(np.uint64))
        hashes[:, feature_id] = keys >> 32
    return hashes
