"""A hashed maximum-entropy model with a class-factored softmax, vectorized over token batches.

Each token maps to one of ``branching ** 2`` output units. The model predicts the unit's class, then
the unit within that class. A unit can be subdivided into another class of units, to any depth, so a
token costs one small softmax per level. The logits are a fixed prior plus one weight row per hashed
context feature; a batch accesses only those rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from spokeledger.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

# Context lags for each feature: bigram, trigram and skip-gram.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,))

_MINIBATCH = 4_096
# Cap each weight row's update per minibatch at this many times its mean gradient step.
_MAX_STEPS = 4


@dataclass(frozen=True)
class Maxent:
    """Model with ``weights`` indexed by feature hash and unconditional unit probabilities in ``prior``,
    one row per class. Rows after its leading square block subdivide the units in ``parents``.
    """

    prior: np.ndarray
    weights: np.ndarray
    parents: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, hash_bits: int, parents: Sequence[int] = ()
    ) -> "Maxent":
        """Create a zero-weight model that predicts ``prior`` (classes by units) for any context."""
        if prior.shape[1] % 2:
            raise ValueError("the number of classes must be even")
        weights = np.zeros((2**hash_bits, prior.shape[1]), np.float32)
        return cls(prior.astype(np.float32), weights, np.array(parents, np.int64))

    def log_chances(
        self, units: RaggedArray, word_hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each unit's natural log probability given the preceding tokens in its text.

        ``word_hashes`` has one hash per token, to distinguish context tokens that share a unit.
        """
        features = _hash_features(units, word_hashes)
        log_probs = np.zeros(len(units.values))
        for start in range(0, len(log_probs), _MINIBATCH):
            batch = slice(start, start + _MINIBATCH)
            for indices, rows, prior, target in self._factors(
                features[:, batch], units.values[batch]
            ):
                scores, normalizers = self._odds(rows, prior)
                log_probs[start + indices] += np.log(
                    scores[np.arange(len(target)), target] / normalizers
                )
        return log_probs

    def descend(
        self, units: RaggedArray, rate: float, word_hashes: np.ndarray | None = None
    ) -> None:
        """Run one epoch of stochastic gradient descent, updating the weights in place."""
        order = np.random.default_rng(0).permutation(len(units.values))
        features = _hash_features(units, word_hashes).take(order, axis=1)
        targets = units.values[order]
        # View weight pairs as complex numbers to halve the iterations of the most expensive loop.
        weight_pairs = self.weights.view(np.complex64).ravel()
        width = self.prior.shape[1] // 2
        columns = np.tile(np.arange(width), _MINIBATCH)
        row_counts = np.zeros(len(self.weights), np.float32)
        for start in range(0, len(targets), _MINIBATCH):
            batch = slice(start, start + _MINIBATCH)
            for _, rows, prior, target in self._factors(
                features[:, batch], targets[batch]
            ):
                errors, normalizers = self._odds(rows, prior)
                errors[np.arange(len(target)), target] -= normalizers
                for row, template in zip(rows, FEATURE_TEMPLATES, strict=True):
                    np.add.at(row_counts, row, np.float32(1))
                    damping = (row_counts[row] / _MAX_STEPS).clip(min=1)
                    row_counts[row] = 0
                    # Use smaller steps for longer contexts, which are rarer and collide more often.
                    step = -rate / len(template) ** 2 / (damping * normalizers)
                    update = (
                        np.einsum("tu,t->tu", errors, step).view(np.complex64).ravel()
                    )
                    np.add.at(
                        weight_pairs,
                        np.repeat(row * width, width) + columns[: len(update)],
                        update,
                    )

    def _factors(
        self, features: np.ndarray, units: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the token indices, weight rows, prior and targets for each softmax level."""
        width, units = self.prior.shape[1], units.copy()
        indices = all_indices = np.arange(len(units))
        while len(indices := indices[units[indices] >= width**2]):
            classes, members = np.divmod(units[indices], width)
            rows = self._rows(features.take(indices, axis=1) + mix64(classes))
            yield indices, rows, self.prior.take(classes, axis=0), members
            units[indices] = self.parents[classes - width]
        classes, members = np.divmod(units, width)
        yield all_indices, self._rows(features), self.prior[:width].sum(axis=1), classes
        rows = self._rows(features + mix64(classes))
        yield all_indices, rows, self.prior.take(classes, axis=0), members

    def _rows(self, features: np.ndarray) -> np.ndarray:
        return (features & np.uint64(len(self.weights) - 1)).view(np.int64)

    def _odds(
        self, rows: np.ndarray, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unnormalized softmax scores and their sum."""
        scores = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            scores += self.weights.take(row, axis=0)
        np.exp(scores.clip(-20, 20, out=scores), out=scores)
        scores *= prior
        return scores, scores @ np.ones(scores.shape[1], np.float32)


def _hash_features(units: RaggedArray, word_hashes: np.ndarray | None) -> np.ndarray:
    """Return one hash per template and token, padding context before a text's start with a sentinel."""
    context = units.values if word_hashes is None else word_hashes
    position = np.arange(len(units.values)) - units.offsets[units.owners]
    features = np.empty((len(FEATURE_TEMPLATES), len(position)), np.uint64)
    for template_idx, template in enumerate(FEATURE_TEMPLATES):
        hashes = np.full(len(position), template_idx, np.uint64)
        for lag in template:
            lagged = np.where(position >= lag, np.roll(context, lag) + 1, 0)
            hashes = hashes * GOLDEN_RATIO_64 + lagged.astype(np.uint64)
        features[template_idx] = mix64(hashes)
    return features
