"""The best labels for whole sequences, by Viterbi's algorithm, for use inside tasks.

Scores are whole numbers. Only the transitions that occurred have a weight, so a step costs as much
as there are of those, however many labels there are. Many sequences take their steps together.
"""

from __future__ import annotations

import numpy as np


class Transitions:
    """Going from one label to another costs the first's toll, less the pair's positive weight."""

    def __init__(
        self,
        tolls: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ):
        # Every label can also be reached for nothing, from a last source that stands for the best.
        self.labels, self._tolls = len(tolls), tolls
        targets = np.append(targets, np.arange(self.labels))
        order = np.argsort(targets, kind="stable")
        self._sources = np.append(sources, np.full(self.labels, self.labels))[order]
        self._weights = np.append(weights, np.zeros(self.labels, np.int64))[order]
        self._starts = targets[order].searchsorted(np.arange(self.labels))

    def best_labels(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A label per word, from each word's ``scores`` for all labels, sequence after sequence.

        Of equally good paths, the one with the smaller label at its last difference wins.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        firsts = (lengths.cumsum() - lengths)[longest_first]
        running = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        totals = scores.astype(np.int64)
        came_from = np.zeros(scores.shape, np.int32)
        for step in range(1, len(running)):
            words = firsts[: running[step]] + step
            gained, came_from[words] = self._step(totals[words - 1])
            totals[words] += gained - gained.max(axis=1, keepdims=True)
        best = totals.argmax(axis=1)
        for step in range(len(running) - 1, 0, -1):
            words = firsts[: running[step]] + step
            best[words - 1] = came_from[words, best[words]]
        return best

    def _step(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per label the best total on arriving, and from where. The source rides in low digits."""
        last = self.labels - 1
        leaving = (totals - self._tolls) * self.labels + np.arange(last, -1, -1)
        leaving = np.column_stack([leaving, leaving.max(axis=1)])
        offers = leaving[:, self._sources] + self._weights * self.labels
        gained, source = np.divmod(
            np.maximum.reduceat(offers, self._starts, axis=1), self.labels
        )
        return gained, last - source
