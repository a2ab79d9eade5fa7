"""Maximal scoring segments of a sequence, and the statistical significance of their scores.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999),
and Karlin and Altschul, "Methods for Assessing the Statistical Significance of Molecular Sequence
Features" (1990).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Added to every length, as the extreme value distribution overstates the significance of
# low-scoring segments in very short texts.
_EDGE_LENGTH = 50

# The fraction of labels assumed to be incorrect during calibration.
_LABEL_NOISE = 0.005


class Segment(NamedTuple):
    """The span ``first`` to ``last``, over which the cumulative sum increases by ``score``."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Return all maximal scoring segments in sequence order.

    These are the highest-scoring segment and, recursively, those to its left and right.

    Args:
        positive_segments: One segment per item with a positive score. Other items only lower the
            cumulative sum, so the scan can skip them.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for segment in positive_segments:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].low >= segment.low:
                index = nearest_lower[index]
            if index < 0 or segments[index].high >= segment.high:
                break
            segment = Segment(
                segments[index].first, segment.last, segments[index].low, segment.high
            )
            merge_start, index = index, nearest_lower[index]
            del segments[merge_start:], nearest_lower[merge_start:]
        segments.append(segment)
        nearest_lower.append(index)
    return segments


class ExtremeValueLaw(NamedTuple):
    """The Karlin-Altschul extreme value distribution of segment scores.

    A random sequence of ``n`` items is expected to contain ``K * n * exp(-decay * score)``
    segments that reach ``score``.
    """

    log_k: float
    decay: float = 1.0

    def expected(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the E-values for the given scores and sequence lengths."""
        return (lengths + _EDGE_LENGTH) * np.exp(self.log_k - self.decay * scores)

    def confidence(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Gumbel probability that a random sequence stays below each score."""
        return np.exp(-self.expected(scores, lengths))

    def calibrated(
        self, scores: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "ExtremeValueLaw":
        """Fit a distribution to the labels by grid search, with a prior centred on this one."""

        def loss(candidate: ExtremeValueLaw) -> float:
            probabilities = _LABEL_NOISE + (
                1 - 2 * _LABEL_NOISE
            ) * candidate.confidence(scores, lengths)
            prior_penalty = ((candidate.log_k - self.log_k) / 3) ** 2 + (
                np.log(candidate.decay / self.decay) * 2
            ) ** 2
            return (
                prior_penalty / 2
                - np.log(np.where(labels, probabilities, 1 - probabilities)).sum()
            )

        candidates = [
            ExtremeValueLaw(float(self.log_k + shift), float(self.decay * factor))
            for shift in np.linspace(-10, 10, 81)
            for factor in np.geomspace(1 / 8, 4, 16)
        ]
        return min(candidates, key=loss)
