"""SetSketch construction and joint estimation of Jaccard similarity.

Both follow Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021).
"""

from __future__ import annotations

import math

import numpy as np

from tillbook.llm.hashing import GOLDEN_GAMMA, mix64

REGISTERS = 256
# With this base and rate, 16-bit registers support sets of up to 10**18 elements.
_BASE = 1.001
_RATE = 20.0


def sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each consecutive set of 64-bit ``elements``.

    Each element generates exponentially spaced points and assigns them to random registers. A
    register stores the truncated negative logarithm of its minimum point, so the sketch of a union
    is the element-wise maximum of the sketches. An element is dropped once its points are too
    large to update any register.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    rows = np.arange(len(sizes)).repeat(sizes)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn + max(1, n_drawn // 3), dtype=np.uint64
        )
        bits = mix64(draw_indices[:, None] * GOLDEN_GAMMA + elements)
        uniform = ((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2**52
        points = last_points - np.log(uniform).cumsum(axis=0)
        register_indices = rows * REGISTERS + (bits & np.uint64(REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())

        active = points[-1] < minima.max(axis=1)[rows]
        elements = elements[active]
        rows = rows[active]
        last_points = points[-1][active]
        n_drawn += len(draw_indices)
    registers = np.floor(1 - np.log(minima / (_RATE * REGISTERS)) / math.log(_BASE))
    return registers.clip(0, 2**16 - 1).astype("<u2")


def choose_lsh_bands(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest bands meeting ``max_miss_rate`` at ``threshold``."""
    for width in range(16, 0, -1):
        for bands in range(1, REGISTERS // width + 1):
            if (1 - threshold**width) ** bands <= max_miss_rate:
                return bands, width
    raise ValueError(
        f"{REGISTERS} registers are too few for a threshold of {threshold}"
    )


class SketchPairs:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_above = _prob_higher_register(self._share - (1 - self._share) * similarity)
        p_below = _prob_higher_register(1 - self._share - self._share * similarity)
        n_equal = REGISTERS - self._above - self._below
        unequal_term = self._above * np.log(p_above) + self._below * np.log(p_below)
        return unequal_term + n_equal * np.log1p(-p_above - p_below)

    def estimate(self) -> np.ndarray:
        """Find the similarity that maximizes the concave log likelihood, by ternary search."""
        low = np.zeros(len(self._share))
        high = self._highest
        for _ in range(24):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(increasing, left, low)
            high = np.where(increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, max_miss_rate: float) -> np.ndarray:
        """Flag the pairs that pass the size bound and likelihood-ratio test for ``threshold``."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        plausible = (estimate >= threshold) | (log_ratio >= math.log(max_miss_rate))
        return plausible & (self._highest >= threshold)


def _prob_higher_register(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(this set's register is higher), given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (1 - 1 / _BASE)
    ) / math.log(_BASE)
