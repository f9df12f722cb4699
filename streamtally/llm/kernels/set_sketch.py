"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch for sets of hashes.

Each register maps every element to an exponentially distributed value and stores only the truncated
logarithm of the minimum. The probability that two sets have equal values in a register approximates
their Jaccard similarity.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from streamtally.llm.kernels.arrays import mix64

REGISTER_DTYPE = np.dtype("<u2")

_ELEMENTS_PER_BATCH = 1 << 9
_SEARCH_STEPS = 12


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. Only sketches built with the same parameters can be merged or compared.

    Attributes:
        size: The number of registers.
        base: The ratio between consecutive register levels.
        rate: The rate of the exponential distribution. With these defaults, 16 bits cover sets of
            1 to 10^18 elements.
    """

    size: int = 256
    base: float = 1.001
    rate: float = 20.0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32) | 1

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of well-mixed 64-bit hashes. An empty set gives zeros."""
        elements = (elements >> 32).astype(np.uint32) | 1
        registers = np.zeros(self.size, REGISTER_DTYPE)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            hashes = np.multiply.outer(
                elements[start : start + _ELEMENTS_PER_BATCH], self._multipliers
            )
            min_values = -np.log1p(hashes.min(axis=0) / -(2.0**32)) / self.rate
            levels = np.floor(1 - np.log(min_values) / np.log(self.base))
            registers = self.merge(
                registers, levels.clip(0, 0xFFFF).astype(REGISTER_DTYPE)
            )
        return registers

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of sets from their registers and cardinalities.

        The counts of greater, smaller and equal registers follow a multinomial distribution. The
        log-likelihood is concave in the similarity, so bisection finds the maximum likelihood estimate.
        """
        n_greater = (left > right).sum(axis=-1)
        n_smaller = (left < right).sum(axis=-1)
        left_fraction = left_size / (left_size + right_size)

        def log_likelihood(similarity: np.ndarray) -> np.ndarray:
            p_greater = self._lead_chance(
                left_fraction - (1 - left_fraction) * similarity
            )
            p_smaller = self._lead_chance(
                1 - left_fraction - left_fraction * similarity
            )
            n_equal = self.size - n_greater - n_smaller
            return (
                n_greater * np.log(p_greater)
                + n_smaller * np.log(p_smaller)
                + n_equal * np.log1p(-p_greater - p_smaller)
            )

        low = np.zeros_like(left_fraction)
        width = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            is_increasing = log_likelihood(low + 1.01 * width) > log_likelihood(
                low + 0.99 * width
            )
            low = low + is_increasing * width
        return low + width / 2

    def _lead_chance(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return P(a set's register is greater), given the fraction of the union unique to that set."""
        return -np.log1p(-exclusive_fraction * (self.base - 1) / self.base) / np.log(
            self.base
        )
