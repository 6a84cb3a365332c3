"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

A vector's code is the signs of its rotated coordinates, interpreted as a unit vector. The code's
inner product with another vector, divided by its inner product with the original vector (the stored
*correction factor*), is an unbiased estimate of the true inner product. To act as the query side of
a pair, each vector also stores its rotated coordinates, quantized to four bits with stochastic
rounding. This is also unbiased, and reduces each estimate to a few popcounts.
"""

from typing import NamedTuple

import numpy as np

_MIN_BITS = 128
_PLANES = 4
_FACTORS = 3


class BinaryCodes(NamedTuple):
    """Binary codes for a batch of vectors, one row per vector."""

    signs: np.ndarray  # sign bits, packed 64 coordinates per word
    planes: np.ndarray  # bit planes of the quantized coordinates, packed the same way
    correction: np.ndarray
    lowest: np.ndarray  # dequantized coordinate = lowest + step * 4-bit level
    step: np.ndarray

    @classmethod
    def encode(cls, unit_vectors: np.ndarray, seed: int) -> "BinaryCodes":
        dimensions = unit_vectors.shape[1]
        num_bits = max(_MIN_BITS, -(-dimensions // 64) * 64)
        rng = np.random.default_rng([seed, dimensions])
        rotated = unit_vectors @ _random_rotation(rng, num_bits, dimensions).T
        lowest = rotated.min(axis=1)
        step = (rotated.max(axis=1) - lowest) / (2**_PLANES - 1)
        scaled = (rotated - lowest[:, None]) / step[:, None]
        levels = (scaled + rng.random(num_bits)).astype(np.uint8)
        planes = np.stack(
            [_pack_bits(levels >> plane & 1) for plane in range(_PLANES)], axis=1
        )
        correction = np.abs(rotated).sum(axis=1) / np.sqrt(num_bits)
        return cls(_pack_bits(rotated > 0), planes, correction, lowest, step)

    def to_rows(self) -> np.ndarray:
        """Serialize the codes to one row of bytes per vector."""
        factors = np.column_stack([self.correction, self.lowest, self.step]).astype(
            np.float32
        )
        parts = (factors, self.signs, self.planes.reshape(len(self.signs), -1))
        return np.hstack([part.view(np.uint8) for part in parts])

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> "BinaryCodes":
        factors = rows[:, : 4 * _FACTORS].copy().view(np.float32)
        words = (
            rows[:, 4 * _FACTORS :]
            .copy()
            .view(np.uint64)
            .reshape(len(rows), 1 + _PLANES, -1)
        )
        return cls(words[:, 0].copy(), words[:, 1:].copy(), *factors.T)

    @property
    def bits(self) -> int:
        return 64 * self.signs.shape[1]

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return unbiased inner product estimates for the given pairs of vector indices."""
        masked_planes = self.signs.take(left, axis=0)[:, None] & self.planes.take(
            right, axis=0
        )
        signed_level_sums = (
            2 * _sum_of_levels(masked_planes) - _sum_of_levels(self.planes)[right]
        )
        sign_sums = (
            2 * np.bitwise_count(self.signs).sum(axis=1, dtype=np.float32) - self.bits
        )
        inner_product = (
            self.step[right] * signed_level_sums + self.lowest[right] * sign_sums[left]
        )
        return inner_product / (self.correction[left] * self.bits**0.5)

    def deviations(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Bound the estimates' standard errors, assuming cosine similarity >= ``min_cosine``."""
        code_variance = (
            (1 - min_cosine**2)
            * np.maximum(1 - self.correction**2, 0)
            / (self.bits - 1)
        )
        rounding_variance = self.step**2 / 4
        return (
            np.sqrt(code_variance[left] + rounding_variance[right])
            / self.correction[left]
        )


def _random_rotation(
    rng: np.random.Generator, num_bits: int, dimensions: int
) -> np.ndarray:
    """Sample a uniform random rotation, omitting the columns that only multiply zero padding."""
    q, r = np.linalg.qr(rng.standard_normal((num_bits, dimensions)))
    return q * np.sign(np.diag(r))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _sum_of_levels(planes: np.ndarray) -> np.ndarray:
    bit_weights = np.repeat(2 ** np.arange(_PLANES), planes.shape[2]).astype(np.float32)
    return np.bitwise_count(planes).reshape(-1, len(bit_weights)) @ bit_weights
