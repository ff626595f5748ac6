"""One-bit quantisation of randomly rotated unit vectors (Gao and Long, "RaBitQ", 2024).

A vector's code is the signs of its rotated components, interpreted as a hypercube vertex. Its correction factor is
the inner product of that vertex with the vector. The inner product of the vertex with any other vector, divided by
the factor, is an unbiased estimate of the two vectors' inner product, with a known standard error.
"""

from __future__ import annotations

import numpy as np

# Low-dimensional vectors are projected up to this size; otherwise the estimates are too coarse to prune candidates.
MIN_BITS = 64


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow. Rows must be non-zero."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantiser:
    """RaBitQ quantiser for a fixed vector dimension. The rotation is seeded, so each task can rebuild it locally."""

    def __init__(self, dim: int, seed: int) -> None:
        self.bits = max(MIN_BITS, -(-dim // 8) * 8)
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dim]).standard_normal((self.bits, dim))
        )
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed code and the correction factor for each row."""
        rotated = self.rotate(unit_vectors)
        return (
            np.packbits(rotated > 0, axis=1),
            np.abs(rotated).sum(axis=1) / self.bits**0.5,
        )

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Estimate inner products, returning one row per code and one column per rotated vector."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors[:, None] * self.bits**0.5)) @ rotated.T

    def error_bounds(
        self, factors: np.ndarray, min_cosine: float, deviations: float
    ) -> np.ndarray:
        """Bound each code's underestimation error for vectors with true cosine similarity of at least ``min_cosine``.

        Only the other vector's component orthogonal to the encoded vector adds error. The bound fails with probability
        below exp(-deviations ** 2 / 2).
        """
        std_error = (
            np.sqrt(
                np.maximum(1 - factors**2, 0) * (1 - min_cosine**2) / (self.bits - 1)
            )
            / factors
        )
        return deviations * std_error + self.bits * np.finfo(np.float32).eps
