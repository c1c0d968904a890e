"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pagetide.llm.boosting import sigmoid

AXES = 10
BITS_PER_AXIS = 4
# Maximum shift of a curve's grid, as a fraction of the data range.
MAX_SHIFT = 0.25


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """Locality-preserving orderings for maximum inner product search.

    Indexed vectors are scaled into the unit ball and lifted onto a sphere with an extra coordinate,
    while queries map to its equator. The largest inner product then corresponds to the smallest
    distance. Each curve projects the sphere onto a few random axes and quantizes them on a shifted
    grid, so vectors with a large inner product tend to have nearby indices.
    """

    radius: float
    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Fit ``num_curves`` random curves to ``sample``. No vector norm may exceed ``radius``."""
        rng = np.random.default_rng(seed)
        lifted = _lift_to_sphere(sample / radius)
        dim = max(lifted.shape[1], num_curves * AXES)
        projections = np.linalg.qr(rng.normal(size=(dim, num_curves * AXES)))[0][
            : lifted.shape[1]
        ]
        projected = lifted @ projections
        stds = np.maximum(projected.std(axis=0), 1e-12)
        shifts = rng.uniform(0, MAX_SHIFT, num_curves * AXES)
        return cls(radius, projections, projected.mean(axis=0), stds, shifts)

    def keys(self, vectors: np.ndarray, are_queries: bool = False) -> np.ndarray:
        """Return Hilbert indices with one row per vector and one column per curve."""
        norms = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if are_queries
            else self.radius
        )
        z_scores = (
            _lift_to_sphere(vectors / norms) @ self.projections - self.centres
        ) / self.spreads
        # The scaled sigmoid approximates the normal CDF, so the grid fills evenly.
        positions = (sigmoid(1.7 * z_scores) + self.shifts) / (1 + MAX_SHIFT)
        coords = (positions * 2**BITS_PER_AXIS).astype(np.int64).reshape(-1, AXES)
        return hilbert_index(coords, BITS_PER_AXIS).reshape(len(vectors), -1)


def _lift_to_sphere(vectors: np.ndarray) -> np.ndarray:
    height = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, height])
