"""Sort keys that order vectors along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_COORDINATE_BITS = 16
_NUM_LANDMARKS = 257


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates below 2 ** bits, as left-aligned big-endian bytes.

    Uses Skilling's algorithm ("Programming the Hilbert Curve", 2004): undo the curve's reflections and axis swaps
    from the coarsest level down, then interleave the bits and decode them as a Gray code.
    """
    axes = np.array(coordinates.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint32(2**level - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axis ^= swap_mask
            axes[0] ^= reflect_mask | swap_mask
    interleaved_bits = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(interleaved_bits, axis=0).T, axis=1)


@dataclass(frozen=True)
class ShiftedCurve:
    """A Hilbert curve over a random projection, with its grid offset by a random `shift`.

    Projected coordinates are rank-normalized against the quantiles in `landmarks`, so that outliers and dense
    clusters do not waste grid resolution. Neighbours separated by a cell boundary on one curve are likely to share
    a cell on another.
    """

    directions: np.ndarray
    landmarks: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_dimensions: int, rng: np.random.Generator
    ) -> "ShiftedCurve":
        """Fit a curve with at most `max_dimensions` dimensions to a sample of the vectors."""
        input_dim = sample.shape[1]
        directions = np.linalg.qr(
            rng.standard_normal((input_dim, min(max_dimensions, input_dim)))
        ).Q
        landmarks = np.quantile(
            sample @ directions, np.linspace(0, 1, _NUM_LANDMARKS), axis=0
        )
        return cls(directions, landmarks.T, rng.random(directions.shape[1]))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of key bytes per vector. The keys sort in curve order."""
        projected = (vectors @ self.directions).T
        quantile_levels = np.linspace(0, 1, _NUM_LANDMARKS)
        ranks = [
            np.interp(values, quantiles, quantile_levels)
            for values, quantiles in zip(projected, self.landmarks)
        ]
        return compute_hilbert_keys(
            (np.nan_to_num(np.column_stack(ranks)) + self.shift)
            * 2 ** (_COORDINATE_BITS - 1),
            _COORDINATE_BITS,
        )
