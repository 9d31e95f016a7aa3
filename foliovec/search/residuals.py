"""Product quantisation of token residuals relative to their cell centroids (Jégou et al., 2011).

A token is stored as its norm plus one byte per subvector: the index of the nearest codeword in that
subvector's codebook. Its dot product with a query token is then the query's dot product with the
centroid, already computed during routing, plus one table lookup per subvector.
"""

from typing import NamedTuple

import numpy as np

from foliovec.functions.arrays import normalize_rows
from foliovec.learning import lloyd

SAMPLED_TOKENS = 8192

_SLICES, _ENTRIES = 16, 256
_TRAINING_STEPS = 6


class ResidualCodes(NamedTuple):
    """A product quantiser with `codebooks` of shape subvectors x codewords x dimensions."""

    codebooks: np.ndarray

    @classmethod
    def fit(cls, residuals: np.ndarray) -> "ResidualCodes":
        """Fit codebooks to a sample, zero-padding those with too few distinct subvectors."""
        subvectors = _split_subvectors(residuals)
        codebooks = np.zeros(
            (len(subvectors), _ENTRIES, subvectors.shape[2]), np.float32
        )
        for codebook, samples in zip(
            codebooks, subvectors if len(residuals) else (), strict=False
        ):
            codewords = lloyd.refine_centres(
                samples, lloyd.init_random_centres(samples, _ENTRIES), _TRAINING_STEPS
            )
            codebook[: len(codewords)] = codewords
        return cls(codebooks)

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        """Return the nearest codeword indices as a residuals x subvectors matrix."""
        codes = map(lloyd.nearest_centres, _split_subvectors(residuals), self.codebooks)
        return np.column_stack(list(codes)).astype(np.uint8)

    def products(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the queries x residuals dot products for the residuals encoded in `codes`."""
        lookup_tables = self.codebooks @ _split_subvectors(queries).swapaxes(1, 2)
        return sum(
            table.take(code, axis=0)
            for table, code in zip(lookup_tables, codes.T, strict=True)
        ).T


def compute_residuals(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """L2-normalize each vector and subtract its centroid."""
    return (normalize_rows(vectors) - centroids).astype(np.float32)


def _split_subvectors(rows: np.ndarray) -> np.ndarray:
    """Split rows of any dimension into a zero-padded subvectors x rows x dimensions array."""
    subvector_dim = -(-rows.shape[1] // _SLICES)
    padded = np.pad(rows, [(0, 0), (0, -rows.shape[1] % subvector_dim)])
    return padded.reshape(
        len(rows), padded.shape[1] // subvector_dim, subvector_dim
    ).swapaxes(0, 1)
