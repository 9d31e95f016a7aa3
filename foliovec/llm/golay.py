"""Fuzzy hashing with the binary Golay code: similar 64-bit fingerprints share at least one key.

The (23, 12, 7) code is perfect, so every 23-bit word decodes to exactly one of 4,096 codewords.
A fingerprint is split into three segments, each padded to 23 bits. At a Hamming distance of up to
four, either one segment is identical or two segments differ by one bit each. The first case is
covered by a key per segment, and the second by keys that pair the codeword indices of two segments.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word lies within one bit of the Hamming spheres of at most five codewords besides its own.
_MAX_NEARBY_INDICES = 6


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and bucket keys, about 33 for each of the int64 `fingerprints`."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    rows = [np.arange(len(fingerprints))] * len(segments)
    keys = list(segments)
    for first, second in combinations(
        [_nearby_indices(words) for words in segments], 2
    ):
        row, i, j = np.nonzero((first >= 0)[:, :, None] & (second >= 0)[:, None, :])
        rows.append(row)
        keys.append(first[row, i] << _INDEX_BITS | second[row, j])
    prefixed_keys = [
        table_id << (2 * _INDEX_BITS) | values for table_id, values in enumerate(keys)
    ]
    return np.concatenate(rows), np.concatenate(prefixed_keys).astype(np.int32)


def _nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's codeword index and any lower indices one bit flip away, padded with -1.

    Two words one bit apart both list the lower of their two indices, so the higher is not needed.
    """
    indices = (words >> _CHECK_BITS)[:, None] ^ _index_corrections()[_syndromes(words)]
    neighbors = indices[:, 1:]
    neighbors[neighbors >= indices[:, :1]] = -1
    return indices


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainders of `words` divided by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _index_corrections() -> np.ndarray:
    """Return per-syndrome XOR masks from a word's upper bits to its own, then nearby, indices."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    flips = np.array([0, *bits])
    masks = (
        flips ^ error_by_syndrome[_syndromes(error_by_syndrome[:, None] ^ flips)]
    ) >> _CHECK_BITS
    return np.array(
        [
            np.resize(list(dict.fromkeys(row)), _MAX_NEARBY_INDICES)
            for row in masks.tolist()
        ]
    )
