"""Minimal perfect hashing of 128-bit keys using a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and sets the bits that exactly one key maps
to. A key's slot is the rank of its bit among all set bits, so n keys map to slots 0 to n - 1 using
about 3.3 bits per key. Keys are not stored, so an unknown key maps to an arbitrary slot or to none.
"""

import numpy as np

_BITS_PER_KEY = 2
# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class PerfectHash:
    """Minimal perfect hash function.

    `words` holds the concatenated bit arrays, and `widths` holds each level's size in 64-bit words.
    """

    def __init__(self, words: np.ndarray, widths: list[int]):
        self.words, self.widths = words, widths
        popcounts = np.bitwise_count(words)
        self._ranks = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct `keys`, an n x 2 array of unsigned 64-bit halves."""
        levels = []
        while len(keys):
            width = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), width)
            has_single_key = np.bincount(positions, minlength=64 * width) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]), list(map(len, levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for an unknown key that maps to no set bit."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, width in enumerate(self.widths):
            word_indices, bit_offsets = np.divmod(
                _bit_positions(keys[pending], level, width), 64
            )
            word_indices += level_offset
            words = self.words[word_indices]
            masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = (words & masks) > 0
            ranks = self._ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + width
        return slots


def _bit_positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (
        _mix_bits(_mix_bits(keys[:, 0] + level) ^ keys[:, 1]) % (64 * width)
    ).astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
