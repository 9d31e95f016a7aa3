"""Locality-sensitive hashing (LSH) of unit vectors into E8 lattice cells.

Based on Jégou et al., "Query-adaptative locality sensitive hashing" (2008). Each hash table
randomly projects a unit vector onto several 8-dimensional blocks and quantizes each block to its
nearest lattice point. Together, these points determine the cell ID. Multi-probing also assigns the
vector to the adjacent cells with the closest boundaries, where near-duplicates are most likely.
"""

import math
from dataclasses import dataclass, replace
from functools import cache
from itertools import combinations, product

import numpy as np

_BLOCK_DIM = 8
# Projected distance per coordinate between two vectors at the threshold, in lattice units.
_SPREAD = 0.17
_TRIALS = 4096
_BLOCKS_PER_BATCH = 4096
_BLOCK_CHOICES = range(3, 9)
# Costs of shuffling a vector to a cell and of one pairwise comparison, relative to hashing a cell.
_SENDING_COST, _COMPARING_COST = 16, 1 / 64


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` tables, each using `blocks` lattices and `probes` probes."""

    scale: float
    tables: int
    blocks: int
    probes: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, recall: float = 0.99, blocks: int = 3, probes: int = 3
    ) -> "LatticeHash":
        """Create a hash with enough tables to reach `recall` at cosine similarity `threshold`.

        More similar pairs have higher recall. Each additional block makes collisions between
        unrelated vectors tens of times rarer, but needs about twice as many tables.
        """
        cosine = min(threshold, 1 - 1e-9)
        trial_hash = cls(_SPREAD / math.sqrt(2 - 2 * cosine), _TRIALS, blocks, probes)
        p_miss = 1 - trial_hash.meeting_chance(cosine)
        return replace(
            trial_hash, tables=math.ceil(math.log(1 - recall) / math.log(p_miss))
        )

    @classmethod
    def for_corpus(
        cls, threshold: float, num_vectors: int, recall: float = 0.99
    ) -> "LatticeHash":
        """Call `for_threshold` with the block count that minimizes search cost for `num_vectors`.

        Larger corpora get smaller cells to limit false positives per cell. Recall does not depend
        on corpus size.
        """
        default_hash = cls.for_threshold(threshold, recall)
        single_block = replace(default_hash, blocks=1, probes=0)
        p_similar, p_random = (
            single_block.meeting_chance(c) for c in (min(threshold, 1.0), 0.0)
        )

        def estimate_cost(blocks: int) -> float:
            false_positives = num_vectors * (1 + default_hash.probes) * p_random**blocks
            cell_cost = (
                1
                + _SENDING_COST * min(false_positives, 1)
                + _COMPARING_COST * false_positives
            )
            return cell_cost / p_similar**blocks

        blocks = min(_BLOCK_CHOICES, key=estimate_cost)
        return (
            default_hash
            if blocks == default_hash.blocks
            else cls.for_threshold(threshold, recall, blocks)
        )

    def meeting_chance(self, cosine: float) -> float:
        """Estimate the per-table collision probability of two vectors at this cosine similarity."""
        pair = np.array([[1, 0], [cosine, math.sqrt(1 - cosine**2)]])
        left_cells, right_cells = replace(self, tables=_TRIALS).cells(pair)
        return np.isin(left_cells, right_cells).reshape(_TRIALS, -1).any(1).mean()

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the `tables` x (1 + `probes`) int64 cell IDs for each unit vector."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, _BLOCK_DIM)
        # The lattice has period 2 along each axis, so this shift is uniform over a cell.
        shift = rng.uniform(0, 2, shape)
        # Cell IDs are linear in the doubled (integer) coordinates, so each probe adds a constant.
        multipliers = rng.integers(-(2**63), 2**63, shape)
        salts = rng.integers(-(2**63), 2**63, self.tables)
        id_offsets = (multipliers @ (2 * _e8_roots()).astype(np.int64)).reshape(
            self.tables, -1
        )
        projection = rng.normal(0, self.scale, (unit_vectors.shape[1], shift.size))

        def hash_batch(batch: np.ndarray) -> np.ndarray:
            points = (batch @ projection).reshape(-1, *shape) + shift
            nearest = nearest_points(points)
            base_ids = ((2 * nearest).astype(np.int64) * multipliers).sum(
                (2, 3)
            ) + salts
            margins = (nearest - points).reshape(-1, _BLOCK_DIM) @ _e8_roots()
            probe_indices = _take_smallest_indices(
                margins.reshape(len(batch), self.tables, -1), self.probes
            )
            probe_offsets = np.take_along_axis(id_offsets[None], probe_indices, 2)
            return np.dstack([base_ids, base_ids[..., None] + probe_offsets]).reshape(
                len(batch), -1
            )

        batch_size = max(1, _BLOCKS_PER_BATCH // (self.tables * self.blocks))
        starts = range(0, len(unit_vectors), batch_size)
        return np.concatenate(
            [hash_batch(unit_vectors[start : start + batch_size]) for start in starts]
        )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8, the union of D8 and D8 + 1/2 (Conway and Sloane)."""
    integer_points = _round_to_d8(points)
    half_points = _round_to_d8(points - 0.5) + 0.5
    error_diff = (
        np.square(points - integer_points) - np.square(points - half_points)
    ).sum(-1, keepdims=True)
    return np.where(error_diff > 0, half_points, integer_points)


def _round_to_d8(points: np.ndarray) -> np.ndarray:
    """Round to D8. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(-1, keepdims=True) == np.arange(_BLOCK_DIM)
    is_odd = rounded.sum(-1, keepdims=True) % 2 == 1
    return rounded + np.copysign(is_max_error & is_odd, error)


def _take_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values along the last axis.

    Overwrites those values with infinity. Faster than partitioning when `count` is small.
    """
    indices = np.empty((*values.shape[:-1], count), np.intp)
    for rank in range(count):
        indices[..., rank] = values.argmin(-1)
        np.put_along_axis(values, indices[..., rank, None], np.inf, -1)
    return indices


@cache
def _e8_roots() -> np.ndarray:
    """Return the 240 shortest lattice vectors (the offsets to adjacent cells) as columns."""
    axes = np.eye(_BLOCK_DIM)
    integer_roots = [
        a * u + b * v
        for u, v in combinations(axes, 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_roots = [
        signs
        for signs in product((0.5, -0.5), repeat=_BLOCK_DIM)
        if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_roots]).T
