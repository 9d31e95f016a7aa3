"""Compare entries within hash buckets without a pairwise self-join.

A small bucket is compared in a single task. A skewed bucket is split into blocks, and each pair
of blocks (a tile) becomes a separate unit of work, so no task holds more than two blocks of a
bucket. Kernels return a spanning forest of the edges they find instead of every edge.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.components import connected_components
from foliovec.scaling.joins import lookup_join
from foliovec.storage.workspace import materialize

# Takes a batch of complete, contiguous tiles and the n + 1 row offsets that delimit them.
TileKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]

# Expected number of sampled entries per full block when detecting skewed buckets.
_SAMPLES_PER_BLOCK = 64


def sample_nodes(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Sample `nodes` to estimate bucket skew. The sample affects the plan, never the result."""
    return nodes.sample(_sample_fraction(block_rows), seed=0)


def estimate_bucket_size(block_rows: int) -> Column:
    """Return an aggregate that estimates the full entry count from a `sample_nodes` sample."""
    return F.count("*") / _sample_fraction(block_rows)


def find_skewed_buckets(sampled_entries: DataFrame, block_rows: int) -> DataFrame:
    """Return each `bucket` estimated to exceed one block, with its `bucket_size`."""
    sizes = sampled_entries.groupBy("bucket").agg(
        estimate_bucket_size(block_rows).alias("bucket_size")
    )
    return materialize(sizes.filter(F.col("bucket_size") > block_rows), "crowded")


def _sample_fraction(block_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_BLOCK / block_rows)


def compare_in_tiles(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Run `kernel` over tiles that cover each pair of entries in a bucket exactly once.

    `entries` must have `node` and `bucket_size` columns. The size may be approximate, or null for
    small buckets. The kernel receives an extra `side` column: in a tile with side 0 it must compare
    all pairs, and in any other tile only the pairs between side -1 and side 1.
    """
    num_blocks = F.coalesce(F.ceil(F.col("bucket_size") / block_rows), F.lit(1))
    block = F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("_other")
    tile_exprs = {
        "tile": F.least(block, other_block) * num_blocks
        + F.greatest(block, other_block),
        "side": F.sign(block - other_block).cast("tinyint"),
    }
    tile_key = [*bucket_cols, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_key(batches, tile_key):
            yield kernel(batch, bounds)

    return (
        entries.withColumn("_other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(tile_exprs)
        .drop("_other", "bucket_size")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "side")
        .mapInArrow(compare_partition, schema)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by non-null `key_cols` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in key_cols
        ]
        bounds = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        pending = [batch[bounds[-1] :]]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
    for batch in pending:
        yield batch, np.array([0, len(batch)])


class UnionFind:
    """Vectorized union-find over the integers in `range(size)`."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair and compress paths so every element points directly to its root."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to distinct `nodes`: the minimum `first_id` per connected component."""
    connected = nodes.select("node", "first_id").join(
        connected_components(edges), "node"
    )
    component_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(
        connected, component_ids, ["component"], "inner", spread_by=["node"]
    )
    return nodes.join(
        labelled.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))
