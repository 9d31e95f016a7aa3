"""Compress token matrices by merging similar tokens, to cut late-interaction storage and scoring.

The patches of a page are highly redundant: margins, background, repeated words. Each page's tokens
are clustered with Ward linkage, which always merges the two clusters that add the least squared
error, and every cluster is replaced by its centroid (token pooling; Clavié et al., 2024).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import (
    from_matrices,
    from_rows,
    group_row_indices,
    to_rows,
)
from foliovec.functions.matrices import (
    is_matrix,
    matrix_validation_error,
    token_count,
    token_size,
)
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import PAGE_KEY
from foliovec.storage.workspace import write_table

_MERGED_SCHEMA = (
    "token_groups array<int>, embeddings array<array<float>>, squared_error double"
)
_MAX_VALUES_PER_BATCH = 1 << 21


class TokenMergeResult(NamedTuple):
    """The stored result of `merge_tokens`."""

    pages: DataFrame
    unsound: DataFrame


def merge_tokens(pages: DataFrame, folder: str, factor: int = 3) -> TokenMergeResult:
    """Merge each distinct page's tokens into `ceil(tokens / factor)` clusters and write the result.

    Other columns of `pages` are preserved, so the result can be searched and indexed like the input.
    `token_groups` maps each original token to its centroid's index in the new `embeddings`, and
    `squared_error` sums the squared distances to those centroids. Pages with an invalid matrix are
    reported with their `fault`. Merging runs map-side, so only the compressed matrices are shuffled
    for deduplication.
    """
    is_valid = is_matrix("embeddings")
    error = F.coalesce(
        matrix_validation_error("embeddings", token_size("embeddings")),
        F.lit("missing"),
    )
    validated = repartition_scan(pages).withColumn("fault", F.when(~is_valid, error))
    sanitized = validated.withColumn(
        "embeddings", F.when(F.isnull("fault"), F.col("embeddings"))
    )
    shape_cols = {
        "tokens": token_count("embeddings"),
        "dimension": token_size("embeddings"),
    }
    with_shape = sanitized.withColumns(shape_cols)
    output_schema = StructType(
        [*with_shape.drop("embeddings").schema, *StructType.fromDDL(_MERGED_SCHEMA)]
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_by_shape(batch):
                columns = sub_batch.drop_columns(
                    "embeddings"
                ).columns + _build_merged_columns(sub_batch, factor)
                yield pa.record_batch(columns, names=output_schema.names)

    merged = with_shape.mapInArrow(merge_partition, output_schema).dropDuplicates(
        PAGE_KEY
    )
    stored = write_table(
        merged.withColumn("is_sound", F.isnull("fault")), folder, ["is_sound"]
    )
    valid_pages = stored.filter("is_sound").drop("is_sound", "fault")
    return TokenMergeResult(
        valid_pages, stored.filter("NOT is_sound").select(*PAGE_KEY, "fault")
    )


def compute_ward_clusters(matrices: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return a cluster label for each token of a (pages, tokens, dimension) array.

    Clusters are numbered in order of their first token, and each step is vectorized across pages.
    Each cluster caches its nearest neighbor, and a merge never lowers another pair's cost, so the
    time per page is roughly quadratic in the token count rather than cubic.
    """
    page_idx = np.arange(len(matrices))
    token_idx = np.arange(matrices.shape[1])
    centered = matrices - matrices.mean(axis=1, keepdims=True)
    squared_norms = np.square(centered).sum(axis=2)
    costs = (
        squared_norms[:, :, None] + squared_norms[:, None]
    ) / 2 - centered @ centered.swapaxes(1, 2)
    costs[:, token_idx, token_idx] = np.inf
    sizes = np.ones(squared_norms.shape)
    roots = np.tile(token_idx, (len(page_idx), 1))
    neighbors = costs.argmin(axis=2)
    min_costs = costs.min(axis=2)

    for _ in range(len(token_idx) - num_clusters):
        best = min_costs.argmin(axis=1)
        dst, src = np.sort([best, neighbors[page_idx, best]], axis=0)
        dst_size = sizes[page_idx, dst, None]
        src_size = sizes[page_idx, src, None]
        # Lance-Williams update: the cost of merging the new cluster with every other cluster.
        new_costs = (dst_size + sizes) * costs[page_idx, dst] + (
            src_size + sizes
        ) * costs[page_idx, src]
        new_costs = (new_costs - sizes * min_costs[page_idx, best, None]) / (
            dst_size + src_size + sizes
        )
        costs[page_idx, dst] = costs[page_idx, :, dst] = new_costs
        costs[page_idx, src] = costs[page_idx, :, src] = min_costs[page_idx, src] = (
            np.inf
        )
        sizes[page_idx, dst] += sizes[page_idx, src]
        roots = np.where(roots == src[:, None], dst[:, None], roots)

        neighbors[page_idx, src], neighbors[page_idx, dst] = -1, src
        is_stale = (neighbors == dst[:, None]) | (neighbors == src[:, None])
        stale_rows = costs[is_stale]
        neighbors[is_stale], min_costs[is_stale] = stale_rows.argmin(
            axis=1
        ), stale_rows.min(axis=1)

    return np.take_along_axis(np.cumsum(roots == token_idx, axis=1) - 1, roots, axis=1)


def _split_by_shape(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for group in group_row_indices(
        pa.table(batch), ["tokens", "dimension"]
    ).to_pylist():
        num_tokens = group["tokens"] or 1
        row_indices = group["row_list"]
        batch_size = max(
            1,
            _MAX_VALUES_PER_BATCH
            // (num_tokens * max(num_tokens, group["dimension"] or 1)),
        )
        for start in range(0, len(row_indices), batch_size):
            yield batch.take(row_indices[start : start + batch_size])


def _build_merged_columns(batch: pa.RecordBatch, factor: int) -> list[pa.Array]:
    num_pages, num_tokens, dim = len(batch), *(
        pc.max(batch[n]).as_py() for n in ("tokens", "dimension")
    )
    if num_tokens is None:
        dtypes = pa.list_(pa.int32()), batch["embeddings"].type, pa.float64()
        return [pa.nulls(num_pages, dtype) for dtype in dtypes]
    matrices = (
        to_rows(batch["embeddings"], dim)
        .reshape(num_pages, num_tokens, dim)
        .astype(np.float64)
    )
    labels = compute_ward_clusters(matrices, -(-num_tokens // factor))
    membership = (labels[:, None] == np.arange(labels.max() + 1)[:, None]).astype(
        np.float64
    )
    centroids = membership @ matrices / membership.sum(axis=2, keepdims=True)
    squared_errors = np.square(
        matrices - np.take_along_axis(centroids, labels[:, :, None], axis=1)
    )
    return [
        from_rows(labels.astype(np.int32)),
        from_matrices(centroids),
        pa.array(squared_errors.sum((1, 2))),
    ]
