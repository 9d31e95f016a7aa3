"""Near-duplicate embedding detection: E8 lattice hash candidates, verified by cosine similarity.

Identical vectors are first deduplicated into one node. Cell membership is computed from ids alone,
so a vector is shuffled only to cells it shares with other vectors, and only once per distinct set
of members. A pair that collides in several cells is counted in the one with the lowest id, which
gives each vector's link count without materializing the pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliovec.functions.arrays import to_rows, normalize_rows
from foliovec.llm.buckets import (
    UnionFind,
    compare_in_tiles,
    find_skewed_buckets,
    sample_nodes,
    with_component_ids,
)
from foliovec.llm.lattice import LatticeHash
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.storage.workspace import materialize

_VALID_EMBEDDING_SQL = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> abs(x) < double('Infinity'))"
)


class _SingleCellHashing:
    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.zeros((len(unit_vectors), 1), np.int64)


# Brute-force `hashing` with full recall: compares all vectors of a label, tile by tile.
SINGLE_CELL_HASHING = _SingleCellHashing()


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    hashing: LatticeHash | _SingleCellHashing | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` per row of (`vec_id`, `embedding`, `label`).

    Two vectors with the same label and length are linked if they share a cell and their cosine
    similarity, in double precision, is at least `threshold`. By default, cells are sized for the
    largest label, and recall is 99% at the threshold and nearly 100% for closer pairs.
    `component_id` is the smallest id in the connected component. `block_rows` limits how much of
    one cell a task processes and does not affect the result.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or
    non-finite value. Duplicate rows count as separate vectors linked to each other. A null id is
    never chosen to identify a component. Other columns are ignored; empty input returns no rows.
    """
    content = F.when(
        F.expr(_VALID_EMBEDDING_SQL), F.struct("label", "embedding")
    ).alias("content")
    members = vectors.select("vec_id", content)
    by_content = members.filter("content IS NOT NULL").groupBy("content")
    nodes = by_content.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    if hashing is None:
        (max_label_size,) = (
            nodes.groupBy("content.label").count().agg(F.max("count")).first()
        )
        hashing = LatticeHash.for_corpus(threshold, max_label_size or 0)

    links = compare_in_tiles(
        _build_cell_entries(nodes, hashing, block_rows),
        ["label", "length", "bucket"],
        block_rows,
        partial(_verify_candidate_pairs, threshold=threshold),
        "left long, right long, links long",
    )
    links = materialize(links, "links")
    degrees = links.groupBy(F.col("left").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats = with_component_ids(nodes, links).join(degrees, "node", "left")
    node_stats = node_stats.selectExpr(
        "content", "component_id", "copies - 1 + nvl(links, 0) AS n_links"
    )
    joined = lookup_join(
        members, node_stats.filter("n_links > 0"), ["content"], "left", ["vec_id"]
    )
    return joined.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )


def _build_cell_entries(
    nodes: DataFrame, hashing: LatticeHash, block_rows: int
) -> DataFrame:
    """Return one row per node and candidate cell, with its lower-id cells in `lower_cells`."""
    flat_nodes = nodes.select("node", "copies", "content.*")
    skewed_buckets = find_skewed_buckets(
        _filed(sample_nodes(flat_nodes, block_rows), hashing), block_rows
    )
    assignments = lookup_join(
        _filed(repartition_scan(flat_nodes), hashing),
        skewed_buckets,
        ["bucket"],
        "left",
        ["node"],
    )
    return (
        flat_nodes.join(materialize(_find_shared_cells(assignments), "cells"), "node")
        .selectExpr("*", "posexplode(cells) AS (lower_count, own)")
        .selectExpr(
            *flat_nodes.columns,
            "own.*",
            "size(embedding) AS length",
            "slice(cells.bucket, 1, lower_count) AS lower_cells",
        )
    )


def _filed(nodes: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return one row per `node` and `bucket`, a lattice cell id namespaced by label and length."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique().to_pylist():
                group = batch.filter(pc.equal(lengths, length))
                cells = hashing.cells(
                    normalize_rows(to_rows(group["embedding"], length))
                )
                cells ^= group["space"].to_numpy()[:, None]
                node_ids = np.repeat(group["node"].to_numpy(), cells.shape[1])
                yield pa.record_batch({"node": node_ids, "bucket": cells.ravel()})

    namespaced = nodes.selectExpr(
        "node", "embedding", "xxhash64(label, size(embedding)) AS space"
    )
    return namespaced.mapInArrow(assign_cells, "node long, bucket long")


def _find_shared_cells(assignments: DataFrame) -> DataFrame:
    """Return each node's sorted shared `cells`, keeping the lowest id per distinct member set.

    Skewed cells (non-null `bucket_size`) are never grouped into one window partition, so all their
    entries are kept.
    """
    is_skewed = F.isnotnull("bucket_size")
    cell_window = Window.partitionBy("bucket", F.when(is_skewed, F.col("node")))
    neighbors_hash = (
        F.bit_xor(F.xxhash64("node")).over(cell_window).bitwiseXOR(F.xxhash64("node"))
    )
    return (
        assignments.withColumn(
            "company", F.when(is_skewed, F.col("bucket")).otherwise(neighbors_hash)
        )
        .filter(is_skewed | (F.col("company") != 0))
        .repartition("node")
        .groupBy("node", "company")
        .agg(F.min("bucket").alias("bucket"), F.max("bucket_size").alias("bucket_size"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "bucket_size"))).alias(
                "cells"
            )
        )
    )


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return the linked row count and union-find root of each node that has links in a tile."""
    nodes, copies, sides = (
        tiles[name].to_numpy() for name in ("node", "copies", "side")
    )
    values = tiles["embedding"].values.to_numpy()
    offsets = tiles["embedding"].offsets.to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for start, end in pairwise(bounds.tolist()):
        unit_vectors = normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if sides[start]:
            adjacency &= sides[start:end, None] != sides[start:end]
        if adjacency.any():
            adjacency &= ~_shared_cell_mask(tiles["lower_cells"][start:end])
        if adjacency.any():
            link_counts[start:end] = (adjacency | adjacency.T) @ copies[start:end]
            union_find = UnionFind(end - start)
            union_find.link(*np.nonzero(adjacency))
            roots[start:end] = nodes[start + union_find.roots]
    return pa.record_batch(
        {"left": nodes, "right": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _shared_cell_mask(lower_cells: pa.ListArray) -> np.ndarray:
    """Return a mask of the row pairs that share a cell, using a membership bitset per cell."""
    rows = pc.list_parent_indices(lower_cells).to_numpy()
    cells, cell_indices = np.unique(
        lower_cells.flatten().to_numpy(), return_inverse=True
    )
    width = (len(lower_cells) + 63) // 64
    member_bits = np.zeros((len(cells), width), "<i8")
    np.bitwise_or.at(
        member_bits, (cell_indices, rows // 64), np.left_shift(1, rows % 64)
    )
    neighbor_bits = np.zeros((len(lower_cells), width), "<i8")
    nonempty_rows, starts = np.unique(rows, return_index=True)
    neighbor_bits[nonempty_rows] = np.bitwise_or.reduceat(
        member_bits[cell_indices], starts
    )
    return np.unpackbits(
        neighbor_bits.view(np.uint8), 1, len(lower_cells), "little"
    ).view(bool)
