"""Detect near-duplicate documents with SimHash, using Golay-code fuzzy hashing for candidates.

The search is exact: any two fingerprints within the Hamming distance threshold share a bucket key
(see `golay`), and every candidate pair is verified. Texts are read once, and only fingerprints
are shuffled.

The key space is fixed, so with billions of documents, buckets fill up with unrelated fingerprints.
Oversized buckets are split by applying the pigeonhole principle again: given d + 1 disjoint bit
masks, two fingerprints within Hamming distance d must match on at least one.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foliovec.llm import golay
from foliovec.llm.buckets import (
    UnionFind,
    compare_in_tiles,
    find_skewed_buckets,
    estimate_bucket_size,
    sample_nodes,
    with_component_ids,
)
from foliovec.llm.corpus import text_bytes
from foliovec.scaling.joins import lookup_join
from foliovec.storage.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs` (`doc_id`, `text`).

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is
    the smallest id in the connected component. `block_rows` limits how much of one bucket a task
    processes and does not affect the result.

    Null, empty or blank text has fingerprint 0 and is matched normally. Duplicate rows each
    produce an output row. Null ids are ignored when choosing `component_id`, so it is null only
    if all ids in the component are. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
        )
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes"
    )
    components = with_component_ids(
        nodes, _find_duplicate_pairs(nodes.select("node"), max_distance, block_rows)
    )
    clustered = lookup_join(
        fingerprints, components, ["node"], "inner", spread_by=["doc_id"]
    )
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a column with the 64-bit SimHash of the full text, as a signed long.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 hash of more than half of
    the shingles, including duplicates. Text shorter than `shingle_words` words is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text_bytes(text))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        num_shingles += batch.size
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _find_duplicate_pairs(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return enough verified pairs of distinct fingerprints to span each connected component."""
    entries = _build_sized_entries(nodes, max_distance, block_rows)
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return compare_in_tiles(
        entries, ["bucket"], block_rows, verify, "left long, right long"
    )


def _build_sized_entries(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Build entries with `bucket_size`, splitting skewed buckets while that reduces the shuffle."""
    entries = _build_bucket_entries(nodes)
    sample = _build_bucket_entries(sample_nodes(nodes, block_rows))
    for level in count():
        skewed_buckets = find_skewed_buckets(sample, block_rows)
        masks = _build_bit_masks(max_distance + 1, level)
        to_split = skewed_buckets.filter(F.col("bucket_size") > len(masks) * block_rows)
        if not to_split.isEmpty():
            to_split = materialize(
                _select_buckets_to_split(sample, to_split, masks, block_rows), "split"
            )
        if to_split.isEmpty():
            return lookup_join(
                entries, skewed_buckets, ["bucket"], "left", spread_by=["node"]
            )
        entries = _split_buckets(entries, to_split, masks)
        sample = materialize(_split_buckets(sample, to_split, masks), "sample")


def _build_bit_masks(num_masks: int, level: int) -> list[int]:
    """Partition the 64 bits evenly into disjoint masks, regrouping the bits at each level."""
    bits = np.arange(64)
    mask_ids = (bits + level * (bits // num_masks)) % num_masks
    return [int((1 << bits[mask_ids == mask_id]).sum()) for mask_id in range(num_masks)]


def _sub_bucket_keys(masks: list[int]) -> Column:
    node = F.col("node")
    return F.array(
        *(F.xxhash64("bucket", F.lit(mask), node.bitwiseAND(mask)) for mask in masks)
    )


def _select_buckets_to_split(
    sample: DataFrame, skewed_buckets: DataFrame, masks: list[int], block_rows: int
) -> DataFrame:
    """Return the skewed buckets for which splitting shuffles fewer rows than tiling alone.

    Near-duplicates share most of their bits, so splitting a bucket dominated by them would only
    replicate its rows. Such buckets are not split.
    """

    def estimate_shuffle_rows(size_col: str) -> Column:
        return F.col(size_col) * F.ceil(F.col(size_col) / block_rows)

    return (
        lookup_join(sample, skewed_buckets, ["bucket"], "inner", spread_by=["node"])
        .withColumn("part", F.explode(_sub_bucket_keys(masks)))
        .groupBy("bucket", "bucket_size", "part")
        .agg(estimate_bucket_size(block_rows).alias("part_size"))
        .groupBy("bucket", "bucket_size")
        .agg(F.sum(estimate_shuffle_rows("part_size")).alias("split_rows"))
        .filter(F.col("split_rows") < estimate_shuffle_rows("bucket_size"))
        .select("bucket", "bucket_size")
    )


def _split_buckets(
    entries: DataFrame, to_split: DataFrame, masks: list[int]
) -> DataFrame:
    joined = lookup_join(entries, to_split, ["bucket"], "left", spread_by=["node"])
    buckets = F.nvl2(
        "bucket_size", _sub_bucket_keys(masks), F.array(F.col("bucket").cast("long"))
    )
    return joined.select(F.explode(buckets).alias("bucket"), "node")


def _build_bucket_entries(nodes: DataFrame) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = golay.bucket_keys(
                fingerprints := batch["node"].to_numpy()
            )
            yield pa.record_batch({"bucket": keys, "node": fingerprints[row_indices]})

    return nodes.mapInArrow(assign_buckets, "bucket int, node long")


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidates by Hamming distance and return (node, component root) edges.

    Each iteration compares every entry with its next candidate, vectorized across all tiles.
    """
    fingerprints = tiles["node"].to_numpy()
    sides = tiles["side"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    left = np.flatnonzero(sides <= 0)
    right = np.repeat(bounds[1:], np.diff(bounds))[left] - 1
    while (is_active := (left < right) & (sides[right] >= 0)).any():
        left, right = left[is_active], right[is_active]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
        right -= 1
    non_roots = np.flatnonzero(union_find.roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"left": nodes[non_roots], "right": nodes[union_find.roots[non_roots]]}
    )
