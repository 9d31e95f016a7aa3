"""Mine training triplets: an anchor, a same-label positive, and hard negatives from other labels.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Tiles of
anchors and candidates are multiplied with Strassen's algorithm, and each tile's scores are pushed
to top-k heaps: first one per anchor for its positives, then one per positive for the score window
just below it. Heaps are merged within each task and then across tasks, so neither the score matrix
nor the full list of pairs is ever shuffled.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from foliovec.llm import strassen
from foliovec.scaling.joins import flag_possible_duplicates
from foliovec.scaling.ordering import top_k_per_group
from foliovec.scaling.sizes import repartition_scan
from foliovec.scaling.tiles import BlockJoin
from foliovec.storage.workspace import materialize

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 4096
_POSITIVE_HEAP_KEY = ["anchor_id"]
_WINDOW_HEAP_KEY = ["anchor_id", "positive_id", "positive_score"]
_HEAP_ENTRY_COLUMNS = ["score", "vec_id"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[Fraction, Fraction] = (Fraction(3, 10), Fraction(9, 10)),
    scale: int = 256,
) -> DataFrame:
    """Return triplets for each `is_anchor` row of `embeddings` (`vec_id`, `embedding`, `label`).

    Each component x is quantized to floor(`scale` * x), and a score is the inner product with the
    anchor. Rows rank by descending score, then ascending id. An anchor's positives are the top
    `positives` other rows with the same label. For each, the result has the top `negatives` rows
    from other labels that score within `window` times the positive's score, inclusive. The output
    columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. A positive with a score below zero has an empty window.

    A row is skipped if its id, label or vector is null, or if a component is null, non-finite or
    overflows int64. Pairs whose score overflows int64 are also skipped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the greatest label and vector.
    Empty input returns no rows, and other columns are only used to evaluate `is_anchor`.
    """
    quantized = repartition_scan(
        materialize(_quantize_embeddings(embeddings, is_anchor, scale), "quantized")
    )
    anchors = quantized.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    candidates = quantized.drop("is_anchor")

    def find_top_k(
        kernel, queries: DataFrame, join_keys: list[str], heap: list[str], size: int
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, LongType()) for name in [*heap, *_HEAP_ENTRY_COLUMNS]]
        )
        merge = partial(_merge_heaps, heap=heap, size=size)
        block_join = BlockJoin(
            partial(kernel, size=size),
            schema,
            join_keys,
            ["vec_id"],
            ["anchor_id"],
            merge,
        )
        return top_k_per_group(
            block_join.run(candidates, queries), heap, [F.desc("score"), "vec_id"], size
        )

    top_positives = find_top_k(
        _build_positive_heaps, anchors, ["label"], _POSITIVE_HEAP_KEY, positives
    )
    positives_by_anchor = top_positives.groupBy("anchor_id").agg(
        F.collect_list(F.array(_HEAP_ENTRY_COLUMNS)).alias("positives")
    )
    anchors_with_positives = materialize(
        anchors.join(positives_by_anchor, "anchor_id"), "anchors"
    )
    hard_negatives = find_top_k(
        partial(_build_window_heaps, window=window),
        anchors_with_positives,
        [],
        _WINDOW_HEAP_KEY,
        negatives,
    )
    return hard_negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class TopKHeap:
    """Bounded heap of the `size` highest scores and their ids; ties go to the smaller id."""

    def __init__(self, size: int):
        self._size = size
        self._heap: list[tuple[int, int]] = []

    def push(self, score: int, vec_id: int) -> None:
        """Push one entry. Pushing one heap's `entries` into another merges the two."""
        is_full = len(self._heap) == self._size
        (heapq.heappushpop if is_full else heapq.heappush)(self._heap, (score, -vec_id))

    def offer(self, scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray) -> None:
        """Push a tile's `eligible` entries, prefiltered by the heap's minimum score once it is full."""
        if self._heap and len(self._heap) == self._size:
            eligible = eligible & (scores >= self._heap[0][0])
        scores, ids = scores[eligible], ids[eligible]
        top_indices = np.lexsort((ids, ~scores))[: self._size]
        for score, vec_id in zip(
            scores[top_indices].tolist(), ids[top_indices].tolist(), strict=True
        ):
            self.push(score, vec_id)

    def entries(self) -> list[tuple[int, int]]:
        """Return the (score, id) pairs, highest score first."""
        return [
            (score, -negated_id)
            for score, negated_id in sorted(self._heap, reverse=True)
        ]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    def apply_scale(component: Column) -> Column:
        return component.cast("double") * scale

    fits_int64 = F.forall("embedding", lambda x: F.abs(apply_scale(x)) < 2.0**63)
    quantized = embeddings.filter(
        fits_int64 & F.isnotnull("vec_id") & F.isnotnull("label")
    ).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform("embedding", lambda x: F.floor(apply_scale(x))).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    flagged = flag_possible_duplicates(materialize(quantized, "vectors"), ["vec_id"])
    max_row = F.max(F.struct("label", "vector", "is_anchor")).alias("row")
    deduplicated = (
        flagged.filter("may_repeat")
        .groupBy("vec_id")
        .agg(max_row)
        .select("vec_id", "row.*")
    )
    return flagged.filter("NOT may_repeat").drop("may_repeat").unionByName(deduplicated)


def _build_positive_heaps(
    candidates: pa.Table, anchors: pa.Table, size: int
) -> pa.Table:
    """Return the top `size` positives per anchor. Both blocks must share a single label."""
    ids = candidates["vec_id"].to_numpy()
    anchor_ids = anchors["anchor_id"].to_pylist()
    heaps = {(anchor_id,): TopKHeap(size) for anchor_id in anchor_ids}
    for anchor_idx, tile, scores, is_exact in _score_candidates(anchors, candidates):
        current_id = anchor_ids[anchor_idx]
        heaps[current_id,].offer(
            scores, ids[tile], is_exact & (ids[tile] != current_id)
        )
    return _heaps_to_table(heaps, _POSITIVE_HEAP_KEY)


def _build_window_heaps(
    candidates: pa.Table,
    anchors: pa.Table,
    size: int,
    window: tuple[Fraction, Fraction],
) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    unique_labels = pc.unique(anchors["label"])
    labels, anchor_labels = (
        pc.index_in(block["label"], unique_labels).fill_null(-1).to_numpy()
        for block in (candidates, anchors)
    )
    heaps = {}
    windows = [[] for _ in range(len(anchors))]
    for anchor_idx, row in enumerate(
        anchors.select(["anchor_id", "positives"]).to_pylist()
    ):
        for score, positive_id in row["positives"]:
            heap = heaps[row["anchor_id"], positive_id, score] = TopKHeap(size)
            low = math.ceil(window[0] * score)
            high = math.floor(window[1] * score)
            windows[anchor_idx].append((low, high, heap))
    for anchor_idx, tile, scores, is_exact in _score_candidates(anchors, candidates):
        is_negative = is_exact & (labels[tile] != anchor_labels[anchor_idx])
        for low, high, heap in windows[anchor_idx]:
            heap.offer(
                scores, ids[tile], is_negative & (scores >= low) & (scores <= high)
            )
    return _heaps_to_table(heaps, _WINDOW_HEAP_KEY)


def _score_candidates(
    anchors: pa.Table, candidates: pa.Table
) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Yield (anchor index, candidate slice, scores, no-overflow mask) per anchor and tile."""
    for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
        tile = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
        for anchor_start in range(0, len(anchors), _TILE_ANCHORS):
            sides = (
                anchors["vector"][anchor_start : anchor_start + _TILE_ANCHORS],
                candidates["vector"][tile],
            )
            width = (
                min(pc.max(pc.list_value_length(side)).as_py() for side in sides) or 1
            )
            left, right = (_stack_vectors(side, width) for side in sides)
            scores = strassen.multiply(left, np.ascontiguousarray(right.T))
            is_exact = _fits_64_bits(left, right)
            for row in range(len(left)):
                yield anchor_start + row, tile, scores[row], is_exact[row]


def _stack_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to `width`.

    Truncation is safe because the dropped components would only multiply the other side's padding.
    """
    if pc.min_max(pc.list_value_length(vectors)).as_py() != {
        "min": width,
        "max": width,
    }:
        vectors = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return pc.list_flatten(vectors).fill_null(0).to_numpy().reshape(len(vectors), width)


def _fits_64_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose inner product fits in int64.

    Only pairs whose norms are large enough to overflow are checked in arbitrary precision.
    """
    fits = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) < 2.0**62
    )
    for row, column in [] if fits.all() else np.argwhere(~fits):
        score = left[row].astype(object) @ right[column].astype(object)
        fits[row, column] = -(1 << 63) <= score < 1 << 63
    return fits


def _merge_heaps(entries: pa.Table, heap: list[str], size: int) -> pa.Table:
    heaps = defaultdict(partial(TopKHeap, size))
    columns = (
        entries[name].to_numpy().tolist() for name in [*_HEAP_ENTRY_COLUMNS, *heap]
    )
    for score, vec_id, *key in zip(*columns, strict=True):
        heaps[tuple(key)].push(score, vec_id)
    return _heaps_to_table(heaps, heap)


def _heaps_to_table(heaps: dict[tuple, TopKHeap], heap: list[str]) -> pa.Table:
    column_names = [*heap, *_HEAP_ENTRY_COLUMNS]
    rows = [(*key, *entry) for key, top_k in heaps.items() for entry in top_k.entries()]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
