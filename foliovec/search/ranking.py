"""Top-k candidate ranking per query, shared by all search methods.

Candidate blocks are scored against query blocks by matrix multiplication, and each task emits only
its local top hits, so shuffle size depends on the number of hits requested rather than the number
of pairs. Hits are ordered by score rounded to 6 decimals and then by id, which makes the ranking
independent of partitioning and floating-point summation order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import group_row_indices
from foliovec.scaling.ordering import top_k_distinct_per_group, top_k_per_group
from foliovec.scaling.tiles import BlockJoin

# Prepares a block of candidates and returns a function that maps a block of queries to a
# queries x candidates score matrix, with -inf for excluded candidates.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]

_SCORE_STEP = 1e-6
_MAX_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Ranking:
    """A top-k search over candidates, where each query's `depth` column sets k.

    `item` is the candidate key and tiebreaker, `query` is the query key, and `on` lists the join
    keys. Each query's hits are deduplicated on `one_per`. `carry` names extra candidate columns to
    pass through. `merged_by` is the sort column used to merge block results within a task: the
    rounded `level`, or the raw `score` if the caller then applies `rank_by_score`.
    """

    scorer: Scorer
    item: Sequence[str]
    query: Sequence[str] = ("query_id",)
    on: Sequence[str] = ()
    one_per: Sequence[str] = ()
    carry: Sequence[str] = ()
    merged_by: str = "level"

    def search(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's deduplicated hits with `hit_rank` and `score`."""
        active_queries = queries.filter("depth > 0")
        hits = self._hits(candidates, active_queries)
        order = [F.desc("level"), *self.item]
        top_hits = top_k_distinct_per_group(
            hits, self.query, self.one_per or self.item, order, F.col("depth")
        )
        rank = F.col("place").alias("hit_rank")
        return top_hits.select(*self.query, rank, *self._reported(), "score")

    def block_join(self, candidates: DataFrame, queries: DataFrame) -> BlockJoin:
        """Build the first stage of `search`, a join that finds the top hits per pair of blocks."""
        fields = [
            *queries.select(*self.query, "depth").schema,
            *candidates.select(self._reported()).schema,
        ]
        schema = StructType(fields).add("score", "double").add("level", "double")
        return BlockJoin(
            self._best_of_block,
            schema,
            self.on,
            self.item,
            self.query,
            self._best_of_task,
        )

    def _hits(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        return self.block_join(candidates, queries).run(
            candidates, queries, has_copies=True
        )

    def _reported(self) -> list[str]:
        return list(dict.fromkeys([*self.one_per, *self.item, *self.carry]))

    def _best_of_block(self, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        # Deduplicate and sort by item key, so ties can be broken by the lowest column index.
        items = group_row_indices(candidates, self.item).sort_by(
            [(c, "ascending") for c in self.item]
        )
        candidates = candidates.take(pc.list_element(items["row_list"], 0))
        groups = (
            group_row_indices(candidates, self.one_per)["row_list"]
            if self.one_per
            else None
        )
        score_fn = self.scorer(candidates)

        batch_hits = []
        batch_size = max(1, _MAX_SCORES_PER_BATCH // candidates.num_rows)
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            scores = (
                score_fn(batch)
                if groups is None
                else _keep_best_per_group(score_fn(batch), groups)
            )
            rows, columns = _top_k_indices(scores, batch["depth"].to_numpy())
            batch_hits.append((start + rows, columns, scores[rows, columns]))
        rows, columns, scores = map(np.concatenate, zip(*batch_hits, strict=True))

        hits = {name: queries[name].take(rows) for name in (*self.query, "depth")}
        hits |= {name: candidates[name].take(columns) for name in self._reported()}
        return pa.table(hits | {"score": scores, "level": _quantize_scores(scores)})

    def _best_of_task(self, hits: pa.Table) -> pa.Table:
        # Grouping preserves row order, so after sorting each group lists its best hits first.
        tiebreakers = ((name, "ascending") for name in self.item)
        hits = hits.sort_by([(self.merged_by, "descending"), *tiebreakers])
        dedup_groups = group_row_indices(
            hits, [*self.query, *(self.one_per or self.item)]
        )["row_list"]
        hits = hits.take(np.sort(pc.list_element(dedup_groups, 0)))
        query_groups = group_row_indices(hits, self.query)["row_list"].combine_chunks()
        rows = query_groups.flatten().to_numpy()
        offsets = query_groups.offsets.to_numpy()
        ranks = np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets))
        return hits.take(rows[ranks < hits["depth"].to_numpy()[rows]])


def rank_by_score(
    hits: DataFrame, query_key: Sequence[str], item_key: Sequence[str], depth: int
) -> DataFrame:
    """Rank a small set of distinct hits by unrounded score, keeping the top `depth` per query."""
    top_hits = top_k_per_group(hits, query_key, [F.desc("score"), *item_key], depth)
    return top_hits.select(
        *query_key, F.col("place").alias("hit_rank"), *item_key, "score"
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Convert scores to whole units of `_SCORE_STEP`, rounding half away from zero."""
    return np.trunc(scores * round(1 / _SCORE_STEP) + np.copysign(0.5, scores)) + 0.0


def _top_k_indices(
    scores: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top `depth` scores, pruning before sorting."""
    cutoff = (
        _top_k_lower_bound(scores, min(depths.max(), scores.shape[1])) - 2 * _SCORE_STEP
    )
    meets_cutoff = scores >= np.maximum(cutoff, np.finfo(scores.dtype).min)[:, None]
    rows, columns = np.divmod(np.flatnonzero(meets_cutoff), scores.shape[1])
    order = np.lexsort((columns, -_quantize_scores(scores[rows, columns]), rows))
    rows, columns = rows[order], columns[order]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < depths[rows]
    return rows[in_top_k], columns[in_top_k]


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on the `k`-th highest score in each row.

    Selecting from the maxima of a few column groups is much cheaper than from all columns.
    """
    num_groups = min(scores.shape[1], max(64, 8 * int(k)))
    grouped = scores[:, : scores.shape[1] // num_groups * num_groups].reshape(
        len(scores), -1, num_groups
    )
    return np.partition(grouped.max(axis=1), num_groups - k, axis=1)[:, num_groups - k]


def _keep_best_per_group(scores: np.ndarray, groups: pa.ChunkedArray) -> np.ndarray:
    """Mask all but the best score per row and column group with -inf; ties keep the first column."""
    columns = pc.list_flatten(groups).to_numpy()
    sizes = pc.list_value_length(groups).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    quantized = _quantize_scores(scores[:, columns])
    is_best = quantized == np.maximum.reduceat(quantized, offsets, axis=1).repeat(
        sizes, axis=1
    )
    best_columns = np.minimum.reduceat(
        np.where(is_best, columns, len(columns)), offsets, axis=1
    )
    masked_scores = np.full_like(scores, -np.inf)
    np.put_along_axis(
        masked_scores,
        best_columns,
        np.take_along_axis(scores, best_columns, axis=1),
        axis=1,
    )
    return masked_scores
