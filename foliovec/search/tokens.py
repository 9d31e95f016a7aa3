"""Search full token matrices by late interaction (Khattab and Zaharia, ColBERT, 2020).

The late-interaction (MaxSim) score sums each query token's maximum dot product with any page token.
The pooled score is the cosine similarity of the mean-pooled vectors, or 0 if either is zero. Only
queries and pages with finite token vectors of the expected dimension are scored.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import mean_tokens, to_rows, token_counts, normalize_rows
from foliovec.functions.matrices import is_matrix
from foliovec.scaling.joins import prefilter_by_keys
from foliovec.scaling.ordering import top_k_per_group
from foliovec.scaling.sizes import repartition_scan
from foliovec.scaling.tiles import BlockJoin
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.search.cosine import DEFAULT_DEPTH
from foliovec.search.ranking import Ranking, Scorer
from foliovec.storage.workspace import materialize

LATE = "late"
POOLED = "pooled"

_MAX_PRODUCTS_PER_BATCH = 1 << 19


def maxsim_scores(
    dot_product_fn: Callable[[np.ndarray], np.ndarray],
    page_lengths: np.ndarray,
    query_lengths: np.ndarray,
) -> np.ndarray:
    """Compute queries x pages MaxSim scores for pages and queries with the given token counts.

    `dot_product_fn(indices)` returns the dot products of those page tokens with all query tokens.
    Pages of equal length are processed in small batches so the products fit in the CPU cache.
    """
    page_offsets = np.cumsum(page_lengths) - page_lengths
    query_offsets = np.cumsum(query_lengths) - query_lengths
    scores = np.empty((len(page_lengths), len(query_lengths)))
    for length in np.unique(page_lengths):
        page_indices = np.flatnonzero(page_lengths == length)
        batch_size = max(1, _MAX_PRODUCTS_PER_BATCH // (length * query_lengths.sum()))
        for batch in np.split(
            page_indices, range(batch_size, len(page_indices), batch_size)
        ):
            token_indices = (page_offsets[batch, None] + np.arange(length)).ravel()
            max_products = (
                dot_product_fn(token_indices)
                .reshape(len(batch), length, -1)
                .max(axis=1)
            )
            scores[batch] = np.add.reduceat(max_products, query_offsets, axis=1)
    return scores.T


def late_scores(
    queries: pa.ChunkedArray, pages: pa.ChunkedArray, size: int
) -> np.ndarray:
    """Compute queries x pages late-interaction scores in float64 from two token matrix columns."""
    page_tokens = to_rows(pages, size)
    query_tokens = to_rows(queries, size).astype(np.float64)
    return maxsim_scores(
        lambda indices: page_tokens[indices].astype(np.float64) @ query_tokens.T,
        token_counts(pages, size),
        token_counts(queries, size),
    )


def pooled_scores(
    queries: pa.ChunkedArray, pages: pa.ChunkedArray, size: int
) -> np.ndarray:
    """Compute queries x pages pooled scores from two token matrix columns."""
    return (
        normalize_rows(mean_tokens(queries, size))
        @ normalize_rows(mean_tokens(pages, size)).T
    )


_METHODS = {LATE: late_scores, POOLED: pooled_scores}


def usable(df: DataFrame, *columns: str, size: int = VECTOR_SIZE) -> DataFrame:
    """Select `columns` and `embeddings` from the queries or pages with a valid token matrix."""
    return df.filter(is_matrix("embeddings", size)).select(*columns, "embeddings")


def rank_pages(
    pages: DataFrame,
    queries: DataFrame,
    depths: Mapping[str, int],
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Rank all pages for each query by each `method` in `depths`, in one pass over the pages."""
    method_depths = F.map_from_arrays(F.lit(list(depths)), F.lit(list(depths.values())))
    expanded_queries = usable(queries, "query_id", size=size).select(
        "*", F.explode(method_depths).alias("method", "depth")
    )
    ranking = Ranking(
        _method_scorer(size),
        item=PAGE_KEY,
        query=["query_id", "method"],
        carry=["document_id"],
    )
    return ranking.search(
        usable(repartition_scan(pages), *PAGE_KEY, "document_id", size=size),
        expanded_queries,
    )


def find_top_pages(
    pages: DataFrame,
    queries: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the top `depth` pages for each query by late-interaction score."""
    return rank_pages(pages, queries, {LATE: depth}, size).drop("method")


def shortlist_and_rerank(
    pages: DataFrame,
    queries: DataFrame,
    shortlist: int = 100,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Shortlist pages by pooled score, then rerank the shortlist by late-interaction score."""
    pooled_hits = rank_pages(pages, queries, {POOLED: shortlist}, size)
    pairs = pooled_hits.select(
        "query_id", *PAGE_KEY, F.col("hit_rank").alias("shortlist_rank")
    )
    matrices = usable(pages, *PAGE_KEY, size=size)
    scored = score_pairs(materialize(pairs, "shortlist"), matrices, queries, size)
    top_hits = top_k_per_group(
        scored, ["query_id"], [F.round("late_score", 6).desc(), *PAGE_KEY], depth
    )
    return top_hits.withColumnRenamed("place", "hit_rank").select(
        "query_id",
        "hit_rank",
        *PAGE_KEY,
        "shortlist_rank",
        "pooled_score",
        "late_score",
    )


def score_pairs(
    pairs: DataFrame,
    matrices: DataFrame,
    queries: DataFrame,
    size: int = VECTOR_SIZE,
    has_duplicates: bool = True,
) -> DataFrame:
    """Score (`query_id`, page) pairs against `matrices`, which must already be validated.

    Adds `late_score`, `pooled_score` and the `query_tokens` count. If `matrices` has no duplicate
    pages, set `has_duplicates` to False so a small set of pairs is scored without shuffling them.
    """

    def score(paired_pages: pa.Table, query: pa.Table) -> pa.Table:
        for method, score_fn in _METHODS.items():
            scores = score_fn(query["embeddings"], paired_pages["embeddings"], size)[0]
            paired_pages = paired_pages.append_column(
                f"{method}_score", pa.array(scores)
            )
        num_tokens = token_counts(query["embeddings"], size)[0]
        return paired_pages.append_column(
            "query_tokens", pa.repeat(num_tokens, paired_pages.num_rows)
        )

    columns_ddl = "late_score double, pooled_score double, query_tokens int"
    return _apply_to_pairs(
        pairs, matrices, queries, score, columns_ddl, size, has_duplicates
    )


def explain_best_page(
    pages: DataFrame, queries: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Match each query token to the most similar token on the query's top page; ties keep the first."""

    def match_tokens(page: pa.Table, query: pa.Table) -> pa.Table:
        query_tokens, page_tokens = (
            to_rows(table["embeddings"], size) for table in (query, page)
        )
        # Unlike matmul, einsum gives exactly equal dot products for identical page tokens.
        products = np.einsum(
            "qd,pd->qp", query_tokens.astype(np.float64), page_tokens.astype(np.float64)
        )
        return (
            page.drop_columns("embeddings")
            .take(np.zeros(len(query_tokens), int))
            .append_column("query_token", pa.array(np.arange(len(query_tokens))))
            .append_column("page_token", pa.array(products.argmax(axis=1)))
            .append_column("similarity", pa.array(products.max(axis=1)))
        )

    top_hits = materialize(
        find_top_pages(pages, queries, 1, size).select("query_id", *PAGE_KEY), "best"
    )
    columns_ddl = "query_token int, page_token int, similarity double"
    matches = _apply_to_pairs(
        top_hits,
        usable(pages, *PAGE_KEY, size=size),
        queries,
        match_tokens,
        columns_ddl,
        size,
    )
    return matches.select(
        "query_id", "query_token", *PAGE_KEY, "page_token", "similarity"
    )


def _method_scorer(size: int) -> Scorer:
    def prepare(pages: pa.Table):
        def score(queries: pa.Table) -> np.ndarray:
            scores = np.empty((queries.num_rows, pages.num_rows))
            for method in pc.unique(queries["method"]).to_pylist():
                method_mask = pc.equal(queries["method"], method)
                query_matrices = queries["embeddings"].filter(method_mask)
                scores[method_mask.to_numpy()] = _METHODS[method](
                    query_matrices, pages["embeddings"], size
                )
            return scores

        return score

    return prepare


def _apply_to_pairs(
    pairs: DataFrame,
    matrices: DataFrame,
    queries: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    columns_ddl: str,
    size: int,
    has_duplicates: bool = True,
) -> DataFrame:
    """Apply `kernel` to one query at a time and the deduplicated pages paired with it."""
    candidates = prefilter_by_keys(matrices, pairs, PAGE_KEY)
    paired_pages = (
        candidates.dropDuplicates(PAGE_KEY) if has_duplicates else candidates
    ).join(pairs, PAGE_KEY)
    schema = StructType([*pairs.schema, *StructType.fromDDL(columns_ddl)])
    join = BlockJoin(
        kernel, schema, on=["query_id"], row_id=PAGE_KEY, side_id=["query_id"]
    )
    return join.run(paired_pages, usable(queries, "query_id", size=size))
