"""Exact search of pooled page vectors by cosine or dot product, in one pass over the points.

A query is a token matrix, mean-pooled into a single vector. Cosine similarity is undefined for
queries and points without a finite, non-zero vector of the right size, so they are skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import to_rows, normalize_rows
from foliovec.functions.matrices import is_matrix, mean_pool
from foliovec.functions.vectors import bind, is_nonzero_vector, is_vector
from foliovec.scaling.joins import lookup_join, build_scan_filter
from foliovec.scaling.tiles import BlockJoin
from foliovec.schemas import DOT, POINT_KEY, VECTOR_SIZE
from foliovec.search.ranking import Ranking, Scorer

DEFAULT_DEPTH = 10
FILTERED_FIELDS = ("file_type", "document_id")
FILTERS = tuple(f"filter_{field}" for field in FILTERED_FIELDS)

_QUERY_BATCH_SIZE = 128


def query_vectors(
    queries: DataFrame, *columns: Column | str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return the `query_id`, mean-pooled `vector` and extra `columns` of each valid query."""
    vector = bind(
        mean_pool("embeddings"),
        lambda mean: F.when(is_nonzero_vector(mean, size), mean),
    )
    valid_queries = queries.filter(is_matrix("embeddings", size))
    return valid_queries.select("query_id", vector.alias("vector"), *columns).filter(
        "vector IS NOT NULL"
    )


def select_searchable_points(
    points: DataFrame, *columns: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Select the key, `vector` and extra `columns` of each point with a valid non-zero vector."""
    return points.filter(is_nonzero_vector("vector", size)).select(
        *POINT_KEY, "vector", *columns
    )


def cosine_scorer(size: int, filtered: Sequence[str] = ()) -> Scorer:
    """Build a cosine scorer. A query's non-null `filter_<field>` must equal a candidate's field."""
    return _dot_product_scorer(
        lambda column: normalize_rows(to_rows(column, size)), filtered
    )


def saved_search_depth() -> Column:
    """Return the `depth` column of a saved search: `top_k`, or `DEFAULT_DEPTH` if it is null."""
    return F.coalesce("top_k", F.lit(DEFAULT_DEPTH)).alias("depth")


def push_down_query_filters(
    points: DataFrame, queries: DataFrame, filtered: Sequence[str] = ()
) -> DataFrame:
    """Push down predicates for the queried collections and for each filter set by all queries."""
    filter_columns = [F.col(f"filter_{field}").alias(field) for field in filtered]
    filter_values = queries.select("collection_name", *filter_columns)
    return points.filter(build_scan_filter(filter_values, *filter_values.columns))


def saved_searches(
    points: DataFrame, queries: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return the `top_k` pages in each query's collection that match its filters."""
    candidates = push_down_query_filters(points, queries, FILTERED_FIELDS)
    return filtered_ranking(cosine_scorer(size, FILTERED_FIELDS)).search(
        select_searchable_points(
            candidates, *FILTERED_FIELDS, "page_number", size=size
        ),
        query_vectors(
            queries, "collection_name", *FILTERS, saved_search_depth(), size=size
        ),
    )


def run_dot_product_searches(
    points: DataFrame, searches: DataFrame, collections: DataFrame
) -> DataFrame:
    """Return the `top_k` points by dot product for each search of a DOT collection.

    Each search supplies a precomputed `vector`. Nothing is normalized, so zero vectors and negative
    scores are valid. Vectors that are not finite, or not of their collection's size, are skipped.
    """
    vector_sizes = collections.filter(F.col("distance") == DOT).select(
        "collection_name", "vector_size"
    )

    def filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
        with_size = lookup_join(
            df, vector_sizes, ["collection_name"], "inner", spread_by=[key]
        )
        return with_size.filter(is_vector("vector", F.col("vector_size")))

    def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
        return (
            pc.list_flatten(column)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(column), -1)
        )

    valid_searches = filter_valid_vectors(searches, "search_id")
    candidates = filter_valid_vectors(
        push_down_query_filters(points, valid_searches, FILTERED_FIELDS), "point_id"
    )
    ranking = filtered_ranking(
        _dot_product_scorer(to_matrix, FILTERED_FIELDS), query=["search_id"]
    )
    return ranking.search(
        candidates.select(*POINT_KEY, "vector", *FILTERED_FIELDS, "page_number"),
        valid_searches.select(
            "search_id", "collection_name", "vector", *FILTERS, saved_search_depth()
        ),
    )


def filtered_ranking(scorer: Scorer, **overrides: Sequence[str]) -> Ranking:
    """Build the per-collection ranking for saved searches, with each hit's document and page."""
    result_columns = ["document_id", "page_number"]
    return replace(
        Ranking(scorer, ["point_id"], on=["collection_name"], carry=result_columns),
        **overrides,
    )


def nearest_pages(
    points: DataFrame,
    queries: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the nearest pages for each query across all collections."""
    ranking = Ranking(
        cosine_scorer(size), item=POINT_KEY, carry=["document_id", "page_number"]
    )
    return ranking.search(
        select_searchable_points(points, "document_id", "page_number", size=size),
        query_vectors(queries, F.lit(depth).alias("depth"), size=size),
    )


def nearest_documents(
    points: DataFrame,
    queries: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the top documents in each query's collection, each with its highest-scoring page."""
    ranking = Ranking(
        cosine_scorer(size),
        item=["point_id"],
        on=["collection_name"],
        one_per=["document_id"],
        carry=["page_number"],
    )
    candidates = push_down_query_filters(points, queries).filter(
        "document_id IS NOT NULL"
    )
    return ranking.search(
        select_searchable_points(candidates, "document_id", "page_number", size=size),
        query_vectors(
            queries, "collection_name", F.lit(depth).alias("depth"), size=size
        ),
    )


def match_above_threshold(
    candidates: DataFrame,
    queries: DataFrame,
    threshold: float,
    item: Sequence[str],
    on: Sequence[str] = ("collection_name",),
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return one row per matching candidate and query, with the `query_id` and `score`.

    A match shares the `on` join keys, passes the query's filters, and scores at least `threshold`
    after rounding to 6 decimals.
    """
    scorer = cosine_scorer(size, FILTERED_FIELDS)

    def match_with_tolerance(block: pa.Table, query_block: pa.Table) -> pa.Table:
        score, results = scorer(block), []
        for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
            batch = query_block.slice(start, _QUERY_BATCH_SIZE)
            scores = score(batch)
            rows, columns = np.nonzero(scores >= threshold - 1e-6)
            hits = block.drop_columns("vector").take(columns)
            hits = hits.append_column("query_id", batch["query_id"].take(rows))
            results.append(hits.append_column("score", pa.array(scores[rows, columns])))
        return pa.concat_tables(results)

    match_fields = StructType.fromDDL("query_id bigint, score double")
    schema = StructType([*candidates.drop("vector").schema, *match_fields])
    matches = BlockJoin(match_with_tolerance, schema, on, item, ["query_id"]).run(
        candidates, queries
    )
    return matches.filter(F.round("score", 6) >= threshold)


def _dot_product_scorer(
    to_matrix: Callable[[pa.ChunkedArray], np.ndarray], filtered: Sequence[str]
) -> Scorer:
    def prepare(candidates: pa.Table):
        candidate_matrix = to_matrix(candidates["vector"])

        def score(queries: pa.Table) -> np.ndarray:
            scores = to_matrix(queries["vector"]) @ candidate_matrix.T
            for field in filtered:
                scores[
                    _filter_mismatch_mask(queries[f"filter_{field}"], candidates[field])
                ] = -np.inf
            return scores

        return score

    return prepare


def _filter_mismatch_mask(
    filter_values: pa.ChunkedArray, field_values: pa.ChunkedArray
) -> np.ndarray:
    categories = pc.unique(filter_values).drop_null()
    filter_codes, field_codes = (
        pc.index_in(column, categories).fill_null(-1).to_numpy()
        for column in (filter_values, field_values)
    )
    return (filter_codes[:, None] >= 0) & (filter_codes[:, None] != field_codes)
