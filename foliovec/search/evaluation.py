"""Evaluate search quality against graded relevance labels or the exact late-interaction ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.ordering import top_k_per_group
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.search.cosine import DEFAULT_DEPTH
from foliovec.search.tokens import LATE, POOLED, rank_pages, usable

_QUERY_PAGE_KEY = ["query_id", *PAGE_KEY]


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by query and page, keeping the highest non-null `grade`."""
    return (
        labels.filter("grade IS NOT NULL")
        .groupBy(_QUERY_PAGE_KEY)
        .agg(F.max("grade").alias("grade"))
    )


def evaluate_ranking_quality(
    pages: DataFrame,
    queries: DataFrame,
    labels: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Compute per-query nDCG, recall and reciprocal rank for pooled and late-interaction search.

    Labels for missing or invalid pages are ignored, and queries with no relevant pages are omitted.
    """
    searchable_keys = usable(pages, *PAGE_KEY, size=size).select(PAGE_KEY).distinct()
    positives = (
        deduplicate_labels(labels)
        .filter("grade > 0")
        .join(searchable_keys, PAGE_KEY, "left_semi")
    )
    ideal_ranking = top_k_per_group(
        positives, ["query_id"], [F.desc("grade")], depth
    ).groupBy("query_id")
    relevant_counts = positives.groupBy("query_id").agg(F.count("*").alias("relevant"))
    hits = rank_pages(pages, queries, {POOLED: depth, LATE: depth}, size)
    hit_stats = (
        hits.join(positives, _QUERY_PAGE_KEY, "left")
        .groupBy("query_id", "method")
        .agg(
            F.expr("sum(grade / log2(hit_rank + 1)) AS gain"),
            F.count("grade").alias("found"),
            F.expr("min(hit_rank) FILTER (WHERE grade IS NOT NULL) AS first_found"),
        )
    )
    return (
        hit_stats.join(
            ideal_ranking.agg(F.expr("sum(grade / log2(place + 1)) AS best_gain")),
            "query_id",
        )
        .join(relevant_counts, "query_id")
        .selectExpr(
            "query_id",
            "method",
            "coalesce(gain, 0) / best_gain AS ndcg",
            "found / relevant AS recall",
            "coalesce(1 / first_found, 0) AS reciprocal_rank",
        )
    )


def pooling_recall(
    pages: DataFrame,
    queries: DataFrame,
    depths: Sequence[int] = (10, 100, 1000),
    num_targets: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Compute pooled search recall at each depth against each query's top late-interaction hits."""
    hits = rank_pages(pages, queries, {LATE: num_targets, POOLED: max(depths)}, size)
    ranks = hits.groupBy(_QUERY_PAGE_KEY).agg(
        F.bool_or(F.col("method") == LATE).alias("is_target"),
        F.min(F.when(F.col("method") == POOLED, F.col("hit_rank"))).alias(
            "pooled_rank"
        ),
    )
    num_found = F.expr("count_if(pooled_rank <= depth)")
    return (
        ranks.filter("is_target")
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy("query_id", "depth")
        .agg(
            num_found.cast("int").alias("found"),
            (num_found / F.count("*")).alias("recall"),
        )
    )
