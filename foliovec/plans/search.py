"""Jobs that run the saved searches and evaluate retrieval quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.media.encoders import TextEncoder
from foliovec.operators.changes import mark_deleted, compute_net_changes
from foliovec.operators.writes import validate_writes, latest_points
from foliovec.plans.setup import MAIN_COLLECTION
from foliovec.scaling.concurrency import alongside
from foliovec.schemas import PAGE_KEY
from foliovec.search import bounds, cosine, evaluation, neighbours, tokens
from foliovec.search.questions import answer_questions
from foliovec.search.token_index import TokenIndex
from foliovec.search.vector_index import VectorIndex
from foliovec.sources.tables import read_table
from foliovec.storage.workspace import materialize, new_folder
from foliovec.streaming.alerts import ALERT_THRESHOLD


def cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k pages by cosine similarity that match each saved search's filters."""
    return cosine.saved_searches(*_read_with_queries(spark, data_dir, "points"))


def dot_product_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k points by dot product for each query vector sent to a DOT collection."""
    tables = ("points", "vector_searches", "vector_collections")
    return cosine.run_dot_product_searches(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's ten nearest pages across all collections."""
    return bounds.nearest_pages(*_read_with_queries(spark, data_dir, "points"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top ten documents, each represented by its highest-scoring page."""
    return cosine.nearest_documents(*_read_with_queries(spark, data_dir, "points"))


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a vector index, then run the queries against it."""
    points, queries = _read_with_queries(spark, data_dir, "points")
    return VectorIndex.build(points, new_folder(spark, "vector-index")).search(queries)


def filtered_ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a vector index, then run the saved searches with their filters."""
    points, queries = _read_with_queries(spark, data_dir, "points")
    return VectorIndex.build(points, new_folder(spark, "vector-index")).saved_searches(
        queries
    )


def backfill_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the existing pages that would have triggered an alert for each saved search.

    Uses a stored vector index, with no false negatives.
    """
    points, queries = _read_with_queries(spark, data_dir, "points")
    index = VectorIndex.build(points, new_folder(spark, "vector-index"))
    return index.matches(queries, ALERT_THRESHOLD)


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the snapshot, apply the writes and deletes to the stored index, then search it."""
    points, queries = _read_with_queries(spark, data_dir, "points")
    collections = read_table(spark, data_dir, "vector_collections")
    validated_writes = validate_writes(
        read_table(spark, data_dir, "point_writes"), collections
    )
    latest_writes = latest_points(validated_writes.filter("reason IS NULL"))
    with alongside(spark, materialize, latest_writes, "written") as writes_future:
        index = VectorIndex.build(points, new_folder(spark, "vector-index"))
    added, removed = compute_net_changes(
        points.withColumn("written_at", F.lit(None).cast("timestamp")),
        writes_future.result(),
        read_table(spark, data_dir, "delete_requests"),
    )
    index.update(added, removed)
    return index.search(queries)


def similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored page's five approximate nearest neighbours in other documents."""
    return neighbours.find_similar_pages(read_table(spark, data_dir, "points"))


def maxsim_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top ten pages by MaxSim over the full page token matrices."""
    return tokens.find_top_pages(*_read_with_queries(spark, data_dir, "page_matrices"))


def two_stage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve 100 candidate pages by pooled vectors, rerank by MaxSim and keep the top ten."""
    return tokens.shortlist_and_rerank(
        *_read_with_queries(spark, data_dir, "page_matrices")
    )


def approx_maxsim_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a token index, then run the queries against it."""
    pages, queries = _read_with_queries(spark, data_dir, "page_matrices")
    return TokenIndex.build(pages, new_folder(spark, "token-index")).search(queries)


def refresh_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pages from the first half of the time range, update the stored index, then search it.

    The update adds the later pages and removes pages whose document was deleted from the main
    collection after they were embedded.
    """
    pages, queries = _read_with_queries(spark, data_dir, "page_matrices")
    embedded_micros = F.unix_micros("embedded_at")
    min_micros, max_micros = pages.agg(
        F.min(embedded_micros), F.max(embedded_micros)
    ).first()
    is_first_half = embedded_micros <= ((min_micros or 0) + (max_micros or 0)) // 2
    index = TokenIndex.build(
        pages.filter(is_first_half), new_folder(spark, "token-index")
    )

    point_columns = {
        "collection_name": F.lit(MAIN_COLLECTION),
        "point_id": F.struct(PAGE_KEY),
        "written_at": F.col("embedded_at"),
    }
    deletes = read_table(spark, data_dir, "delete_requests")
    flagged = mark_deleted(pages.withColumns(point_columns), deletes)
    index.update(
        flagged.filter(~is_first_half).filter("NOT is_deleted"),
        flagged.filter("is_deleted"),
    )
    return index.search(queries)


def explain_token_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patch that each query token matches on the query's top-ranked page."""
    return tokens.explain_best_page(
        *_read_with_queries(spark, data_dir, "page_matrices")
    )


def search_by_text(
    spark: SparkSession,
    data_dir: str,
    questions: DataFrame | Sequence[str] = (),
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Run free-text queries using both pooled-vector and MaxSim search.

    `questions` is a sequence of strings or a DataFrame of (`query_id`, `question`). Without a text
    `encoder`, word vectors are learned from the stored pages and their file names.
    """
    if not isinstance(questions, DataFrame):
        questions = spark.createDataFrame(
            enumerate(questions), "query_id bigint, question string"
        )
    points, pages = (
        read_table(spark, data_dir, table) for table in ("points", "page_matrices")
    )
    return answer_questions(questions, encoder, points, pages)


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate pooled-vector and MaxSim search against the graded relevance labels."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return evaluation.evaluate_ranking_quality(
        *_read_with_queries(spark, data_dir, "page_matrices"), labels
    )


def pooling_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of pooled-vector search against the top MaxSim hits at each depth."""
    return evaluation.pooling_recall(
        *_read_with_queries(spark, data_dir, "page_matrices")
    )


def _read_with_queries(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), read_table(
        spark, data_dir, "search_queries"
    )
