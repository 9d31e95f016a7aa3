"""Read-only jobs that list, count, audit and profile the stored points."""

from pyspark.sql import DataFrame, SparkSession

from foliovec.operators import audits, catalog, editions, vectors
from foliovec.plans.setup import ARCHIVE_COLLECTION, MAIN_COLLECTION
from foliovec.schemas import PAYLOAD_COLUMNS, POINT_KEY
from foliovec.sources.tables import read_table


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point's key and payload without reading the vector column."""
    return read_table(spark, data_dir, "points").select(*POINT_KEY, *PAYLOAD_COLUMNS)


def list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents in every collection."""
    return catalog.list_documents(read_table(spark, data_dir, "points")).drop(
        "point_count"
    )


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's vector count, dimension and distance metric."""
    collections = read_table(spark, data_dir, "vector_collections")
    return catalog.collection_stats(collections, read_table(spark, data_dir, "points"))


def approx_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of documents in each collection without listing them."""
    collections = read_table(spark, data_dir, "vector_collections")
    return catalog.estimate_documents(
        collections, read_table(spark, data_dir, "points")
    )


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection by file type, including the bytes saved by pooling."""
    return catalog.profile_collections(read_table(spark, data_dir, "points"))


def match_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points matching each saved query's payload filters, skipping unfiltered queries."""
    filters = read_table(spark, data_dir, "search_queries")
    matches = catalog.match_filters(read_table(spark, data_dir, "points"), filters)
    return matches.select(
        "query_id", "point_id", "document_id", "filename", "page_number", "file_type"
    )


def scroll_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each collection in point id order, including the cursor for each batch."""
    payload_cols = ["document_id", "filename", "page_number"]
    paginated = catalog.scroll_all(
        read_table(spark, data_dir, "points").select(*POINT_KEY, *payload_cols)
    )
    return paginated.select(
        *POINT_KEY, "batch_number", "place_in_batch", "after_id", *payload_cols
    )


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload fields that are missing or inconsistent with their point."""
    return audits.find_payload_errors(read_table(spark, data_dir, "points"))


def audit_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every stored file has each of its pages exactly once."""
    return audits.compute_page_coverage(read_table(spark, data_dir, "points"))


def compare_collections(
    spark: SparkSession,
    data_dir: str,
    main: str = MAIN_COLLECTION,
    archive: str = ARCHIVE_COLLECTION,
) -> DataFrame:
    """Reconcile a collection with its archive copy, document by document."""
    return audits.compare_collections(
        read_table(spark, data_dir, "points"), main, archive
    )


def link_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group versions of the same file that were stored under different ids."""
    return editions.group_document_versions(read_table(spark, data_dir, "points"))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of every point in a cosine collection."""
    collections = read_table(spark, data_dir, "vector_collections")
    return vectors.normalize(read_table(spark, data_dir, "points"), collections)


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each document's pages into one unit vector."""
    return vectors.pool_documents(read_table(spark, data_dir, "points"))


def dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's vector dimensions to detect dead or shifted dimensions."""
    collections = read_table(spark, data_dir, "vector_collections")
    return vectors.profile_dimensions(
        read_table(spark, data_dir, "points"), collections
    )
