"""Jobs that process precomputed encoder output from the `page_matrices` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions.matrices import stats_columns
from foliovec.operators import adoption, reencoding, runs, token_merging
from foliovec.plans.setup import (
    MAIN_COLLECTION,
    NEW_ENCODER,
    OLD_ENCODER,
    create_empty_store,
)
from foliovec.scaling.joins import lookup_join
from foliovec.schemas import PAGE_KEY, PAYLOAD_COLUMNS, VECTOR_SIZE
from foliovec.sources.tables import read_table, table_path
from foliovec.storage.workspace import new_folder


def mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each valid page's token embeddings into one vector."""
    return runs.pool_pages(read_table(spark, data_dir, "page_matrices"))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's token count and dimension; both are null for an invalid matrix."""
    pages = read_table(spark, data_dir, "page_matrices").select(*PAGE_KEY, "embeddings")
    return runs.compute_page_shapes(pages)


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page matrix's shape, minimum, maximum, mean and standard deviation."""
    pages = read_table(spark, data_dir, "page_matrices").select(*PAGE_KEY, "embeddings")
    return runs.describe_pages(pages).select("*", *stats_columns("stats")).drop("stats")


def embedding_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a slice of each valid page's matrix and the first values of its pooled vector."""
    return runs.preview_pages(read_table(spark, data_dir, "page_matrices"))


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ingestion receipt for each valid run."""
    return runs.build_run_receipts(
        runs.validate_pages(read_table(spark, data_dir, "page_matrices"))
    )


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split runs into clean and quarantine tables; return the failed runs with failure reasons."""
    pages = read_table(spark, data_dir, "page_matrices")
    return runs.quarantine_runs(pages, new_folder(spark, "triage")).failed_runs


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid runs into a collection and return its points."""
    store = create_empty_store(spark, data_dir, "page_matrices")
    runs.store_runs(
        store, MAIN_COLLECTION, read_table(spark, data_dir, "page_matrices")
    )
    return store.points().selectExpr(
        "source_id AS run_id", "point_id", "vector", *PAYLOAD_COLUMNS
    )


def guard_collection_encoder(
    spark: SparkSession, data_dir: str, encoder: str = OLD_ENCODER
) -> DataFrame:
    """Load runs into a collection restricted to `encoder`; return the outcome of each run."""
    store = create_empty_store(spark, data_dir, "page_matrices")
    store.require(MAIN_COLLECTION, encoder=encoder)
    runs.store_runs(
        store, MAIN_COLLECTION, read_table(spark, data_dir, "page_matrices")
    )
    points_by_run = store.points().groupBy(F.col("source_id").alias("run_id"))
    outcomes = points_by_run.agg(
        F.lit("stored").alias("status"),
        F.count("*").alias("stored_points"),
        F.max_by("vector", "page_number").alias("last_vector"),
    )
    for status, get_table in (
        ("wrong_encoder", runs.foreign_runs),
        ("bad_page", runs.refused_runs),
    ):
        rejected = (
            get_table(store)
            .read()
            .select("run_id", F.lit(status), F.lit(0), F.lit(None))
        )
        outcomes = outcomes.union(rejected)
    collection_encoder = F.lit(store.require(MAIN_COLLECTION)).alias(
        "collection_encoder"
    )
    return outcomes.select(
        "run_id", "status", collection_encoder, "stored_points", "last_vector"
    )


def adopt_existing_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs, oldest first, into the existing main collection, which has no recorded encoder.

    The first valid run sets the encoder. Return each run's outcome with the final collection state.
    """
    store = create_empty_store(spark, data_dir, "points")
    store.adopt(None, table_path(data_dir, "points"))
    pages = read_table(spark, data_dir, "page_matrices")
    outcomes = adoption.load_runs(store, MAIN_COLLECTION, pages)
    points = store.points(MAIN_COLLECTION)
    point_counts = points.groupBy(F.col("source_id").alias("run_id")).count()
    return outcomes.join(point_counts, "run_id", "left").select(
        "run_id",
        "status",
        "encoder_before",
        F.lit(store.require(MAIN_COLLECTION))
        .cast("string")
        .alias("collection_encoder"),
        F.coalesce("count", F.lit(0)).alias("stored_points"),
        F.lit(points.count()).cast("bigint").alias("total_vectors"),
    )


def merge_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the most similar tokens and save each valid page at a third of its token count."""
    pages = read_table(spark, data_dir, "page_matrices")
    merged = token_merging.merge_tokens(
        pages, new_folder(spark, "merged-matrices"), factor=3
    ).pages
    merged_count = F.size("embeddings").alias("merged_tokens")
    return merged.select(
        *PAGE_KEY, "tokens", merged_count, "token_groups", "embeddings", "squared_error"
    )


def migrate_encoder(
    spark: SparkSession,
    data_dir: str,
    old_encoder: str = OLD_ENCODER,
    new_encoder: str = NEW_ENCODER,
) -> DataFrame:
    """Migrate files embedded by `new_encoder` to its collection; return both collections' points.

    A page's `state` is 'pending' in the old collection, and 'migrated' or 'added' in the new one.
    """
    store = create_empty_store(spark, data_dir, "page_matrices")
    complete_runs = reencoding.get_latest_complete_runs(
        read_table(spark, data_dir, "page_matrices")
    )
    reencoding.replace_files(
        store, old_encoder, old_encoder, complete_runs, VECTOR_SIZE
    )
    reencoding.migrate(
        store,
        source=old_encoder,
        target=new_encoder,
        encoder=new_encoder,
        runs=complete_runs,
    )
    migrated = (
        reencoding.moved_files(store)
        .read()
        .selectExpr(*reencoding.FILE_KEY, "'migrated' AS state")
    )
    points = lookup_join(
        store.points(), migrated, reencoding.FILE_KEY, "left", spread_by=["point_id"]
    )
    points = lookup_join(
        points, store.settings(), ["collection_name"], "inner", ["point_id"]
    )
    state = F.when(F.col("encoder") == old_encoder, "pending").otherwise(
        F.expr("nvl(state, 'added')")
    )
    run_cols = F.col("source_id").alias("run_id"), "encoder"
    return points.select(
        *reencoding.FILE_KEY, "page_number", *run_cols, state.alias("state"), "vector"
    )
