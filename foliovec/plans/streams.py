"""Streaming jobs that process a table's backlog and return the final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators.extraction import Extractor
from foliovec.plans import setup
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import POINT_KEY
from foliovec.sources.tables import read_table, stream_table, table_path
from foliovec.storage.workspace import new_folder
from foliovec.streaming import alerts, folders, listing, runs, uploads
from foliovec.streaming.batches import session_for_backlog


def ingest_stream(
    spark: SparkSession, data_dir: str, tools: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Ingest the upload stream; return the stored points with L2-normalized vectors."""
    store = setup.create_store_with_collections(spark, data_dir, "uploads")
    uploads_path = table_path(data_dir, "uploads")
    query = uploads.start_ingest(
        store, uploads_path, _checkpoint(spark), tools, always_scale=True
    )
    query.awaitTermination()
    return store.points().selectExpr(
        "source_id AS upload_id",
        "page_number",
        "total_pages",
        *POINT_KEY,
        "document_id",
        "filename",
        "file_type",
        "vector",
    )


def stream_upload_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming upload counts and bytes by hour, collection and route."""
    table = uploads.traffic_table(spark, new_folder(spark, "traffic"))
    upload_stream = _stream_backlog(spark, data_dir, "uploads")
    uploads.start_traffic_counts(
        upload_stream, table, _checkpoint(spark)
    ).awaitTermination()
    return table.read()


def watch_pdf_folder(
    spark: SparkSession, data_dir: str, tools: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Extract PDFs as they arrive; return each manifest with its pages' standard deviations."""
    extractor = Extractor(spark, new_folder(spark, "embeddings"), tools=tools)
    file_stream = _stream_backlog(spark, data_dir, "folder_files")
    folders.start_extraction(
        extractor, file_stream, _checkpoint(spark)
    ).awaitTermination()
    manifests = extractor.manifest_log.read()
    return manifests.selectExpr(
        "path", "pdf_name", "total_pages", "pages.stats.std AS page_stds"
    )


def stream_assemble_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run once all its pages arrive; return its status and stored point count."""
    store = setup.create_empty_store(spark, data_dir, "page_matrices")
    pages = read_table(spark, data_dir, "page_matrices")
    page_stream = repartition_scan(
        _stream_backlog(spark, data_dir, "page_matrices"), like=pages
    )
    query = runs.start_assembly(
        store, setup.MAIN_COLLECTION, page_stream, _checkpoint(spark)
    )
    query.awaitTermination()
    points_by_run = store.points().groupBy(F.col("source_id").alias("run_id"))
    point_counts = points_by_run.agg(F.count("*").alias("stored_points"))
    status = runs.run_status(store).read()
    return status.join(point_counts, "run_id", "left").fillna({"stored_points": 0})


def stream_document_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming writes and deletes to the snapshot; return the document listing."""
    store = setup.restore_store(spark, data_dir)
    writes = _stream_backlog(spark, data_dir, "point_writes")
    deletes = _stream_backlog(spark, data_dir, "delete_requests")
    listing.start_listing(store, writes, deletes, _checkpoint(spark)).awaitTermination()
    return listing.document_listing(store).read().drop("point_id")


def stream_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming writes against the saved searches; return all alerts."""
    table = alerts.alert_table(spark, new_folder(spark, "alerts"))
    writes = _stream_backlog(spark, data_dir, "point_writes")
    queries = read_table(spark, data_dir, "search_queries")
    alerts.start_alerts(writes, queries, table, _checkpoint(spark)).awaitTermination()
    return table.read()


def _stream_backlog(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(
        session_for_backlog(read_table(spark, data_dir, table)), data_dir, table
    )


def _checkpoint(spark: SparkSession) -> str:
    return new_folder(spark, "checkpoint")
