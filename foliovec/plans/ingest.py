"""Jobs that ingest uploads and scans into collections as points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.learning.patches import fit_patch_encoder
from foliovec.media.encoders import Encoder
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators import changes, ingest, intake, scans
from foliovec.plans.setup import (
    create_empty_store,
    create_store_with_collections,
    restore_store,
)
from foliovec.scaling.joins import lookup_join
from foliovec.schemas import DOCUMENT_KEY, PAYLOAD_COLUMNS, POINT_KEY
from foliovec.sources.tables import read_table

_RESPONSE_COLUMNS = [
    "upload_id",
    "filename",
    "status_code",
    "message",
    "cause",
    "document_id",
    "total_pages",
    "embedding_dimension",
    "tokens_per_page",
]


def ingest_pdfs(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Ingest PDF uploads; return each upload's response, point count and last-page vector."""
    return _ingest_route(spark, data_dir, "pdf", toolkit)


def ingest_images(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Ingest image uploads; return each upload's response and stored vector."""
    responses = _ingest_route(spark, data_dir, "image", toolkit)
    return responses.selectExpr(*_RESPONSE_COLUMNS, "last_vector AS vector")


def ingest_mixed_uploads(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Route uploads by filename and ingest them; return the L2-normalized points."""
    store = create_store_with_collections(spark, data_dir, "uploads")
    uploads = intake.route_by_name(read_table(spark, data_dir, "uploads"))
    ingest.ingest(store, uploads, toolkit, always_scale=True)
    return store.points().selectExpr(
        "source_id AS upload_id", *POINT_KEY, *PAYLOAD_COLUMNS, "vector"
    )


def ingest_with_trained_model(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Ingest all uploads with a trained `encoder`; return the stored points.

    If no encoder is provided, a patch encoder is first trained on the `page_rasters` table.
    """
    encoder = encoder or fit_patch_encoder(read_table(spark, data_dir, "page_rasters"))
    store = create_store_with_collections(spark, data_dir, "uploads")
    ingest.ingest(
        store, read_table(spark, data_dir, "uploads"), Toolkit(encoder=encoder)
    )
    return store.points().selectExpr(
        "source_id AS upload_id", *POINT_KEY, *PAYLOAD_COLUMNS, "vector"
    )


def ingest_scanned_pages(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Number, embed and store the pages of pre-split scans; return the stored pages."""
    store = create_empty_store(spark, data_dir, "page_rasters")
    scans.ingest_scans(
        store, "scans", read_table(spark, data_dir, "page_rasters"), toolkit.encoder
    )
    return store.points().selectExpr(
        "source_id AS raster_id",
        "bigint(document_id) AS scan_id",
        "page_number",
        "total_pages",
        "vector",
    )


def ingest_outcome_report(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Count successful and failed uploads, bytes and pages per day and route."""
    uploads = read_table(spark, data_dir, "uploads")
    collections = read_table(spark, data_dir, "vector_collections")
    return ingest.build_outcome_report(
        ingest.validate_uploads(uploads, collections, toolkit)
    )


def reingest_documents(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Ingest uploads twice into populated collections; count points per explicit document id."""
    store = restore_store(spark, data_dir)
    uploads = read_table(spark, data_dir, "uploads")
    for _ in range(2):
        ingest.ingest(store, uploads, toolkit, ingest.page_cache(store))
    uploads_with_doc_id = (
        uploads.filter("document_id IS NOT NULL").select("upload_id").distinct()
    )
    accepted_counts = (
        ingest.get_responses_table(store)
        .read()
        .filter("status_code = 200")
        .join(uploads_with_doc_id, "upload_id", "left_semi")
        .groupBy(DOCUMENT_KEY)
        .agg(F.count("*").alias("accepted_uploads"))
    )
    return accepted_counts.join(
        _count_points_by_origin(store.points()), DOCUMENT_KEY
    ).selectExpr(
        *accepted_counts.columns,
        "old_points AS points_before",
        "old_points + new_points AS points_after"
    )


def replace_documents(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Replace documents with their latest valid upload; count removed and stored points."""
    store = restore_store(spark, data_dir)
    commit = ingest.replace_documents(
        store, read_table(spark, data_dir, "uploads"), toolkit
    )
    removed = (
        commit.removed().groupBy(DOCUMENT_KEY).agg(F.count("*").alias("removed_points"))
    )
    stored = (
        store.points()
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.max("source_id").alias("upload_id"),
            F.max_by("filename", "source_id").alias("filename"),
            F.count("*").alias("stored_points"),
        )
    )
    replaced = stored.filter("upload_id IS NOT NULL").join(
        removed, DOCUMENT_KEY, "left"
    )
    return replaced.fillna({"removed_points": 0}).select(
        *DOCUMENT_KEY, "upload_id", "filename", "removed_points", "stored_points"
    )


def document_lifecycle(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Apply all uploads and deletes in time order; return the stored documents and point counts.

    A missing document id defaults to 'upload-<upload_id>' so that deletes can reference it.
    """
    store = restore_store(spark, data_dir)
    document_id = F.expr("coalesce(document_id, concat('upload-', upload_id))")
    uploads = read_table(spark, data_dir, "uploads").withColumn(
        "document_id", document_id
    )
    ingest.ingest(store, uploads, toolkit)
    changes.apply_deletes(store, read_table(spark, data_dir, "delete_requests"))
    points = store.points()
    totals = points.groupBy("collection_name").agg(
        F.count("*").alias("collection_vectors")
    )
    documents = _count_points_by_origin(points).filter("document_id IS NOT NULL")
    return lookup_join(
        documents, totals, ["collection_name"], "inner", spread_by=["document_id"]
    )


def _ingest_route(
    spark: SparkSession, data_dir: str, route: str, toolkit: Toolkit
) -> DataFrame:
    store = create_store_with_collections(spark, data_dir, "uploads")
    uploads = read_table(spark, data_dir, "uploads").filter(F.col("route") == route)
    ingest.ingest(store, uploads, toolkit)
    upload_stats = (
        store.points()
        .groupBy(F.col("source_id").alias("upload_id"))
        .agg(
            F.count("*").alias("stored_points"),
            F.max_by("vector", "page_number").alias("last_vector"),
        )
    )
    responses = ingest.get_responses_table(store).read().select(_RESPONSE_COLUMNS)
    return responses.join(upload_stats, "upload_id", "left").fillna(
        {"stored_points": 0}
    )


def _count_points_by_origin(points: DataFrame) -> DataFrame:
    """Count each document's points by origin: snapshot (old) or uploads (new)."""
    return points.groupBy(DOCUMENT_KEY).agg(
        F.count_if(F.isnull("source_id")).alias("old_points"),
        F.count("source_id").alias("new_points"),
    )
