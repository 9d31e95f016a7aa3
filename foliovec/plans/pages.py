"""Jobs that run individual steps of the file-to-token-matrix pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions.matrices import token_count, token_size
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators import intake, pages, photos, reuse, scans
from foliovec.operators.reading import process_file_pages
from foliovec.scaling.sizes import repartition_scan
from foliovec.sources.tables import read_table
from foliovec.storage.workspace import (
    ZSTD_OPTIONS,
    new_folder,
    temporary_tables,
    write_table,
)


def render_pdf_pages(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Render each readable PDF upload into numbered pages, each with a hash of its RGB raster."""
    rendered, _ = _store_page_digests(
        read_table(spark, data_dir, "uploads"), "pdf", toolkit
    )
    return rendered.select(
        "upload_id", "page_number", "total_pages", "width", "height", "rgb_sha256"
    )


def decode_images(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Decode each readable image upload into one page, with a hash of its RGB raster."""
    decoded, _ = _store_page_digests(
        read_table(spark, data_dir, "uploads"), "image", toolkit
    )
    return decoded.select("upload_id", "image_format", "width", "height", "rgb_sha256")


def decode_photo_formats(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Decode image uploads identified as JPEG, TIFF or WebP by filename or content.

    Return one row per upload, with a hash of its RGB raster or an `error`. WebP requires Pillow.
    """
    uploads = read_table(spark, data_dir, "uploads").filter("route = 'image'")
    classified = intake.route_by_name(uploads).withColumn(
        "image_format", intake.image_format("content")
    )
    formats = ["jpeg", "tiff", "webp"]
    is_photo = F.col("image_format").isin(formats) | F.expr(
        "substr(mime_type, 7)"
    ).isin(formats)
    # Null out non-photos instead of filtering, so duplicate ids are found without reading content.
    content = F.when(is_photo, F.col("content")).alias("content")
    files = classified.select(
        "upload_id", "image_format", is_photo.alias("is_photo"), content
    )
    decoded = photos.decode_photos(files, "upload_id", toolkit, _hash_rasters).filter(
        "is_photo"
    )
    return decoded.select(
        "upload_id", "image_format", "width", "height", "rgb_sha256", "error"
    )


def convert_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raster to RGB and return its hash, or an `error` if conversion fails."""
    converted = pages.rasterize(
        read_table(spark, data_dir, "page_rasters"), pages.RASTER_SOURCE
    )
    rgb_hash = F.sha2("rgb", 256).alias("rgb_sha256")
    return converted.select("raster_id", "width", "height", rgb_hash, "error")


def number_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based page numbers to each scan's rasters and add the scan's page count."""
    rasters = read_table(spark, data_dir, "page_rasters")
    numbered = scans.number_pages(rasters.select("raster_id", "scan_id", "sheet_order"))
    return numbered.select("raster_id", "scan_id", "page_number", "total_pages")


def preprocess_pages(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Convert each valid raster, of any size and colour mode, to the encoder's input format."""
    rasters = read_table(spark, data_dir, "page_rasters")
    preprocessed = pages.preprocess(
        repartition_scan(rasters), pages.RASTER_SOURCE, toolkit.encoder
    )
    return preprocessed.filter("error IS NULL").select(
        "raster_id", "scan_id", "pixel_values"
    )


def embed_pages(
    spark: SparkSession,
    data_dir: str,
    toolkit: Toolkit = DEFAULT_TOOLKIT,
    cache_dir: str | None = None,
) -> DataFrame:
    """Save the full token matrix of each valid raster, and record errors for invalid ones.

    Duplicate pages are encoded once, and pages cached under `cache_dir` are not re-encoded.
    """
    folder = cache_dir or new_folder(spark, "cache")
    cache = reuse.EmbeddingCache(spark, f"{folder}/matrices", pages.MATRIX_OUTPUT)
    with temporary_tables(spark):
        fingerprints = reuse.fingerprint_rasters(
            read_table(spark, data_dir, "page_rasters")
        )
        embedded = cache.embed(fingerprints, toolkit.encoder)
        matrices = write_table(
            embedded, new_folder(spark, "matrices"), options=ZSTD_OPTIONS
        )
    return matrices.filter("error IS NULL").select(
        "raster_id",
        token_count("embeddings").alias("tokens"),
        token_size("embeddings").alias("dimension"),
        "embeddings",
    )


def reuse_page_embeddings(
    spark: SparkSession,
    data_dir: str,
    toolkit: Toolkit = DEFAULT_TOOLKIT,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return the mean-pooled vector and first occurrence of each page in the readable uploads.

    Duplicate pages are encoded once, and pages cached under `cache_dir` are not re-encoded.
    Unreadable files are recorded in a failure report alongside the result.
    """
    folder = new_folder(spark, "reused")
    order_by = ["received_at", "upload_id", "page_number"]
    cache = reuse.EmbeddingCache(spark, f"{cache_dir or folder}/means")
    uploads = read_table(spark, data_dir, "uploads").filter("route IN ('pdf', 'image')")
    files = uploads.selectExpr(
        "upload_id", "received_at", "route AS file_type", "content"
    )
    with temporary_tables(spark):
        fingerprints, errors = reuse.fingerprint_files(
            files, "upload_id", toolkit
        ).split("upload_id")
        write_table(pages.failures(errors, "upload_id"), f"{folder}/failures")
        embedded = write_table(
            cache.embed(fingerprints.traced(order_by), toolkit.encoder),
            f"{folder}/pages",
        )
    return embedded.selectExpr(
        "upload_id",
        "page_number",
        "source.upload_id AS source_upload_id",
        "source.page_number AS source_page_number",
        "source.upload_id != upload_id OR source.page_number != page_number AS reused",
        "vector",
    )


def _hash_rasters(rows: DataFrame, source: pages.PageSource) -> DataFrame:
    return (
        pages.rasterize(rows, source)
        .withColumn("rgb_sha256", F.sha2("rgb", 256))
        .drop("rgb")
    )


def _store_page_digests(
    uploads: DataFrame, route: str, toolkit: Toolkit
) -> tuple[DataFrame, DataFrame]:
    files = uploads.filter(F.col("route") == route).select(
        "upload_id",
        F.col("route").alias("file_type"),
        intake.image_format("content").alias("image_format"),
        "content",
    )
    digests = process_file_pages(files, "upload_id", toolkit, _hash_rasters)
    return pages.store_pages(
        digests, "upload_id", new_folder(uploads.sparkSession, "rendered")
    )
