"""Jobs that inspect uploads without decoding their content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.operators import intake
from foliovec.sources.tables import read_table


def scan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct uploads, replacing the file content with its size and SHA-256 hash."""
    uploads = read_table(spark, data_dir, "uploads")
    summary_cols = {
        "content_bytes": F.length("content").cast("bigint"),
        "content_sha256": F.sha2("content", 256),
    }
    return uploads.withColumns(summary_cols).drop("content").distinct()


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify uploads as PDF, image or unsupported by filename, and add their MIME types."""
    routed = intake.route_by_name(read_table(spark, data_dir, "uploads"))
    return routed.selectExpr(
        "upload_id", "suffix", "route AS file_type", "mime_type"
    ).distinct()


def filter_pdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate filenames on the PDF route; return each upload's result and any error message."""
    return _validate_route_filenames(spark, data_dir, "pdf")


def filter_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate filenames on the image route; return each upload's result and any error message."""
    return _validate_route_filenames(spark, data_dir, "image")


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's document id, generating one if the caller did not provide it."""
    uploads = read_table(spark, data_dir, "uploads")
    assigned = intake.assign_document_ids(
        uploads.withColumn("generated", F.isnull("document_id"))
    )
    return assigned.select("upload_id", "document_id", "generated").distinct()


def detect_changed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's uploads as first, changed or unchanged to avoid re-encoding."""
    return intake.detect_changes(read_table(spark, data_dir, "uploads"))


def approx_upload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of file size per route."""
    return intake.estimate_size_percentiles(read_table(spark, data_dir, "uploads"))


def _validate_route_filenames(
    spark: SparkSession, data_dir: str, route: str
) -> DataFrame:
    uploads = read_table(spark, data_dir, "uploads").filter(F.col("route") == route)
    validated = uploads.select(
        "upload_id", "filename", intake.get_filename_error().alias("refusal")
    )
    return validated.withColumn("accepted", F.isnull("refusal")).distinct()
