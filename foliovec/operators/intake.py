"""Derive upload metadata (route, id, size and change history) without parsing the files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.functions.ids import stable_uuid
from foliovec.scaling.ordering import carry_forward
from foliovec.schemas import DOCUMENT_KEY

# Error messages returned when a filename is invalid for its route.
INVALID_SUFFIX_MESSAGES = {
    "pdf": "Only PDF files are supported",
    "image": "Only image files are supported: .png, .jpg, .jpeg, .bmp, .tiff, .webp",
}
UNSUPPORTED_TYPE_MESSAGE = "Unsupported file type"

# Hex patterns matching the magic bytes of each image format.
_SIGNATURES = {
    "png": "89504E470D0A1A0A",
    "jpeg": "FFD8FF",
    "bmp": "424D",
    "tiff": "49492A00|4D4D002A",
    "webp": "52494646.{8}57454250",
}


def route_by_name(uploads: DataFrame) -> DataFrame:
    """Derive `suffix`, `mime_type` and `route` from each upload's `filename`."""
    derived_columns = {
        "route": names.file_type("suffix"),
        "mime_type": names.mime_type("suffix"),
    }
    return uploads.withColumn("suffix", names.suffix("filename")).withColumns(
        derived_columns
    )


def get_filename_error() -> Column:
    """Return an error message column that is null when `filename` is valid for its `route`."""
    error = F.lit(UNSUPPORTED_TYPE_MESSAGE)
    for route, message in INVALID_SUFFIX_MESSAGES.items():
        suffix_error = F.when(~names.has_file_type("filename", route), message)
        error = F.when(F.col("route") == route, suffix_error).otherwise(error)
    return error


def image_format(content_column: str) -> Column:
    """Detect the image format from magic bytes, ignoring the filename. Null if unrecognized."""
    header_hex = F.hex(F.substring(content_column, 1, 12))
    return F.coalesce(
        *(
            F.when(header_hex.rlike(f"^({signature})"), name)
            for name, signature in _SIGNATURES.items()
        )
    )


def assign_document_ids(uploads: DataFrame) -> DataFrame:
    """Generate a per-upload `document_id` where it is null. Supplied ids are kept, even if empty."""
    generated_id = stable_uuid("document", "upload_id")
    return uploads.withColumn("document_id", F.coalesce("document_id", generated_id))


def files_as_uploads(
    files: DataFrame, collection_name: str, ingest_id: str
) -> DataFrame:
    """Convert a folder's files to uploads, routed by filename.

    Upload ids are derived from `ingest_id`, the collection and the path. Reusing an `ingest_id` is
    an idempotent replay, while a new one stores the files again.
    """
    uploads = files.withColumns(
        {
            "upload_id": F.xxhash64(F.lit(ingest_id), F.lit(collection_name), "path"),
            "received_at": F.col("modified_at"),
            "collection_name": F.lit(collection_name),
            "filename": names.base_name("path"),
            "document_id": F.lit(None).cast("string"),
        }
    )
    return route_by_name(uploads)


def detect_changes(uploads: DataFrame) -> DataFrame:
    """Compare each upload's content digest with that of the same document's previous upload.

    `state` is 'first', 'unchanged' or 'changed'. Only digests are shuffled, never file content.
    """
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("content_sha256")
    history = carry_forward(
        uploads.select("upload_id", "received_at", *DOCUMENT_KEY, digest).distinct(),
        DOCUMENT_KEY,
        ["received_at", "upload_id"],
        F.expr(
            "CASE WHEN document_id IS NOT NULL THEN struct(upload_id, content_sha256) END"
        ),
        "previous",
    )
    return history.selectExpr(
        "upload_id",
        "content_sha256",
        "previous.upload_id AS previous_upload_id",
        """CASE WHEN previous IS NULL THEN 'first'
                WHEN previous.content_sha256 = content_sha256 THEN 'unchanged'
                ELSE 'changed' END AS state""",
    )


def estimate_size_percentiles(
    uploads: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate file size percentiles per route, using a mergeable sketch to avoid a sort."""
    sizes = uploads.filter("content IS NOT NULL").selectExpr(
        "upload_id", "route", "bigint(length(content)) AS size"
    )
    estimates = F.percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], 10_000
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        sizes.distinct()
        .groupBy("route")
        .agg(F.count("*").alias("upload_count"), estimates.alias("estimates"))
        .select(
            "*", F.explode(size_by_percentile).alias("percentile_level", "size_bytes")
        )
        .select("route", "percentile_level", "upload_count", "size_bytes")
    )
