"""Data quality checks for stored points: payload validity, page coverage and archive reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions.vectors import fingerprint
from foliovec.scaling.joins import lookup_join
from foliovec.schemas import DOCUMENT_KEY, PAYLOAD_COLUMNS, POINT_KEY

# SQL conditions under which a non-null payload field is invalid for its point.
_INVALID_CONDITIONS = {
    "page_number": "page_number < 1 OR page_number > total_pages",
    "total_pages": "total_pages < 1",
    "file_type": "file_type NOT IN ('pdf', 'image')",
    "tokens_per_page": "tokens_per_page < 1",
    "embedding_dimension": "embedding_dimension != array_size(vector)",
}


def find_payload_errors(points: DataFrame) -> DataFrame:
    """Return one row for each 'missing' or 'invalid' payload field of a point, without a shuffle."""
    check_exprs = [
        f"CASE WHEN {field} IS NULL THEN 'missing' "
        f"WHEN {_INVALID_CONDITIONS.get(field, 'false')} THEN 'invalid' END AS {field}"
        for field in PAYLOAD_COLUMNS
    ]
    check_results = points.selectExpr(*POINT_KEY, *check_exprs)
    return check_results.unpivot(
        POINT_KEY, PAYLOAD_COLUMNS, "field_name", "problem"
    ).dropna(subset="problem")


def compute_page_coverage(points: DataFrame) -> DataFrame:
    """Count the missing declared pages and the extra points for each stored file."""
    file_key = [*DOCUMENT_KEY, "filename"]
    file_points = points.dropna(subset=["document_id", "filename"])
    declared_counts = file_points.groupBy(file_key).agg(
        F.expr("greatest(max(total_pages), 0) AS declared_pages"),
        F.count_distinct("total_pages").alias("declared_variants"),
    )
    points_per_page = file_points.groupBy(*file_key, "page_number").agg(
        F.count("*").alias("points")
    )
    in_range = "page_number BETWEEN 1 AND declared_pages"
    file_stats = (
        lookup_join(
            points_per_page,
            declared_counts,
            file_key,
            "inner",
            spread_by=["page_number"],
        )
        .groupBy(*file_key, "declared_pages", "declared_variants")
        .agg(
            F.sum("points").alias("point_count"),
            F.expr(f"count_if({in_range}) AS covered"),
            F.expr(f"sum(if({in_range}, 0, points)) AS stray_points"),
        )
    )
    return file_stats.selectExpr(
        *file_key,
        "point_count",
        "declared_pages",
        "declared_variants",
        "declared_pages - covered AS missing_pages",
        "stray_points",
        "point_count - stray_points - covered AS surplus_points",
        "covered = declared_pages AND covered = point_count AND declared_variants = 1 AS is_whole",
    )


def compare_collections(points: DataFrame, main: str, archive: str) -> DataFrame:
    """Reconcile two collections by comparing each document's set of (page number, vector) pairs.

    Point ids, file names and duplicates are ignored. Only vector fingerprints are shuffled.
    """
    collection = F.col("collection_name")
    fingerprint_counts = (
        points.filter(collection.isin(main, archive) & F.col("document_id").isNotNull())
        .groupBy("document_id", "page_number", fingerprint("vector").alias("content"))
        .agg(
            F.count_if(collection == main).alias("in_main"),
            F.count_if(collection == archive).alias("in_archive"),
        )
    )
    document_stats = fingerprint_counts.groupBy("document_id").agg(
        F.sum("in_main").alias("main_points"),
        F.sum("in_archive").alias("archive_points"),
        F.expr("count_if(in_archive = 0) AS only_main_pages"),
        F.expr("count_if(in_main = 0) AS only_archive_pages"),
    )
    status_expr = """CASE WHEN archive_points = 0 THEN 'only_main'
                     WHEN main_points = 0 THEN 'only_archive'
                     WHEN only_main_pages + only_archive_pages = 0 THEN 'same'
                     ELSE 'different' END AS status"""
    return document_stats.selectExpr(
        "document_id", status_expr, *document_stats.columns[1:]
    )
