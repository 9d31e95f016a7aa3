"""Audit an export folder, read its manifests, and load its matrices into a collection."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions import arrays, names
from foliovec.functions.ids import stable_uuid
from foliovec.functions.matrices import stats_columns
from foliovec.functions.vectors import is_finite, l2_normalize
from foliovec.scaling.joins import lookup_join
from foliovec.schemas import VECTOR_SIZE
from foliovec.sources.exports import parse_exports, with_manifest
from foliovec.storage.collections import ENCODER_ERROR, CollectionStore
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables, write_table


def get_export_status(files: DataFrame) -> DataFrame:
    """Report missing and corrupt files in an export folder, with one row per file stem.

    `is_complete` means every declared page is present and readable. `is_clean` also requires
    that no stale pages remain from an earlier, longer version of the document.
    """
    file_metadata = parse_exports(files).selectExpr(
        "stem",
        "page_number",
        "modified_at",
        "matrix IS NOT NULL AS is_readable",
        "manifest.total_pages AS declared_pages",
    )
    exports = _with_declared_pages(materialize(file_metadata, "exports"))
    stem_stats = exports.groupBy("stem").agg(
        F.expr(
            "max(modified_at) FILTER (WHERE page_number IS NULL) AS manifest_modified_at"
        ),
        F.expr("max(declared_pages) AS declared_pages"),
        F.expr("count(page_number) AS page_files"),
        F.expr("count(page_number) FILTER (WHERE NOT is_readable) AS unreadable_pages"),
        F.expr("count_if(page_number <= declared_pages) AS present"),
        F.expr("count_if(page_number <= declared_pages AND is_readable) AS usable"),
    )
    return stem_stats.selectExpr(
        "stem",
        """CASE WHEN declared_pages IS NOT NULL THEN 'readable'
                WHEN manifest_modified_at IS NOT NULL THEN 'unreadable'
                ELSE 'absent' END AS manifest_state""",
        "page_files",
        "unreadable_pages",
        "declared_pages",
        "declared_pages - present AS missing_pages",
        "if(declared_pages IS NULL, NULL, page_files - present) AS stale_pages",
        "usable <=> declared_pages AND usable = page_files AS is_clean",
        "usable <=> declared_pages AS is_complete",
        "manifest_modified_at",
    )


def read_manifests(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Return one row per manifest page entry. Unreadable manifests are quarantined in full."""
    manifest_files = files.filter(names.manifest_file_stem("path").isNotNull())
    parsed = with_manifest(manifest_files, F.lit(True)).selectExpr(
        "path", "manifest", "if(manifest IS NULL, content, NULL) AS content"
    )
    manifests = materialize(parsed, "manifests")
    write_table(
        manifests.filter("manifest IS NULL").drop("manifest"), quarantine_folder
    )
    entries = manifests.selectExpr(
        "path", "manifest.*", "posexplode(manifest.pages) AS (position, entry)"
    )
    return entries.select(
        "path",
        F.expr("position + 1 AS entry_number"),
        "pdf_name",
        "total_pages",
        "device",
        F.expr("embedding_shape[0] AS tokens"),
        F.expr("embedding_shape[1] AS dimension"),
        F.expr("entry.page AS page_number"),
        *stats_columns("entry.stats"),
    )


def refused_page_files(store: CollectionStore) -> KeyedTable:
    """Return the quarantine table of rejected page files and their rejection reasons."""
    return store.keyed_table(
        "refused_page_files", "path string, reason string", ["path"]
    )


def load_matrices(
    store: CollectionStore,
    collection_name: str,
    files: DataFrame,
    size: int = VECTOR_SIZE,
    encoder: str | None = None,
) -> Commit:
    """Upsert one mean-pooled point per valid page file, using the file stem as the document id.

    Pages beyond the manifest's page count come from an earlier, longer version and are rejected
    as stale. The files do not record their encoder, so `encoder` is required if the collection has one.
    """
    if (expected_encoder := store.require(collection_name, size, encoder)) not in (
        None,
        encoder,
    ):
        raise ValueError(ENCODER_ERROR % (expected_encoder, encoder))

    @F.arrow_udf("array<double>")
    def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            with np.errstate(invalid="ignore"):
                means = arrays.mean_tokens(batch.fill_null(bytes(4 * size)), size)
            yield arrays.from_rows(means)

    matrix_values = F.when(F.col("matrix.dimension") == size, F.col("matrix.values"))
    pooled = parse_exports(files).select(
        "path",
        "stem",
        "page_number",
        F.col("manifest.total_pages").alias("declared_pages"),
        F.col("matrix.tokens").alias("tokens_per_page"),
        F.col("matrix.dimension").alias("embedding_dimension"),
        mean_pool(matrix_values).alias("vector"),
    )
    rejection_reason = (
        F.when(F.col("tokens_per_page").isNull(), "unreadable")
        .when(F.col("embedding_dimension") != size, "wrong_dimension")
        .when(~is_finite("vector"), "not_finite")
        .when(F.expr("page_number > declared_pages"), "stale")
    )
    point_columns = {
        "collection_name": F.lit(collection_name),
        "point_id": stable_uuid("export", "path"),
        "vector": l2_normalize("vector"),
        "document_id": F.col("stem"),
        "filename": F.concat("stem", F.lit(".pdf")),
        "total_pages": F.col("declared_pages"),
        "file_type": F.lit("pdf"),
    }
    with temporary_tables(store.spark):
        exports = materialize(pooled, "exports")
        page_files = _with_declared_pages(exports).filter("page_number IS NOT NULL")
        validated_pages = page_files.withColumn("reason", rejection_reason)
        refused_page_files(store).put(validated_pages.filter("reason IS NOT NULL"))
        points = validated_pages.filter("reason IS NULL").withColumns(point_columns)
        if expected_encoder != encoder:
            store.claim(points, encoder)
        return store.upsert(points, scale=False)


def _with_declared_pages(exports: DataFrame) -> DataFrame:
    """Propagate `declared_pages` from each readable manifest to all files with the same stem."""
    declared_counts = exports.filter("declared_pages IS NOT NULL").select(
        "stem", "declared_pages"
    )
    files = exports.drop("declared_pages")
    return lookup_join(
        files, declared_counts, ["stem"], "left", spread_by=["page_number"]
    )
