"""Jobs that export token matrices and manifests to files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.operators import export_folders, exports, pruning
from foliovec.plans.setup import create_empty_store, restore_folder
from foliovec.schemas import PAGE_KEY
from foliovec.sources.folders import read_files
from foliovec.sources.tables import read_table
from foliovec.storage.workspace import new_folder


def artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix and manifest filenames that each page would be exported to."""
    pages = read_table(spark, data_dir, "page_matrices")
    stems = pages.select(*PAGE_KEY, names.stem("filename").alias("stem")).distinct()
    filename_cols = {
        "page_file": names.page_file("stem", "page_number"),
        "manifest_file": names.manifest_file("stem"),
    }
    return stems.withColumns(filename_cols)


def document_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for each run whose pages are all valid, without writing files."""
    manifests = exports.build_run_manifests(
        read_table(spark, data_dir, "page_matrices")
    )
    return manifests.filter("is_sound").select("run_id", *exports.MANIFEST_FIELDS)


def embedding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each valid run, counting embeddings as page count times first-page token count."""
    summaries = exports.summarize_runs(read_table(spark, data_dir, "page_matrices"))
    return summaries.filter("is_sound").selectExpr(
        "run_id",
        "pdf_name",
        "total_pages",
        "embedding_shape[0] AS tokens",
        "total_embeddings",
    )


def export_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page matrices as `.npy` files and verify each file by reading it back."""
    pages = read_table(spark, data_dir, "page_matrices")
    folder = new_folder(spark, "export")
    export = exports.export_matrices(pages, f"{folder}/files", f"{folder}/reports")
    return exports.verify_matrices(export.written, f"{folder}/files")


def export_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON manifest per exported run and return the manifest contents."""
    pages = read_table(spark, data_dir, "page_matrices")
    folder = new_folder(spark, "export")
    export = exports.export_manifests(pages, f"{folder}/files", f"{folder}/reports")
    return export.written.select(
        "manifest_file", "run_id", *exports.MANIFEST_FIELDS, "total_embeddings"
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readable manifests in the export folder into one table of page statistics."""
    files = read_table(spark, data_dir, "export_files")
    return export_folders.read_manifests(
        files, new_folder(spark, "unreadable-manifests")
    )


def audit_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document in the export folder for missing, corrupt and stale files."""
    status = export_folders.get_export_status(
        read_table(spark, data_dir, "export_files")
    )
    return status.drop("is_complete", "manifest_modified_at")


def prune_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the export folder without orphaned output or stale pages; return each file's status.

    Output is orphaned if no input file has its stem, and stale if past its manifest's last page.
    """
    inputs = restore_folder(spark, data_dir, "folder_files").inventory
    folder, outputs = restore_folder(spark, data_dir, "export_files")
    file_states = pruning.classify_export_files(inputs, outputs, folder)
    return pruning.copy_pruned(file_states, folder, new_folder(spark, "pruned"))


def load_exported_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export folder into a collection without re-encoding; return its points."""
    store = create_empty_store(spark, data_dir, "export_files")
    folder, inventory = restore_folder(spark, data_dir, "export_files")
    export_folders.load_matrices(store, "exported", read_files(inventory, folder))
    return store.points().select(
        names.page_file("document_id", "page_number").alias("path"),
        F.col("document_id").alias("pdf_name"),
        "page_number",
        "total_pages",
        "tokens_per_page",
        "vector",
    )
