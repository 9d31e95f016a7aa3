"""Export encoder runs as files: one `.npy` matrix per page and one JSON manifest per run.

Exports are named after the source file's stem, so only one run is exported per stem: the latest
whose pages are all valid. Stems never contain '/', so no file is written outside the folder.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.operators.runs import describe_pages, compute_page_shapes
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan, num_partitions_for_files
from foliovec.schemas import PAGE_KEY
from foliovec.sinks.files import with_file_writes
from foliovec.sources.exports import with_matrix
from foliovec.sources.folders import read_files
from foliovec.storage.workspace import materialize, temporary_tables, write_table

MANIFEST_FIELDS = ["pdf_name", "total_pages", "embedding_shape", "device", "pages"]


class ExportResult(NamedTuple):
    """Persisted export reports: the files written, and the skipped runs with their reasons."""

    written: DataFrame
    left_out: DataFrame


def build_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a document's page count and first-page shape and device."""
    return [
        F.count("*").cast("int").alias("total_pages"),
        F.min_by(F.array("tokens", "dimension"), "page_number").alias(
            "embedding_shape"
        ),
        F.min_by("device", "page_number").alias("device"),
    ]


def collect_page_stats() -> Column:
    """Return an aggregate expression that collects a document's page statistics in page order.

    The list takes 40 bytes per page of a single file, all of which the manifest needs anyway.
    """
    entry = F.struct(F.col("page_number").alias("page"), "stats")
    return F.sort_array(F.collect_list(entry)).alias("pages")


def write_manifests_lazily(manifests: DataFrame, folder: str) -> DataFrame:
    """Add `manifest_file` and write each manifest as indented JSON when the result is evaluated."""
    manifest_json = F.to_json(F.struct(*MANIFEST_FIELDS), {"pretty": "true"})
    file_columns = {
        "manifest_file": names.manifest_file("pdf_name"),
        "content": manifest_json,
    }
    return with_file_writes(
        manifests.withColumns(file_columns), folder, "manifest_file"
    )


def summarize_runs(pages: DataFrame) -> DataFrame:
    """Return each run's file stem, summary aggregates, `is_sound` flag and `total_embeddings`."""
    return _aggregate_by_run(compute_page_shapes(pages))


def build_run_manifests(pages: DataFrame) -> DataFrame:
    """Return the `summarize_runs` columns plus a `pages` column of per-page statistics."""
    return _aggregate_by_run(describe_pages(pages), collect_page_stats())


def export_manifests(pages: DataFrame, folder: str, report_folder: str) -> ExportResult:
    """Write `{stem}_metadata.json` for each exported run."""
    with temporary_tables(pages.sparkSession):
        runs = materialize(build_run_manifests(pages), "manifests")
        skipped_runs = write_table(
            _find_skipped_runs(runs), f"{report_folder}/left_out"
        )
        selected_runs = runs.join(skipped_runs, "run_id", "left_anti").drop("is_sound")
        written_files = write_manifests_lazily(
            selected_runs.repartition(num_partitions_for_files(runs), "run_id"), folder
        )
        return ExportResult(
            write_table(written_files, f"{report_folder}/written"), skipped_runs
        )


def export_matrices(pages: DataFrame, folder: str, report_folder: str) -> ExportResult:
    """Write `{stem}_page_{n}.npy` for each page of each exported run, directly from the scan."""
    with temporary_tables(pages.sparkSession):
        runs = materialize(summarize_runs(pages), "runs")
        skipped_runs = write_table(
            _find_skipped_runs(runs), f"{report_folder}/left_out"
        )
        selected_runs = runs.join(skipped_runs, "run_id", "left_anti").select(
            "run_id", "pdf_name"
        )
        files = lookup_join(
            repartition_scan(pages),
            selected_runs,
            ["run_id"],
            "inner",
            spread_by=["page_number"],
        )
        files = files.select(
            names.page_file("pdf_name", "page_number").alias("page_file"),
            *PAGE_KEY,
            F.col("embeddings").alias("content"),
        )
        written_files = with_file_writes(files, folder, "page_file").distinct()
        return ExportResult(
            write_table(written_files, f"{report_folder}/written"), skipped_runs
        )


def verify_matrices(written_files: DataFrame, folder: str) -> DataFrame:
    """Read back exported page files and add each matrix's shape and the SHA-256 of its values."""
    files = read_files(written_files.withColumn("path", F.col("page_file")), folder)
    digest = F.sha2("matrix.values", 256).alias("data_sha256")
    return with_matrix(files).select(
        *written_files.columns, "matrix.tokens", "matrix.dimension", digest
    )


def _aggregate_by_run(page_shapes: DataFrame, *extra_aggs: Column) -> DataFrame:
    runs = page_shapes.groupBy("run_id").agg(
        names.stem(F.min_by("filename", "page_number")).alias("pdf_name"),
        *build_summary_aggregates(),
        *extra_aggs,
        F.expr("every(tokens IS NOT NULL)").alias("is_sound"),
    )
    return runs.withColumn(
        "total_embeddings", F.expr("bigint(total_pages) * embedding_shape[0]")
    )


def _find_skipped_runs(runs: DataFrame) -> DataFrame:
    latest_valid_runs = (
        runs.filter("is_sound").groupBy("pdf_name").agg(F.max("run_id").alias("newest"))
    )
    skip_reason = F.when(~F.col("is_sound"), "bad_page").when(
        F.expr("run_id < newest"), "shared_stem"
    )
    joined = lookup_join(
        runs, latest_valid_runs, ["pdf_name"], "left", spread_by=["run_id"]
    )
    return joined.select("run_id", "pdf_name", skip_reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
