"""Jobs that embed the PDFs in the input folder and write matrix files and manifests."""

from pyspark.sql import DataFrame, SparkSession

from foliovec.functions.matrices import stats_columns
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators.extraction import Extractor, filter_top_level_pdfs
from foliovec.plans.setup import restore_folder
from foliovec.scaling.joins import lookup_join
from foliovec.sources.folders import read_files
from foliovec.sources.tables import read_table
from foliovec.storage.workspace import materialize, new_folder

_CONTENT_SUMMARY_EXPRS = [
    "bigint(length(content)) AS content_bytes",
    "sha2(content, 256) AS content_sha256",
]


def scan_pdf_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDFs that a folder extraction would process, with their sizes and content hashes."""
    folder, inventory = restore_folder(spark, data_dir, "folder_files")
    pdfs = read_files(filter_top_level_pdfs(inventory), folder)
    return pdfs.selectExpr("path", "pdf_name", *_CONTENT_SUMMARY_EXPRS)


def scan_named_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested files in the input folder, reading each distinct path only once."""
    folder = restore_folder(spark, data_dir, "folder_files").path
    requests = read_table(spark, data_dir, "file_requests")
    files = read_files(requests.selectExpr("file_name AS path").distinct(), folder)
    summaries = files.selectExpr(
        "path AS file_name", "content IS NOT NULL AS found", *_CONTENT_SUMMARY_EXPRS
    )
    file_lookup = materialize(summaries, "files")
    joined = lookup_join(
        requests, file_lookup, ["file_name"], "inner", spread_by=["request_id"]
    )
    return joined.select("request_id", *file_lookup.columns)


def extract_pdf_embeddings(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Extract embeddings from every PDF in the input folder; return statistics per saved page."""
    extractor = Extractor(spark, new_folder(spark, "embeddings"), tools=toolkit)
    saved_pages = extractor.extract_folder(
        *restore_folder(spark, data_dir, "folder_files")
    ).pages
    page_cols = ["page_number", "total_pages", "page_file", "tokens", "dimension"]
    return saved_pages.select(
        "path", *page_cols, *stats_columns("stats"), "avg_embedding"
    )


def extract_named_pdfs(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Extract embeddings from the requested files only; return the outcome of each request."""
    extractor = Extractor(spark, new_folder(spark, "embeddings"), tools=toolkit)
    folder = restore_folder(spark, data_dir, "folder_files").path
    return extractor.extract_named(folder, read_table(spark, data_dir, "file_requests"))


def resume_extraction(
    spark: SparkSession, data_dir: str, toolkit: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Resume an extraction, reprocessing only PDFs whose output is missing, corrupt or stale."""
    input_folder = restore_folder(spark, data_dir, "folder_files").path
    output_folder = restore_folder(spark, data_dir, "export_files").path
    # Restoring a file resets its modification time, so use the source tables as file listings.
    inputs, outputs = (
        read_table(spark, data_dir, table).drop("content")
        for table in ("folder_files", "export_files")
    )
    extractor = Extractor(spark, output_folder, tools=toolkit)
    return extractor.resume(input_folder, inputs, read_files(outputs, output_folder))
