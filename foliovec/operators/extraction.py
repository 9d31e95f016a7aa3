"""Embed the PDFs in a folder and export each page's full token matrix to a file.

Pages are encoded in parallel, including within a single large PDF. Page files are written only
for PDFs with no failed pages. The manifest is written after all page files, so it serves as the
completion marker.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.functions.arrays import from_arrays
from foliovec.functions.matrices import STAT_NAMES, STATS_SCHEMA
from foliovec.media.encoders import Encoder
from foliovec.media.rasters import UnreadableMediaError
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators import pages
from foliovec.operators.export_folders import get_export_status
from foliovec.operators.exports import (
    build_summary_aggregates,
    collect_page_stats,
    write_manifests_lazily,
)
from foliovec.operators.reading import process_file_pages
from foliovec.operators.reuse import EmbeddingCache, fingerprint_files
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import num_partitions_for_files
from foliovec.sinks.files import npy_bytes, with_file_writes
from foliovec.sources.exports import MANIFEST_PAGES_TYPE
from foliovec.sources.folders import (
    list_folder,
    read_file_headers,
    read_folder,
    with_content,
)
from foliovec.sources.inventory import InventoryLog
from foliovec.storage.files import Folder
from foliovec.storage.tables import AppendTable
from foliovec.storage.workspace import materialize, new_folder, temporary_tables

NOT_FOUND = "not_found"

_PAGES_SCHEMA = (
    "path string, pdf_name string, page_number int, total_pages int, page_file string, "
    f"tokens int, dimension int, stats {STATS_SCHEMA}, avg_embedding array<float>, device string"
)
_MANIFESTS_SCHEMA = (
    "path string, manifest_file string, pdf_name string, total_pages int, "
    f"embedding_shape array<int>, device string, pages {MANIFEST_PAGES_TYPE}"
)


class ExtractionResult(NamedTuple):
    """The extracted pages, written manifests and unreadable PDFs from one extraction run."""

    pages: DataFrame
    manifests: DataFrame
    unreadable: DataFrame


def filter_top_level_pdfs(files: DataFrame) -> DataFrame:
    """Filter to top-level files ending in '.pdf' (case-sensitive) and add `pdf_name`."""
    pdfs = files.filter("NOT contains(path, '/') AND endswith(path, '.pdf')")
    return pdfs.withColumn("pdf_name", F.expr("left(path, length(path) - 4)"))


class Extractor:
    """Writes token matrices and manifests to `output_folder`, with logs under `log_folder`.

    Setting `cache_folder` avoids re-encoding pages: only the changed pages of a modified PDF are
    encoded, and a duplicate PDF needs no encoding. The trade-off is that each distinct matrix is
    stored a second time and shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        log_folder: str | None = None,
        tools: Toolkit = DEFAULT_TOOLKIT,
        cache_folder: str | None = None,
    ):
        self.spark = spark
        self.output_folder = output_folder
        self.tools = tools
        self._cache = cache_folder and EmbeddingCache(
            spark, cache_folder, _make_export_output(tools.encoder)
        )
        log_root = log_folder or new_folder(spark, "extraction")
        self.page_log = AppendTable(spark, f"{log_root}/pages", _PAGES_SCHEMA)
        self.manifest_log = AppendTable(
            spark, f"{log_root}/manifests", _MANIFESTS_SCHEMA
        )
        self.error_log = AppendTable(
            spark, f"{log_root}/errors", "path string, error string"
        )
        self.inventory_log = InventoryLog(spark, f"{log_root}/inventory")

    def extract_folder(
        self, input_folder: str, inventory: DataFrame | None = None
    ) -> ExtractionResult:
        """Extract all top-level PDFs in a folder. A missing or empty folder is a no-op.

        Pass a file `inventory` to skip listing the folder.
        """
        files = (
            list_folder(self.spark, input_folder) if inventory is None else inventory
        )
        return self._extract_paths(filter_top_level_pdfs(files), input_folder)

    def extract_changes(self, input_folder: str, inventory: DataFrame) -> DataFrame:
        """Incrementally extract the PDFs added or modified since the last logged inventory.

        Neither folder is listed, and no other files are opened. Returns the `change` for each PDF,
        including 'removed' PDFs, whose output is retained. The next run retries an interrupted one.
        """
        changes = self.inventory_log.changes(filter_top_level_pdfs(inventory))
        self.extract_folder(input_folder, changes.filter("change != 'removed'"))
        self.inventory_log.record(changes)
        return changes

    def extract_named(self, input_folder: str, requests: DataFrame) -> DataFrame:
        """Extract each distinct `file_name` path in `requests` without listing the folder.

        Adds `status` ('extracted', 'unreadable' or 'not_found') and a summary to each request.
        If readable files share a stem, output is written only for the path that sorts last.
        """
        requested_paths = requests.select(F.col("file_name").alias("path")).distinct()
        pdf_paths = requested_paths.withColumn("pdf_name", names.stem("path"))
        result = self._extract_paths(pdf_paths, input_folder, names_clash=True)
        extracted = result.pages.groupBy("path").agg(
            F.lit("extracted").alias("status"),
            F.max("total_pages").alias("total_pages"),
            names.manifest_file(names.stem("path")).alias("manifest_file"),
            F.min("stats.min").alias("min_value"),
            F.max("stats.max").alias("max_value"),
        )
        failed = result.unreadable.selectExpr(
            "path", f"if(error = '{NOT_FOUND}', error, 'unreadable') AS status"
        )
        outcomes = extracted.unionByName(failed, allowMissingColumns=True)
        outcomes = outcomes.withColumnRenamed("path", "file_name")
        responses = lookup_join(
            requests, outcomes, ["file_name"], "left", requests.columns
        )
        return responses.select(*requests.columns, *outcomes.columns[1:])

    def resume_folder(self, input_folder: str) -> DataFrame:
        """Extract only the PDFs in a folder whose output is missing, corrupt or stale."""
        outputs = read_folder(self.spark, self.output_folder)
        return self.resume(input_folder, list_folder(self.spark, input_folder), outputs)

    def resume(
        self, input_folder: str, inputs: DataFrame, outputs: DataFrame
    ) -> DataFrame:
        """Resume extraction from an input folder listing and the existing output files.

        Returns each PDF's `action` ('skipped', 'extracted' or 'failed') and `total_pages`.
        Skipped PDFs are never opened.
        """
        complete_exports = get_export_status(outputs).filter("is_complete")
        is_up_to_date = F.expr(
            "pdf_name = stem AND manifest_modified_at >= modified_at"
        )
        joined = filter_top_level_pdfs(inputs).join(
            complete_exports, is_up_to_date, "left"
        )
        plan = materialize(joined.select("path", "pdf_name", "declared_pages"), "plan")
        pending = plan.filter("declared_pages IS NULL").drop("declared_pages")
        result = self._extract_paths(pending, input_folder)
        return (
            plan.filter("declared_pages IS NOT NULL")
            .selectExpr("path", "'skipped' AS action", "declared_pages AS total_pages")
            .union(result.manifests.selectExpr("path", "'extracted'", "total_pages"))
            .union(result.unreadable.selectExpr("path", "'failed'", "NULL"))
        )

    def extract(self, pdfs: DataFrame, label: str | None = None) -> ExtractionResult:
        """Extract `pdfs` (`path`, unique `pdf_name`, `content`). `label` is an optional idempotency key."""
        files = pdfs.select(
            "path", "pdf_name", "content", F.lit("pdf").alias("file_type")
        )
        with temporary_tables(self.spark):
            return self._save(
                self._encode_files(files), num_partitions_for_files(pdfs), label
            )

    def _extract_paths(
        self, paths: DataFrame, folder: str, names_clash: bool = False
    ) -> ExtractionResult:
        """Extract PDFs by path. Only paths are shuffled; each task reads the file content it needs."""
        num_partitions = num_partitions_for_files(paths)
        pdf_paths = paths.select("path", "pdf_name").repartition(num_partitions, "path")
        with temporary_tables(self.spark):
            if self._cache:
                encoded = self._encode_files(_load_pdf_content(pdf_paths, folder))
            else:
                encoded = self._encode_in_parts(pdf_paths, folder, num_partitions)
            return self._save(encoded, num_partitions, names_clash=names_clash)

    def _encode_files(self, files: DataFrame) -> DataFrame:
        if not self._cache:
            return process_file_pages(files, "path", self.tools, self._encode)
        valid_fingerprints, errors = fingerprint_files(files, "path", self.tools).split(
            "path"
        )
        embeddings = self._cache.embed(valid_fingerprints, self.tools.encoder)
        return materialize(
            embeddings.unionByName(errors, allowMissingColumns=True), "matrices"
        )

    def _encode_in_parts(
        self, pdf_paths: DataFrame, folder: str, num_partitions: int
    ) -> DataFrame:
        headers = read_file_headers(pdf_paths, folder, pages.HEAD_BYTES)
        parts = pages.split_into_parts(
            headers, pages.estimate_part_count(F.col("head"), F.col("size"))
        )
        min_partitions = min(
            pages.MAX_PARTS, self.spark.sparkContext.defaultParallelism
        )
        repartitioned = parts.repartition(
            max(num_partitions, min_partitions), "path", "part"
        )
        pdfs = repartitioned.drop("head", "size").withColumn("file", F.col("path"))
        source = _make_file_page_source(Folder.at(self.spark, folder), self.tools)
        return materialize(self._encode(pdfs, source), "matrices")

    def _encode(self, parts: DataFrame, source: pages.PageSource) -> DataFrame:
        return pages.embed(
            parts, source, self.tools.encoder, _make_export_output(self.tools.encoder)
        )

    def _save(
        self,
        encoded: DataFrame,
        num_partitions: int,
        label: str | None = None,
        names_clash: bool = False,
    ) -> ExtractionResult:
        unreadable = self.error_log.append(pages.failures(encoded, "path"), label)
        valid_pages = pages.drop_failed_documents(encoded, unreadable, "path")
        output_pages = valid_pages.withColumn(
            "page_file", names.page_file("pdf_name", "page_number")
        )
        if names_clash:
            output_pages = _resolve_name_collisions(output_pages)
        logged_pages = self.page_log.append(
            with_file_writes(output_pages, self.output_folder, "page_file"), label
        )
        documents = (
            logged_pages.filter("page_file IS NOT NULL")
            .repartition(num_partitions, "path")
            .groupBy("path", "pdf_name")
            .agg(*build_summary_aggregates(), collect_page_stats())
        )
        manifests = self.manifest_log.append(
            write_manifests_lazily(documents, self.output_folder), label
        )
        return ExtractionResult(logged_pages, manifests, unreadable)


def _load_pdf_content(paths: DataFrame, folder: str) -> DataFrame:
    metadata_columns = {
        "file_type": F.lit("pdf"),
        "error": F.when(F.isnull("content"), NOT_FOUND),
    }
    return with_content(paths, folder).withColumns(metadata_columns)


def _make_file_page_source(folder: Folder, tools: Toolkit) -> pages.PageSource:
    """Create a page source that opens each row's `file`, one at a time, on the worker rendering it."""
    content_source = pages.make_file_parts_source(tools)

    def read(path: str, part_index: int, num_parts: int):
        if (content := folder.read(path)) is None:
            raise UnreadableMediaError(NOT_FOUND)
        return content_source.read("pdf", content, part_index, num_parts)

    return pages.PageSource(("file", "part", "parts"), read, wide="file")


def _make_export_output(encoder: Encoder) -> pages.PageOutput:
    """Create a page output that summarizes and serializes each matrix while it is still in task memory."""
    stats_type = pa.struct([(name, pa.float64()) for name in STAT_NAMES])

    def build_columns(matrices: list[np.ndarray]) -> list[pa.Array]:
        means, stats = [], []
        for matrix in matrices:
            values = matrix.astype(np.float64)
            means.append(values.mean(axis=0))
            stats.append((values.min(), values.max(), values.mean(), values.std()))
        return [
            *(
                pa.array([m.shape[axis] for m in matrices], pa.int32())
                for axis in (0, 1)
            ),
            from_arrays(means),
            pa.array(stats, stats_type),
            pa.repeat(encoder.load(), len(matrices)),
            pa.array([npy_bytes(matrix) for matrix in matrices], pa.binary()),
        ]

    summary_schema = (
        f"tokens int, dimension int, avg_embedding array<float>, stats {STATS_SCHEMA}"
    )
    return pages.PageOutput(
        f"{summary_schema}, device string, content binary", build_columns
    )


def _resolve_name_collisions(output_pages: DataFrame) -> DataFrame:
    """Set `page_file` to null for all but the last-sorting path of each `pdf_name`."""
    owner_paths = output_pages.groupBy("pdf_name").agg(F.max("path").alias("owner"))
    joined = lookup_join(
        output_pages,
        owner_paths,
        ["pdf_name"],
        "inner",
        spread_by=["path", "page_number"],
    )
    return joined.withColumn("page_file", F.expr("if(path = owner, page_file, NULL)"))
