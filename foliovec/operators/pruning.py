"""Identify and exclude obsolete batch output that must not be reloaded.

Output becomes obsolete when its input file is removed, or when a shorter version of a file leaves
stale trailing pages. The library never deletes from user folders. It either reports the obsolete
files, so that you can delete or skip them, or writes a pruned copy of the folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.scaling.joins import lookup_join
from foliovec.sinks.files import with_file_writes
from foliovec.sources.exports import with_manifest
from foliovec.sources.folders import list_folder, read_file_headers, read_files
from foliovec.storage.files import Folder
from foliovec.storage.workspace import materialize


def classify_export_files(
    inputs: DataFrame, outputs: DataFrame, output_folder: str
) -> DataFrame:
    """Add a `state` to each `path` in `outputs`; both DataFrames are file listings or inventories.

    The state is 'foreign' for a file in a subfolder or not named like a page file or manifest,
    'orphaned' if no input file has the same stem, 'stale' for a page beyond its manifest's page
    count, and 'kept' otherwise. Only manifests are read.
    """
    stem = F.coalesce(names.page_file_stem("path"), names.manifest_file_stem("path"))
    parsed = outputs.withColumns(
        {
            "stem": F.when(~F.col("path").contains("/"), stem),
            "page": names.page_file_number("path"),
        }
    )
    manifests = parsed.filter("stem IS NOT NULL AND page IS NULL").select(
        "path", "stem"
    )
    page_counts = with_manifest(read_files(manifests, output_folder), F.lit(True))
    page_counts = page_counts.selectExpr(
        "stem", "manifest.total_pages AS declared_pages"
    )
    input_stems = inputs.select(
        names.stem("path").alias("stem"), F.lit(True).alias("has_input")
    )
    stems = materialize(
        input_stems.distinct().join(page_counts, "stem", "left"), "stems"
    )
    state_expr = """CASE WHEN stem IS NULL THEN 'foreign' WHEN has_input IS NULL THEN 'orphaned'
                    WHEN page > declared_pages THEN 'stale' ELSE 'kept' END AS state"""
    joined = lookup_join(parsed, stems, ["stem"], "left", spread_by=["path"])
    return joined.select(*outputs.columns, F.expr(state_expr))


def prune_folder(
    spark: SparkSession, input_folder: str, output_folder: str, pruned_folder: str
) -> DataFrame:
    """List the input and output folders, classify the output files, and run `copy_pruned`.

    Raises `FileNotFoundError` if the input folder is missing, as all output would look orphaned.
    """
    if not Folder.at(spark, input_folder).exists():
        raise FileNotFoundError(f"There is no input folder {input_folder}")
    inputs, outputs = (
        list_folder(spark, folder, True) for folder in (input_folder, output_folder)
    )
    return copy_pruned(
        classify_export_files(inputs, outputs, output_folder),
        output_folder,
        pruned_folder,
    )


def copy_pruned(
    file_states: DataFrame, output_folder: str, pruned_folder: str
) -> DataFrame:
    """Copy all files except orphaned and stale ones to a new folder. Rerun it if interrupted.

    Returns each `path` with its `state`, its original size as `bytes_before`, and the size read
    back from the new folder as `bytes_after`, which is null for skipped files.
    """
    classified = materialize(
        file_states.selectExpr("path", "state", "size AS bytes_before"), "states"
    )
    should_copy = F.col("state").isin("kept", "foreign")
    copied = with_file_writes(
        read_files(classified.filter(should_copy), output_folder), pruned_folder
    )
    with_sizes = read_file_headers(copied, pruned_folder, 0).withColumnRenamed(
        "size", "bytes_after"
    )
    copy_results = materialize(with_sizes.drop("head"), "copied")
    return copy_results.unionByName(
        classified.filter(~should_copy), allowMissingColumns=True
    )
