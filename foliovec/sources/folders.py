"""Read folders on the executors into DataFrames of (`path`, `modified_at`, `content`).

Spark's `binaryFile` source silently skips empty files and names that start with '.' or '_',
and treats brackets and commas as glob syntax. All of these occur in document folders. Listing and
reading are separate steps here, so a job can filter files before opening any.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.scaling.sizes import num_partitions_for_files
from foliovec.schemas import INVENTORY_SCHEMA
from foliovec.storage.files import Folder
from foliovec.storage.workspace import materialize

_MAX_BATCH_BYTES = 32 << 20
_NAMES_PER_BATCH = 10_000


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List each file's `path`, `modified_at` and `size`; a missing folder returns no rows.

    Subfolders are listed in parallel, level by level. The listing is materialized, so downstream
    steps see a consistent snapshot. For a single folder with millions of files, prefer an inventory.
    """
    prefixes = spark.sql("SELECT '' AS prefix")
    listings = []
    while True:
        listings.append(materialize(_list_entries(prefixes, folder), "listing"))
        subfolders = listings[-1].filter("NOT is_file")
        if not recursive or subfolders.isEmpty():
            return reduce(DataFrame.union, listings).filter("is_file").drop("is_file")
        prefixes = subfolders.selectExpr("concat(path, '/') AS prefix")
        prefixes = prefixes.repartition(num_partitions_for_files(prefixes), "prefix")


def read_files(
    paths: DataFrame, folder: str, num_partitions: int | None = None
) -> DataFrame:
    """Add the `content` of each row's `path` in `folder`, or null if the file is missing.

    No files are opened if the query does not use `content`.
    """
    return with_content(
        paths.repartition(num_partitions or num_partitions_for_files(paths), "path"),
        folder,
    )


def read_file_headers(paths: DataFrame, folder: str, header_bytes: int) -> DataFrame:
    """Add the `size` and leading bytes (`head`) of each `path`, or nulls if the file is missing."""
    source_folder = Folder.at(paths.sparkSession, folder)

    def read_header(path: str) -> tuple[int | None, bytes | None]:
        if (stream := source_folder.open(path)) is None:
            return None, None
        with stream:
            return stream.size(), stream.read(header_bytes)

    def append_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, headers = zip(
                *map(read_header, batch["path"].to_pylist()), strict=True
            )
            batch_with_size = batch.append_column("size", pa.array(sizes, pa.int64()))
            yield batch_with_size.append_column("head", pa.array(headers, pa.binary()))

    return paths.mapInArrow(
        append_headers, f"{paths.schema.toDDL()}, size bigint, head binary"
    )


def read_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Read all files in a folder."""
    return read_files(list_folder(spark, folder, recursive), folder)


def stream_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Stream a folder's top-level files that end with `suffix`, regardless of their age.

    Each trigger relists the folder and reads only unseen files. A file that is modified, or was
    still being written, is emitted again with its new modification time.
    """
    rate_source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    entries = _list_entries(rate_source.load().selectExpr("'' AS prefix"), folder)
    files = entries.filter(F.col("is_file") & F.col("path").endswith(suffix))
    return with_content(files.select("path", "modified_at").dropDuplicates(), folder)


def _list_entries(prefixes: DataFrame, folder: str) -> DataFrame:
    """List the entries of the subfolder given by each row's `prefix`."""
    source_folder = Folder.at(prefixes.sparkSession, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            name for batch in batches for name in batch["prefix"].to_pylist()
        ):
            for entries in itertools.batched(
                source_folder.entries(prefix), _NAMES_PER_BATCH
            ):
                modified_us = [entry.modified_ns // 1000 for entry in entries]
                listing = {
                    "path": pa.array(
                        [prefix + entry.name for entry in entries], pa.string()
                    ),
                    "modified_at": pa.array(modified_us, pa.timestamp("us", "UTC")),
                    "size": pa.array([entry.size for entry in entries], pa.int64()),
                    "is_file": pa.array(
                        [entry.is_file for entry in entries], pa.bool_()
                    ),
                }
                yield pa.record_batch(listing)

    return prefixes.mapInArrow(list_entries, f"{INVENTORY_SCHEMA}, is_file boolean")


def with_content(paths: DataFrame, folder: str) -> DataFrame:
    """Like `read_files`, but without repartitioning."""
    source_folder = Folder.at(paths.sparkSession, folder)

    @F.arrow_udf("binary")
    def fetch(path_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path_batch in path_batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(path_batch.to_pylist(), 1):
                contents.append(source_folder.read(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _MAX_BATCH_BYTES or num_read == len(path_batch):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    # Nondeterministic, so the optimizer neither repeats the reads nor moves them before a shuffle.
    return paths.withColumn("content", fetch.asNondeterministic()("path"))
