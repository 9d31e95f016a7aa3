"""Create stores and folders initialized from the input tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foliovec.scaling.sizes import estimate_size_bytes, repartition_scan
from foliovec.sinks.files import write_with_inventory
from foliovec.sources.tables import read_table, table_path
from foliovec.storage.collections import CollectionStore
from foliovec.storage.workspace import new_folder

MAIN_COLLECTION = "pages_main"
ARCHIVE_COLLECTION = "pages_archive"
TRIAL_COLLECTION = "pages_trial"
OLD_ENCODER = "enc-a"
NEW_ENCODER = "enc-b"

_BYTES_PER_BUCKET, _MOST_BUCKETS = 256 << 20, 1024
# Approximate size ratio of a file, raster or token matrix to its pooled vectors.
_POOLING_RATIO = 1000


class RestoredFolder(NamedTuple):
    """The path of a restored folder and the inventory of its files."""

    path: str
    inventory: DataFrame


def create_empty_store(
    spark: SparkSession, data_dir: str, source: str
) -> CollectionStore:
    """Create a store with no collections, sizing its bucket count from the `source` table."""
    size_bytes = estimate_size_bytes(read_table(spark, data_dir, source))
    num_buckets = (
        size_bytes // (1 if source == "points" else _POOLING_RATIO) // _BYTES_PER_BUCKET
    )
    return CollectionStore(
        spark, new_folder(spark, "store"), min(num_buckets, _MOST_BUCKETS)
    )


def create_store_with_collections(
    spark: SparkSession, data_dir: str, source: str
) -> CollectionStore:
    """Create a store with the collections in `vector_collections` and no points."""
    store = create_empty_store(spark, data_dir, source)
    store.adopt(table_path(data_dir, "vector_collections"))
    return store


def restore_store(spark: SparkSession, data_dir: str) -> CollectionStore:
    """Create a store initialized from `vector_collections` and the `points` snapshot."""
    store = create_empty_store(spark, data_dir, "points")
    store.adopt(
        table_path(data_dir, "vector_collections"), table_path(data_dir, "points")
    )
    return store


def restore_folder(spark: SparkSession, data_dir: str, table: str) -> RestoredFolder:
    """Write each row of `table` as a file in a new folder."""
    folder = new_folder(spark, table)
    files = repartition_scan(read_table(spark, data_dir, table))
    return RestoredFolder(folder, write_with_inventory(files, folder))
