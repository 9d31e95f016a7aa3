"""Discover the files in a very large folder from an inventory, a table with one row per file.

Listing a folder requires sequential file system calls and takes days for a billion files.
Object stores instead publish a daily inventory as Parquet, and `write_with_inventory` also
returns one. An inventory is read in parallel like any table, and changes are detected by joining
it with the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.schemas import INVENTORY_SCHEMA
from foliovec.storage import hadoop
from foliovec.storage.tables import KeyedTable
from foliovec.storage.workspace import materialize


def read_inventory(
    spark: SparkSession,
    report_path: str,
    prefix: str = "",
    key_column: str = "key",
    modified_column: str = "last_modified_date",
    size: str = "size",
) -> DataFrame:
    """Return the `path`, `modified_at` and `size` of the files under `prefix` in a bucket.

    `report_path` points to the bucket's Parquet inventory; the default column names match Amazon S3.
    Folder markers, noncurrent versions and delete markers are excluded.
    """
    folder = prefix.strip("/") + "/" if prefix.strip("/") else ""
    objects = spark.read.parquet(hadoop.escape_glob(report_path))
    for flag, excluded_value in (("is_latest", False), ("is_delete_marker", True)):
        if flag in objects.columns:
            objects = objects.filter(~F.col(flag).eqNullSafe(excluded_value))
    return objects.filter(
        F.col(key_column).startswith(folder) & ~F.col(key_column).endswith("/")
    ).select(
        F.substr(key_column, F.lit(len(folder) + 1)).alias("path"),
        F.col(modified_column).cast("timestamp").alias("modified_at"),
        F.col(size).cast("bigint").alias("size"),
    )


class InventoryLog:
    """Tracks the last processed state of a source folder's files, in a table stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = KeyedTable(spark, folder, INVENTORY_SCHEMA, ["path"])

    def changes(self, inventory: DataFrame) -> DataFrame:
        """Return the files whose `change` is 'added', 'modified' (time or size) or 'removed'."""
        processed = self.seen.read()
        current = inventory.to(processed.schema).selectExpr(
            "path", "struct(modified_at, size) AS now"
        )
        previous = processed.selectExpr("path", "struct(modified_at, size) AS before")
        change = """CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                         ELSE 'modified' END AS change"""
        changed_files = current.join(previous, "path", "full").filter(
            "NOT now <=> before"
        )
        return materialize(
            changed_files.selectExpr("path", "now.*", change), "changed-files"
        )

    def record(self, changes: DataFrame) -> None:
        """Mark `changes` as processed. They continue to be reported until recorded."""
        stale_paths = changes.filter("change != 'added'").select("path")
        self.seen.commit(add=changes.filter("change != 'removed'"), remove=stale_paths)
