"""Parquet tables updated in atomic batches, without rewriting or deleting existing files.

Each commit is one Spark write to a new `batch=<number>-<label>` directory, followed by a commit
marker. Readers see only committed batches, so a job that fails midway leaves the table unchanged.
A batch whose label is already committed is skipped, which makes replays idempotent.
Each table supports one writer at a time and passes its `options` to Spark's Parquet writer.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.scaling.concurrency import wait_for_preceding_writes
from foliovec.scaling.sizes import repartition_scan
from foliovec.storage import hadoop
from foliovec.storage.workspace import write_parquet

_COMMIT_MARKER = "_COMMITTED"
_PARTITION_SCHEMA = "batch string, removed boolean, shelf int"
_ADDED_PARTITION = "removed=false"
_REMOVED_PARTITION = "removed=true"
# A snapshot supersedes all earlier batches; a rewrite supersedes only the partitions in its marker.
_SNAPSHOT = "_snapshot"
_REWRITE = "_rewrite"


class Commit(NamedTuple):
    """A `KeyedTable` commit, with functions that read its added rows and its tombstones."""

    added: Callable[[], DataFrame]
    removed: Callable[[], DataFrame]


class _BatchedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping | None = None,
    ):
        self.spark = spark
        self.folder = path
        self.schema = schema
        self._options = options

    def version(self) -> str:
        """Return the number of the latest committed batch as a version string."""
        return max(self._batches_with(_COMMIT_MARKER), default="batch=0")[
            len("batch=") :
        ].split("-")[0]

    def _batches_with(self, entry: str) -> list[str]:
        paths = hadoop.glob(self.spark, self.folder, f"batch=*/{entry}")
        return sorted(path.split("/")[-2] for path in paths)

    def _live(self) -> list[str]:
        committed = self._batches_with(_COMMIT_MARKER)
        latest_snapshot = max(
            (batch for batch in committed if _parse_batch_label(batch) == _SNAPSHOT),
            default="",
        )
        return [batch for batch in committed if batch >= latest_snapshot]

    def _all_folders(self) -> list[str]:
        return sorted(hadoop.glob(self.spark, self.folder, "batch=*"))

    def _labelled(self, label: str | None) -> str | None:
        if label is None:
            return None
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label, re.ASCII):
            raise ValueError(
                f"A label must be usable as a folder name, unlike {label!r}"
            )
        return next(
            (
                b
                for b in self._batches_with(_COMMIT_MARKER)
                if _parse_batch_label(b) == label
            ),
            None,
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        partition_by: Sequence[str] = (),
        metadata: str = "",
    ) -> str:
        batch_names = (
            path.split("/")[-1].removeprefix("batch=") for path in self._all_folders()
        )
        batch_number = 1 + max(
            (int(name.partition("-")[0]) for name in batch_names), default=0
        )
        batch = f"batch={batch_number:09d}-{label or ''}"
        write_parquet(df, f"{self.folder}/{batch}", partition_by, self._options)
        wait_for_preceding_writes()
        hadoop.write_bytes(
            self.spark, f"{self.folder}/{batch}/{_COMMIT_MARKER}", metadata.encode()
        )
        return batch

    def _scan(self, subdirs: Sequence[str], partition_schema: str) -> DataFrame:
        schema = f"{self.schema}, {partition_schema}"
        if not subdirs:
            # The optimizer prunes an empty relation of this form from any join or union.
            return self.spark.sql(
                f"SELECT r.* FROM (SELECT NULL::struct<{schema}> AS r) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *(hadoop.escape_glob(f"{self.folder}/{name}") for name in subdirs)
        )


class AppendTable(_BatchedTable):
    """An append-only table, such as a journal, log or list of alerts."""

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` unless `label` is already committed, and return the stored batch."""
        batch = self._labelled(label) or self._write(self._typed(df), label)
        return self._scan([batch], "batch string").drop("batch")

    def read(self) -> DataFrame:
        """Return the rows committed so far. Later batches do not affect the result."""
        return self._scan(self._live(), "batch string").drop("batch")

    def fold(
        self, summarize: Callable[[DataFrame], DataFrame], max_batches: int
    ) -> None:
        """Replace all rows with their summary if there are more than `max_batches` live batches."""
        if len(self._live()) > max_batches:
            self._write(self._typed(summarize(self.read())), _SNAPSHOT)


class KeyedTable(_BatchedTable):
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch stores tombstones for deleted keys alongside its added rows, so write cost scales
    with the number of changed rows. Reads anti-join against the tombstones until `compact` applies
    them. `shelf` is an optional small-integer partition expression; deletes must include the
    columns it is derived from. For tables with many partitions, set `gathers` to rebalance rows
    by `shelf` before writing, so that each task does not write a file to every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        shelf: Column | None = None,
        sort_by: Sequence[str] = (),
        gathers: bool = False,
        options: Mapping | None = None,
    ):
        super().__init__(spark, path, schema, options)
        self._key = list(key)
        self._shelf = F.lit(0) if shelf is None else shelf.cast("int")
        self._sort_by = list(sort_by)
        self._gathers = gathers

    def is_new(self) -> bool:
        """Return whether the table has no committed batches and no base table."""
        return not self._batches_with(_COMMIT_MARKER) and self._base() is None

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table with an existing Parquet table as its read-only base."""
        if not self.is_new():
            raise ValueError(f"{self.folder} is in use already")
        base_path = hadoop.qualify_path(self.spark, parquet_path)
        hadoop.write_bytes(self.spark, f"{self.folder}/_BASE", base_path.encode())

    def commit(
        self,
        add: DataFrame | None = None,
        remove: DataFrame | None = None,
        label: str | None = None,
    ) -> Commit:
        """Atomically delete the keys in `remove`, then insert the rows in `add`.

        Each key in `add` must be new or also appear in `remove`. Missing columns are set to null.
        """
        change_dfs = [
            self._typed(df).withColumn("removed", F.lit(is_removed))
            for df, is_removed in ((add, False), (remove, True))
            if df is not None
        ]
        return self._commit(reduce(DataFrame.union, change_dfs), label)

    def put(self, df: DataFrame, label: str | None = None) -> Commit:
        """Upsert `df` without reading existing rows. Keys in `df` must be unique."""
        if self.is_new():
            return self.commit(add=df, label=label)
        changes_df = self._typed(df).selectExpr(
            "*", "explode(array(true, false)) AS removed"
        )
        value_cols = (
            name for name in changes_df.columns if name not in {*self._key, "removed"}
        )
        null_if_removed = {
            name: F.expr(f"if(removed, NULL, {name})") for name in value_cols
        }
        return self._commit(changes_df.withColumns(null_if_removed), label)

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace all rows, leaving no tombstones for readers to anti-join."""
        self._write_changes(
            self._typed(df).withColumn("removed", F.lit(False)), _SNAPSHOT
        )

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the `shelf` column.

        Later commits do not affect the result.
        """
        partition_dirs, base_path = self._current_parts()
        df, tombstones_df = (
            self._scan(
                [part for part in partition_dirs if change_type in part],
                _PARTITION_SCHEMA,
            )
            for change_type in (_ADDED_PARTITION, _REMOVED_PARTITION)
        )
        if base_path:
            base_df = self.spark.read.schema(self.schema).parquet(
                hadoop.escape_glob(base_path)
            )
            df = df.union(base_df.select("*", F.lit(""), F.lit(False), self._shelf))
        if partition_filter is not None:
            df = df.filter(partition_filter)
            tombstones_df = tombstones_df.filter(partition_filter)
        if any(_REMOVED_PARTITION in part for part in partition_dirs):
            keys_match = " AND ".join(
                f"kept.{name} = gone.{name}" for name in self._key
            )
            is_deleted = F.expr(f"{keys_match} AND kept.batch < gone.batch")
            df = df.alias("kept").join(
                tombstones_df.alias("gone"), is_deleted, "left_anti"
            )
        return df.drop("batch", "removed", "shelf")

    def compact(self) -> list[str]:
        """Rewrite changed partitions as one batch and return the superseded directories.

        Active readers may still use those directories, so deleting them is left to the caller.
        """
        partition_dirs, base_path = self._current_parts()
        dirs_per_partition = Counter(map(_shelf, partition_dirs))
        changed_dirs = [
            p
            for p in partition_dirs
            if _REMOVED_PARTITION in p or dirs_per_partition[_shelf(p)] > 1
        ]
        if base_path or changed_dirs == partition_dirs:
            superseded_dirs = self._all_folders()
            self._write_changes(
                repartition_scan(self.read()).withColumn("removed", F.lit(False)),
                _SNAPSHOT,
            )
            return superseded_dirs
        if partition_ids := sorted(set(map(_shelf, changed_dirs))):
            df = self.read(F.col("shelf").isin(partition_ids)).withColumn(
                "removed", F.lit(False)
            )
            self._write_changes(df, _REWRITE, json.dumps(partition_ids))
        return [
            hadoop.qualify_path(self.spark, f"{self.folder}/{part}")
            for part in changed_dirs
        ]

    def _current_parts(self) -> tuple[list[str], str | None]:
        """Return the live partition directories, and the base table path if it is still in use."""
        live_batches, latest_rewrites = self._live(), {}
        for batch in (
            batch for batch in live_batches if _parse_batch_label(batch) == _REWRITE
        ):
            partition_ids_json = hadoop.read_bytes(
                self.spark, f"{self.folder}/{batch}/{_COMMIT_MARKER}"
            )
            latest_rewrites |= dict.fromkeys(json.loads(partition_ids_json), batch)
        paths = hadoop.glob(self.spark, self.folder, "batch=*/removed=*/shelf=*")
        partition_dirs = sorted("/".join(path.split("/")[-3:]) for path in paths)
        live_dirs = [
            p
            for p in partition_dirs
            if p.split("/")[0] in live_batches
            and p >= latest_rewrites.get(_shelf(p), "")
        ]
        return live_dirs, (
            None
            if live_batches and _parse_batch_label(live_batches[0]) == _SNAPSHOT
            else self._base()
        )

    def _base(self) -> str | None:
        path_bytes = hadoop.read_bytes(self.spark, f"{self.folder}/_BASE")
        return path_bytes and path_bytes.decode()

    def _commit(self, changes_df: DataFrame, label: str | None) -> Commit:
        batch = self._labelled(label) or self._write_changes(changes_df, label)

        def read_changes(change_type: str) -> DataFrame:
            return self._side([batch], change_type).drop("batch", "removed", "shelf")

        return Commit(
            partial(read_changes, _ADDED_PARTITION),
            partial(read_changes, _REMOVED_PARTITION),
        )

    def _write_changes(
        self, changes_df: DataFrame, label: str | None, metadata: str = ""
    ) -> str:
        df = changes_df.withColumn("shelf", self._shelf)
        if self._gathers:
            df = df.hint("rebalance", "shelf")
        if self._sort_by:
            # Hide constant partition columns from Spark's writer, or it replaces this sort with its own.
            opaque_partition_cols = F.inline(F.array(F.struct("removed", "shelf")))
            df = df.select(*df.drop("removed", "shelf").columns, opaque_partition_cols)
        sorted_df = df.sortWithinPartitions("removed", "shelf", *self._sort_by)
        return self._write(sorted_df, label, ["removed", "shelf"], metadata)

    def _side(self, batches: Sequence[str], change_type: str) -> DataFrame:
        matching_batches = sorted(
            set(batches).intersection(self._batches_with(change_type))
        )
        subdirs = [f"{batch}/{change_type}" for batch in matching_batches]
        return self._scan(subdirs, _PARTITION_SCHEMA)


def _parse_batch_label(batch: str) -> str:
    return batch.partition("-")[2]


def _shelf(part: str) -> int:
    return int(part.rpartition("=")[2])
