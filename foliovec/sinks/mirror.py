"""Incrementally sync the tables to an external vector store.

A ledger stored alongside the tables records a digest of every point in the external store. Ids are
hashed into ranges, and each range's digests are XORed into a checksum. Ranges with matching
checksums are skipped; only the remaining ranges are compared point by point.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions.vectors import fingerprint
from foliovec.scaling.joins import is_in_list, lookup_join, prefilter_by_keys
from foliovec.schemas import PAYLOAD_COLUMNS, POINT_KEY
from foliovec.sinks.vector_store import (
    CONNECT_PAUSE_SECONDS,
    StoreClient,
    connected,
    iter_collection_batches,
    publish_points,
)
from foliovec.sources.vector_store import SourceClient, import_collections
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from foliovec.storage.workspace import (
    ZSTD_OPTIONS,
    materialize,
    temporary_folder,
    temporary_tables,
    write_table,
)

ID_RANGES = 1 << 14

_LEDGER_SCHEMA = "collection_name string, point_id string, document_id string, id_range int, digest bigint"
# Maps each action from a diff of the external store against the ledger to its drift type.
_DRIFT_BY_ACTION = {"inserted": "foreign", "replaced": "altered", "removed": "lost"}
# Points copied per id range in one commit; small enough to sort without spilling.
_COPIED_PER_RANGE = 1 << 16


class MirrorClient(StoreClient, Protocol):
    """A store client that can also create collections and delete points."""

    def collections(self) -> Sequence[tuple[str, int, str]]:
        """Return the name, vector size and distance metric of every collection."""

    def create_collection(
        self, collection_name: str, vector_size: int, distance: str
    ) -> None:
        """Create an empty collection."""

    def delete(self, collection_name: str, point_ids: Sequence[str]) -> None:
        """Delete points by id, ignoring unknown ids."""

    def delete_document(self, collection_name: str, document_id: str) -> None:
        """Delete the points with this `document_id`; a no-op if there are none."""


class Mirror:
    """Syncs one external store, accessed via `connect`, using a ledger stored in `folder`.

    The ledger does not reflect pre-existing points or changes made by other writers until
    `reconcile` is run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        connect: Callable[[], MirrorClient],
        batch_size: int = 1024,
        pause: float = CONNECT_PAUSE_SECONDS,
    ):
        self.ledger = KeyedTable(
            spark,
            folder,
            _LEDGER_SCHEMA,
            POINT_KEY,
            sort_by=["id_range"],
            options=ZSTD_OPTIONS,
        )
        self._connect = connect
        self._batch_size = batch_size
        self._pause = pause

    def sync(self, collections: DataFrame, points: DataFrame) -> DataFrame:
        """Sync the external `collections` to match `points` exactly, creating any that are missing.

        Returns each changed point's key and `action`: 'inserted', 'replaced' or 'removed'.
        Their ledger digests are set to null before anything is sent, so after an interrupted run
        the next one upserts or deletes them again, even if the tables have since been reverted.
        """
        spark = points.sparkSession
        join_keys = ["collection_name"]
        self._create_absent(collections)
        source_points, ledger_entries = (
            lookup_join(
                df, collections.select(join_keys), join_keys, "left_semi", ["point_id"]
            )
            for df in (points, self.ledger.read())
        )
        report_folder = temporary_folder(spark, "synced")
        with temporary_tables(spark):
            changes = write_table(
                _diff_entries(_ledger_entries(source_points), ledger_entries),
                report_folder,
                options=ZSTD_OPTIONS,
            )
            if not changes.isEmpty():
                upserts = changes.filter("action != 'removed'")
                if not (is_initial_sync := self.ledger.is_new()):
                    source_points = prefilter_by_keys(
                        source_points, upserts, POINT_KEY
                    ).join(upserts, POINT_KEY, "left_semi")
                self.ledger.put(changes.withColumn("digest", F.lit(None)))
                deletes = changes.filter("action = 'removed'")
                remove_points(deletes, self._connect, self._batch_size, self._pause)
                publish_folder = temporary_folder(spark, "published")
                publish_points(
                    source_points,
                    self._connect,
                    self._batch_size,
                    publish_folder,
                    self._pause,
                )
                if is_initial_sync:
                    self.ledger.overwrite(upserts)
                else:
                    self.ledger.commit(add=upserts, remove=changes.select(POINT_KEY))
        return changes.select(*POINT_KEY, "action")

    def reconcile(self, replica: Callable[[], SourceClient] | None = None) -> DataFrame:
        """Scan the whole external store and update the ledger so the next `sync` repairs any drift.

        Returns each drifted point's key and `drift`: 'foreign' (not in the ledger), 'altered' or
        'lost'. Run this once to adopt a populated store without resending its points, and whenever
        other writers may have modified it. The store is only read, and the ledger is updated in one
        commit. The client must support `scroll`, unless a `replica` is read instead.
        """
        spark = self.ledger.spark
        report_folder = temporary_folder(spark, "drift")
        with temporary_tables(spark):
            snapshot = CollectionStore(spark, temporary_folder(spark, "outside-copy"))
            connect = replica or self._connect
            batches_per_commit = -(-_COPIED_PER_RANGE // self._batch_size)
            import_collections(
                snapshot,
                connect,
                self._batch_size,
                batches_per_commit,
                pause=self._pause,
            )
            drift = write_table(
                _diff_entries(_ledger_entries(snapshot.points()), self.ledger.read()),
                report_folder,
            )
        if not drift.isEmpty():
            stale_keys = drift.filter("action != 'inserted'").select(POINT_KEY)
            self.ledger.commit(
                add=drift.filter("action != 'removed'"), remove=stale_keys
            )
        return drift.selectExpr(*POINT_KEY, "action AS drift").replace(
            _DRIFT_BY_ACTION, subset="drift"
        )

    def delete_document(self, collection_name: str, document_id: str) -> None:
        """Immediately delete a document from the external store, even if it is not in the ledger.

        The next `sync` resends the document if it is still in the tables.
        """
        entries = self.ledger.read().filter(F.col("collection_name") == collection_name)
        entries = entries.filter(F.col("document_id") == document_id)
        self.ledger.put(entries.withColumn("digest", F.lit(None)))
        with connected(self._connect, self._pause) as client:
            client.delete_document(collection_name, document_id)

    def _create_absent(self, collections: DataFrame) -> None:
        settings = collections.select("collection_name", "vector_size", "distance")
        with connected(self._connect, self._pause) as client:
            existing_names = {name for name, _, _ in client.collections()}
            for row in settings.toLocalIterator():
                if row.collection_name not in existing_names:
                    client.create_collection(*row)


def remove_points(
    keys: DataFrame,
    connect: Callable[[], MirrorClient],
    batch_size: int = 1024,
    pause: float = CONNECT_PAUSE_SECONDS,
) -> None:
    """Delete points by key using one client per task. Deletes are idempotent and safe to retry."""

    def delete_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connected(connect, pause) as client:
            for collection_name, batch in iter_collection_batches(batches, batch_size):
                client.delete(collection_name, batch["point_id"].to_pylist())
                yield from batch.to_batches()

    deleted_ids = keys.select(POINT_KEY).mapInArrow(delete_partition, "point_id string")
    deleted_ids.write.format("noop").mode("append").save()


def _ledger_entries(points: DataFrame) -> DataFrame:
    """Build each point's ledger entry. `xxhash64` skips nulls, so null flags are hashed too."""
    null_flags = (F.isnull(name) for name in ("vector", *PAYLOAD_COLUMNS))
    digest = F.xxhash64(
        *POINT_KEY, fingerprint("vector"), *PAYLOAD_COLUMNS, *null_flags
    ).alias("digest")
    id_range = (
        F.pmod(F.xxhash64(*POINT_KEY), F.lit(ID_RANGES)).cast("int").alias("id_range")
    )
    return materialize(
        points.select(*POINT_KEY, "document_id", id_range, digest),
        "digests",
        ZSTD_OPTIONS,
    )


def _diff_entries(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each changed point's `source` entry and `action`; removals have null values."""
    digests = source.select("id_range", "digest").union(
        target.select("id_range", "digest")
    )
    has_changes = F.expr("bit_xor(digest) != 0 OR count(digest) < count(*) AS differs")
    changed_ranges = (
        digests.groupBy("id_range")
        .agg(has_changes)
        .filter("differs")
        .toArrow()["id_range"]
    )
    range_filter = (
        is_in_list("id_range", changed_ranges.to_pylist())
        if len(changed_ranges) < ID_RANGES / 2
        else "true"
    )
    target_digests = target.filter(range_filter).selectExpr(
        *POINT_KEY, "id_range", "struct(digest) AS known"
    )
    action = """CASE WHEN digest IS NULL THEN 'removed' WHEN known IS NULL THEN 'inserted'
                     WHEN NOT digest <=> known.digest THEN 'replaced' END"""
    joined = source.filter(range_filter).join(
        target_digests, [*POINT_KEY, "id_range"], "full"
    )
    return (
        joined.withColumn("action", F.expr(action))
        .filter("action IS NOT NULL")
        .drop("known")
    )
