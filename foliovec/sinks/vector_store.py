"""Write points to an external vector store in parallel from the executors."""

import io
import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec import schemas
from foliovec.functions.arrays import group_row_indices
from foliovec.scaling.joins import flag_possible_duplicates, lookup_join
from foliovec.schemas import DOCUMENT_KEY, PAYLOAD_COLUMNS, POINT_KEY
from foliovec.storage import hadoop
from foliovec.storage.files import Folder
from foliovec.storage.workspace import new_folder, write_table

CONNECT_ATTEMPTS = 3
CONNECT_PAUSE_SECONDS = 5.0


class StoreClient(Protocol):
    """A vector store client. Its `close` method, if defined, is called after use."""

    def upsert(self, collection_name: str, points: pa.Table) -> None:
        """Insert or replace `points` (`point_id`, `vector` and the payload) by id."""


def connect_with_retries[Client](
    connect: Callable[[], Client],
    max_attempts: int = CONNECT_ATTEMPTS,
    pause: float = CONNECT_PAUSE_SECONDS,
) -> Client:
    """Call `connect` up to `max_attempts` times, raising the last error if all attempts fail."""
    for _ in range(max_attempts - 1):
        try:
            return connect()
        except Exception:
            time.sleep(pause)
    return connect()


@contextmanager
def connected[Client](connect: Callable[[], Client], pause: float) -> Iterator[Client]:
    """Connect with retries, and close the client on exit if it has a `close` method."""
    client = connect_with_retries(connect, pause=pause)
    try:
        yield client
    finally:
        if hasattr(client, "close"):
            client.close()


def iter_collection_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[str, pa.Table]]:
    """Split a partition by collection into `(collection_name, batch)` pairs of up to `size` rows."""
    for table in map(pa.table, batches):
        for group in group_row_indices(table, ["collection_name"]).to_pylist():
            collection_name = group["collection_name"]
            row_indices = group["row_list"]
            for start in range(0, len(row_indices), size):
                yield collection_name, table.drop_columns("collection_name").take(
                    row_indices[start:][:size]
                )


def publish_points(
    points: DataFrame,
    connect: Callable[[], StoreClient],
    batch_size: int = 1024,
    report_folder: str | None = None,
    pause: float = CONNECT_PAUSE_SECONDS,
) -> DataFrame:
    """Upsert all points using one client per task, and report the point and batch counts.

    Upserts are keyed by point id, so task retries are idempotent, and a resent batch is counted
    only once. The persisted report has one row per collection.
    """

    def upsert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connected(connect, pause) as client:
            for collection_name, batch in iter_collection_batches(batches, batch_size):
                client.upsert(collection_name, batch)
                yield pa.record_batch(
                    {"collection_name": [collection_name], "sent": [len(batch)]}
                )

    upserts = points.select(*POINT_KEY, "vector", *PAYLOAD_COLUMNS)
    batch_counts = upserts.mapInArrow(
        upsert_partition, "collection_name string, sent bigint"
    )
    totals = F.sum("sent").alias("points_sent"), F.count("*").alias("batches_sent")
    folder = report_folder or new_folder(points.sparkSession, "published")
    return write_table(batch_counts.groupBy("collection_name").agg(*totals), folder)


@dataclass(frozen=True)
class FolderStore:
    """A file-backed store for dry runs that logs each request as a file in a folder."""

    folder: Folder

    def connect(self) -> "FolderStore":
        """Check that the folder is writable and return the client."""
        self.folder.write("_READY", b"")
        return self

    def collections(self) -> list[tuple[str, int, str]]:
        names = (entry.name for entry in self.folder.entries("_collections/"))
        return [
            tuple(json.loads(self.folder.read(f"_collections/{name}")))
            for name in names
        ]

    def create_collection(
        self, collection_name: str, vector_size: int, distance: str
    ) -> None:
        settings = json.dumps([collection_name, vector_size, distance])
        self.folder.write(f"_collections/{uuid.uuid4().hex}", settings.encode())

    def upsert(self, collection_name: str, points: pa.Table) -> None:
        self._log("upsert", collection_name, points)

    def delete(self, collection_name: str, point_ids: Sequence[str]) -> None:
        self._log("delete", collection_name, pa.table({"point_id": point_ids}))

    def delete_document(self, collection_name: str, document_id: str) -> None:
        self._log(
            "delete_document", collection_name, pa.table({"document_id": [document_id]})
        )

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return the request log, with one row per point or document in each `request`."""
        schema = f"{schemas.POINTS_SCHEMA}, request string, received_ns bigint"
        return spark.read.schema(schema).parquet(hadoop.escape_glob(self.folder.uri))

    def points(self, spark: SparkSession) -> DataFrame:
        """Return the latest version of each point, excluding points that were later deleted.

        Only points that appear in multiple requests are shuffled.
        """
        request_log = self.requests(spark)
        state_columns = ["vector", *PAYLOAD_COLUMNS, "request", "received_ns"]
        point_requests = flag_possible_duplicates(
            request_log.filter("point_id IS NOT NULL"), POINT_KEY
        )
        latest_state = F.max_by(F.struct(*state_columns), "received_ns").alias("last")
        deduplicated = (
            point_requests.filter("may_repeat").groupBy(POINT_KEY).agg(latest_state)
        )
        latest = point_requests.filter("NOT may_repeat").select(
            *POINT_KEY, *state_columns
        )
        latest = latest.union(deduplicated.select(*POINT_KEY, "last.*"))
        tombstones = request_log.filter("request = 'delete_document'").groupBy(
            DOCUMENT_KEY
        )
        tombstones = tombstones.agg(F.max("received_ns").alias("deleted_ns"))
        joined = lookup_join(
            latest, tombstones, DOCUMENT_KEY, "left", spread_by=["point_id"]
        )
        live_points = joined.filter(
            "request = 'upsert' AND received_ns > nvl(deleted_ns, 0)"
        )
        return live_points.select(*POINT_KEY, "vector", *PAYLOAD_COLUMNS)

    def _log(self, request: str, collection_name: str, table: pa.Table) -> None:
        metadata = {"collection_name": collection_name, "request": request}
        for name, value in (metadata | {"received_ns": time.time_ns()}).items():
            table = table.append_column(name, pa.repeat(value, len(table)))
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        self.folder.write(f"{uuid.uuid4().hex}.parquet", buffer.getvalue())
