"""Import collections from an external vector store in parallel across executors.

These stores paginate points in id order with a cursor, which by itself allows only one sequential
reader per collection. Since a cursor can be any string, the id space is split into ranges that
are read in parallel. A range that is unfinished after its batch limit is bisected again, so
parallelism increases where ids are dense, regardless of their format.
"""

import itertools
import json
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliovec import schemas
from foliovec.schemas import POINT_KEY
from foliovec.sinks.vector_store import CONNECT_PAUSE_SECONDS, connected
from foliovec.sources.cursors import IdRange
from foliovec.storage import hadoop
from foliovec.storage.collections import CollectionStore
from foliovec.storage.files import Folder

_Request = Callable[..., Iterator[pa.Table]]

_CURSORS_SCHEMA = (
    "collection_name string, source_id bigint, after_id string, until_id string"
)
_RANGE_KEY = ["collection_name", "source_id"]
_PIECES_PER_SPLIT = 16
_RANGES_PER_READER = 4
_POINTS_PER_FILE = 10_000


class SourceClient(Protocol):
    """A connection to a vector store. Its `close` method is called if it defines one."""

    def collections(self) -> Sequence[tuple[str, int, str]]:
        """Return the name, vector size and distance metric of every collection."""

    def scroll(
        self, collection_name: str, limit: int, after_id: str | None
    ) -> pa.Table:
        """Return up to `limit` points after `after_id` in id order; empty only when exhausted."""


def import_collections(
    store: CollectionStore,
    connect: Callable[[], SourceClient],
    batch_size: int = 1024,
    batches_per_commit: int = 256,
    readers: int | None = None,
    pause: float = CONNECT_PAUSE_SECONDS,
) -> None:
    """Import all settings and points unchanged, or resume an interrupted import.

    Each commit reads up to `batches_per_commit` batches per pending range using `readers` tasks
    (one per core by default). It is labelled with the cursor table version it was read from, and
    the next cursors are derived from the committed rows, so an interruption cannot lose or
    duplicate a point. The target collections in `store` must contain only data from this import.
    """
    spark = store.spark
    readers = readers or spark.sparkContext.defaultParallelism
    with connected(connect, pause) as client:
        settings_df = spark.createDataFrame(
            client.collections(), schemas.COLLECTIONS_SCHEMA
        )
    store.create(settings_df)
    cursor_table = store.keyed_table("import_cursors", _CURSORS_SCHEMA, _RANGE_KEY)

    def map_ranges(ranges_df: DataFrame, request: _Request, schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with connected(connect, pause) as client:
                    responses = (request(client, **row) for row in batch.to_pylist())
                    for table in itertools.chain.from_iterable(responses):
                        yield from table.select(arrow_schema.names).cast(
                            arrow_schema
                        ).to_batches()

        return ranges_df.repartition(readers).mapInArrow(process_partition, schema)

    def split_ranges(ranges_df: DataFrame, num_ranges: int) -> DataFrame:
        num_splits = min(
            _PIECES_PER_SPLIT, -(-_RANGES_PER_READER * readers // num_ranges)
        )
        splits_df = map_ranges(
            ranges_df.drop("source_id"),
            partial(_split_range, pieces=num_splits),
            _CURSORS_SCHEMA,
        )
        return splits_df.withColumn(
            "source_id", F.xxhash64("after_id", F.isnull("after_id"))
        )

    read_range = partial(_read_range, batch_size=batch_size, batches=batches_per_commit)
    while True:
        # A row with a null `source_id` is not a range; it marks its collection's import as started.
        pending_df = cursor_table.read().where("source_id IS NOT NULL")
        if num_ranges := pending_df.count():
            fetched_df = map_ranges(
                pending_df, read_range, f"{schemas.POINTS_SCHEMA}, source_id bigint"
            )
            committed_df = store.commit(
                add=fetched_df, label=f"import-{cursor_table.version()}"
            ).added()
            max_ids_df = committed_df.groupBy(_RANGE_KEY).agg(
                F.max("point_id").alias("after_id")
            )
            remaining_df = pending_df.drop("after_id").join(max_ids_df, _RANGE_KEY)
            cursor_table.commit(
                add=split_ranges(remaining_df, num_ranges), remove=pending_df
            )
        else:
            unstarted_df = settings_df.join(
                cursor_table.read(), "collection_name", "left_anti"
            )
            if not (num_ranges := unstarted_df.count()):
                return
            full_ranges_df = unstarted_df.to(StructType.fromDDL(_CURSORS_SCHEMA))
            cursor_table.commit(
                add=full_ranges_df.unionByName(split_ranges(full_ranges_df, num_ranges))
            )


def fetch_batch(
    client: SourceClient, collection_name: str, limit: int, id_range: IdRange
) -> pa.Table | None:
    """Fetch up to `limit` points from the start of `id_range`, or return None if it is empty."""
    points = client.scroll(collection_name, limit, id_range.after_id)
    if len(points) and id_range.until_id is not None:
        points = points.filter(pc.less_equal(points["point_id"], id_range.until_id))
    return points if len(points) else None


def _read_range(
    client: SourceClient,
    collection_name: str,
    source_id: int,
    after_id: str | None,
    until_id: str | None,
    batch_size: int,
    batches: int,
) -> Iterator[pa.Table]:
    for _ in range(batches):
        points = fetch_batch(
            client, collection_name, batch_size, IdRange(after_id, until_id)
        )
        if points is None:
            return
        after_id = points["point_id"][-1].as_py()
        with_collection = points.append_column(
            "collection_name", pa.repeat(collection_name, len(points))
        )
        yield with_collection.append_column(
            "source_id", pa.repeat(source_id, len(points))
        )


def _split_range(
    client: SourceClient,
    collection_name: str,
    after_id: str | None,
    until_id: str | None,
    pieces: int,
) -> Iterator[pa.Table]:
    @cache
    def fetch_next_id(cursor: str | None) -> str | None:
        points = client.scroll(collection_name, 1, cursor)
        return points["point_id"][0].as_py() if len(points) else None

    for subrange in IdRange(after_id, until_id).split(fetch_next_id, pieces):
        key_fields = {"collection_name": collection_name, "source_id": None}
        yield pa.Table.from_pylist([key_fields | subrange._asdict()])


@dataclass(frozen=True)
class SnapshotStore:
    """A source backed by sorted Parquet files, for dry runs without a server."""

    folder: Folder

    @classmethod
    def build(
        cls, collections_df: DataFrame, points_df: DataFrame, folder: str
    ) -> "SnapshotStore":
        """Write the points of the collections in `collections_df` to a new directory."""
        spark = points_df.sparkSession
        sorted_df = points_df.join(
            collections_df, "collection_name", "left_semi"
        ).orderBy(POINT_KEY)
        sorted_df.write.option("maxRecordsPerFile", _POINTS_PER_FILE).parquet(folder)
        stored_df = spark.read.schema(points_df.schema).parquet(
            hadoop.escape_glob(folder)
        )
        file_index_df = stored_df.groupBy("collection_name", "_metadata.file_name").agg(
            F.max("point_id")
        )
        manifest = {
            "collections": collections_df.collect(),
            "files": file_index_df.collect(),
        }
        snapshot = cls(Folder.at(spark, folder))
        snapshot.folder.write("_contents.json", json.dumps(manifest).encode())
        return snapshot

    def connect(self) -> "SnapshotStore":
        """Return a new client for this snapshot."""
        return SnapshotStore(self.folder)

    def collections(self) -> list[tuple[str, int, str]]:
        return list(map(tuple, self._contents["collections"]))

    def scroll(
        self, collection_name: str, limit: int, after_id: str | None
    ) -> pa.Table:
        remaining_files = [
            (max_id, file_name)
            for name, file_name, max_id in self._contents["files"]
            if name == collection_name and (after_id is None or max_id > after_id)
        ]
        if not remaining_files:
            return pa.table({})
        points, ids = self._open(min(remaining_files)[1], collection_name)
        return points.slice(
            0 if after_id is None else bisect_right(ids, after_id), limit
        )

    @cached_property
    def _open(self) -> Callable[[str, str], tuple[pa.Table, list[str]]]:
        @lru_cache(maxsize=4)
        def read_points(
            file_name: str, collection_name: str
        ) -> tuple[pa.Table, list[str]]:
            with self.folder.open(file_name) as stream:
                points = pq.ParquetFile(stream).read(use_threads=False)
            points = points.filter(pc.equal(points["collection_name"], collection_name))
            return (
                points.drop_columns("collection_name"),
                points["point_id"].to_pylist(),
            )

        return read_points

    @cached_property
    def _contents(self) -> dict[str, list]:
        return json.loads(self.folder.read("_contents.json"))
