"""Run a batch job on each micro-batch of a stream with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliovec.functions.arrays import group_row_indices
from foliovec.scaling.sizes import estimate_size_bytes
from foliovec.sources.tables import stream_parquet
from foliovec.storage import hadoop
from foliovec.storage.workspace import temporary_tables

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 32 << 20
_POLL_INTERVAL_SECONDS = 1


class StreamingQueryChain:
    """Queries that each read the previous one's output, managed like a single `StreamingQuery`.

    Queries that terminate once caught up must run sequentially (`in_turn=True`); others run
    concurrently.
    """

    def __init__(
        self, start_fns: Iterable[Callable[[], StreamingQuery]], in_turn: bool
    ):
        self.queries: list[StreamingQuery] = []
        try:
            for start_fn in start_fns:
                if in_turn and self.queries:
                    self.queries[-1].awaitTermination()
                self.queries.append(start_fn())
        except BaseException:
            self.stop()
            raise

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed by every query."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait for the last query to end. If any fails, stop the others and raise its error."""
        *upstream_queries, last_query = self.queries
        try:
            while not last_query.awaitTermination(_POLL_INTERVAL_SECONDS):
                for query in upstream_queries:
                    if (error := query.exception()) is not None:
                        raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints when restarted."""
        for query in self.queries:
            query.stop()


def session_for_backlog(backlog: DataFrame) -> SparkSession:
    """Return a copy of the session with its state partition count capped to suit `backlog`.

    Spark cannot coalesce state partitions at runtime, and each costs a checkpoint file per batch.
    """
    spark = backlog.sparkSession
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or name.startswith("spark.foliovec."):
            session.conf.set(name, value)
    partitions_by_size = estimate_size_bytes(backlog) // _BYTES_PER_PARTITION
    max_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
    )
    return session


def deduplicate_stream(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream of narrow rows without a watermark, keeping the first row per key.

    Streaming `dropDuplicates` has no map-side combine, so a heavily duplicated row would skew one
    task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = group_row_indices(pa.table(batch), key_columns)[
                "row_list"
            ].combine_chunks()
            yield batch.take(pc.list_element(row_indices, 0))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, label)` every `interval`, or until caught up.

    The label is an idempotency key: after a failure, Spark replays the micro-batch with the same
    rows and it gets the same label. Tables commit each label once, so completed steps are not
    applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{query_id}.{batch_id}"
        try:
            # Evaluate the full batch so that the state is updated even if all steps are skipped.
            if batch_df.persist().count():
                with temporary_tables(session), _inherit_aqe_setting(
                    stream.sparkSession, session
                ):
                    handler(batch_df, label)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(writer, checkpoint, interval)


def write_log(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending to a Parquet log; `stream_log` reads each batch atomically, exactly once."""
    return _start(
        stream.writeStream.format("parquet").option("path", folder),
        checkpoint,
        interval,
    )


def _start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def for_new_files(
    spark: SparkSession,
    path: str,
    schema: str,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `for_each_batch` on the new files of a Parquet table, loading them with a batch read.

    Unlike a micro-batch, a batch read prunes columns, so wide rows need not be cached. Each
    batch's file paths are collected to the driver, which already holds them for its source log.
    """

    def process_files(paths_df: DataFrame, label: str) -> None:
        files = sorted(
            hadoop.escape_glob(unquote(uri)) for (uri,) in paths_df.distinct().collect()
        )
        handler(spark.read.schema(schema).parquet(*files), label)

    file_paths = stream_parquet(spark, path, schema).select("_metadata.file_path")
    return for_each_batch(file_paths, process_files, checkpoint, interval)


@contextmanager
def _inherit_aqe_setting(parent: SparkSession, session: SparkSession) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of `parent` to `session`.

    Spark disables AQE for a stateful stream, but the stream's batch jobs need it.
    """
    original_value = session.conf.get(_AQE_ENABLED_KEY)
    session.conf.set(_AQE_ENABLED_KEY, parent.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        session.conf.set(_AQE_ENABLED_KEY, original_value)
