"""Ingest and count uploads as they arrive.

Arbitrarily late uploads must still be counted, so there is no watermark. Ingestion detects
redeliveries from the stored upload responses, and the traffic query keeps every upload id in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliovec.functions.times import utc_hour
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators.ingest import ingest_new_uploads
from foliovec.operators.reuse import EmbeddingCache
from foliovec.schemas import TABLE_SCHEMAS
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from foliovec.streaming.batches import deduplicate_stream, for_each_batch, for_new_files

_TRAFFIC_KEY = ["hour_start", "collection_name", "route"]
_TRAFFIC_SCHEMA = (
    "hour_start timestamp, collection_name string, route string, upload_count bigint, "
    "unnamed_uploads bigint, content_bytes bigint, largest_bytes bigint"
)


def start_ingest(
    store: CollectionStore,
    uploads: DataFrame | str,
    checkpoint: str,
    toolkit: Toolkit = DEFAULT_TOOLKIT,
    interval: str | None = None,
    cache: EmbeddingCache | None = None,
    always_scale: bool = False,
) -> StreamingQuery:
    """Store every page of every accepted upload exactly once, and record a response per upload.

    Prefer passing `uploads` as the path of an append-only Parquet table. The stream then carries
    only file paths, and each batch reads the files with column pruning, scanning the contents once.
    A streaming DataFrame also works, but executors must cache each batch while processing it.
    """

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        ingest_new_uploads(store, batch_df, label, toolkit, cache, always_scale)

    if isinstance(uploads, DataFrame):
        return for_each_batch(uploads, ingest_batch, checkpoint, interval)
    return for_new_files(
        store.spark,
        uploads,
        TABLE_SCHEMAS["uploads"],
        ingest_batch,
        checkpoint,
        interval,
    )


def traffic_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of hourly counts that `start_traffic_counts` maintains."""
    return KeyedTable(spark, folder, _TRAFFIC_SCHEMA, _TRAFFIC_KEY)


def start_traffic_counts(
    uploads: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count uploads and bytes per UTC hour, collection and route, upserting only changed rows."""
    upload_sizes = uploads.select(
        "upload_id",
        utc_hour("received_at").alias("hour_start"),
        "collection_name",
        "route",
        F.isnull("document_id").alias("is_unnamed"),
        F.expr("bigint(coalesce(length(content), 0))").alias("size"),
    )
    hourly_counts = (
        deduplicate_stream(upload_sizes, ["upload_id"])
        .groupBy(_TRAFFIC_KEY)
        .agg(
            F.count("*").alias("upload_count"),
            F.count_if("is_unnamed").alias("unnamed_uploads"),
            F.sum("size").alias("content_bytes"),
            F.max("size").alias("largest_bytes"),
        )
    )
    return for_each_batch(
        hourly_counts, table.put, checkpoint, interval, output_mode="update"
    )
