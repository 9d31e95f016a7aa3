"""Generate alerts when a newly written page meets the similarity threshold for a saved search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliovec.schemas import VECTOR_SIZE
from foliovec.search import cosine
from foliovec.storage.tables import AppendTable
from foliovec.streaming.batches import deduplicate_stream, for_each_batch

ALERT_THRESHOLD = 0.65

_ALERTS_SCHEMA = "query_id bigint, write_id bigint, point_id string, document_id string, score double"


def alert_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table that `start_alerts` appends to."""
    return AppendTable(spark, folder, _ALERTS_SCHEMA)


def find_matching_writes(
    writes: DataFrame,
    queries: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Match searches to writes in the same collection that meet their filters and `threshold`."""
    points = cosine.select_searchable_points(
        writes, "write_id", *cosine.FILTERED_FIELDS, size=size
    )
    query_vectors = cosine.query_vectors(
        queries, "collection_name", *cosine.FILTERS, size=size
    )
    matches = cosine.match_above_threshold(
        points, query_vectors, threshold, ["write_id"], size=size
    )
    return matches.select("query_id", "write_id", "point_id", "document_id", "score")


def start_alerts(
    writes: DataFrame,
    queries: DataFrame,
    alerts: AppendTable,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one alert per saved search and distinct matching write."""
    return for_each_batch(
        deduplicate_stream(writes, ["write_id"]),
        lambda batch_df, label: alerts.append(
            find_matching_writes(batch_df, queries, threshold), label
        ),
        checkpoint,
        interval,
    )
