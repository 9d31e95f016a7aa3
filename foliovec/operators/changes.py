"""Apply writes and deletes in event-time order, regardless of arrival order.

The change log is not replayed sequentially. A point's state is its latest write, and it is kept
unless its document was deleted at or after that write. Both are max aggregations, so they are
partially aggregated before the shuffle and tolerate late or duplicate changes. When timestamps
tie, writes are ordered before deletes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliovec.functions.times import utc_day
from foliovec.operators.writes import validate_writes, latest_points, quarantine
from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import lookup_join, apply_scan_filter
from foliovec.scaling.ordering import carry_forward
from foliovec.schemas import DOCUMENT_KEY, POINT_KEY
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import Commit
from foliovec.storage.workspace import materialize, temporary_tables

DELETE_SUCCESS_MESSAGE = "Document %s deleted successfully"

# The latest write per point and the latest delete per document, for each applied batch.
_JOURNAL_SCHEMA = (
    "collection_name string, point_id string, written_at timestamp, source_id bigint, "
    "document_id string, requested_at timestamp"
)
_JOURNAL_BATCHES = 16
_VERSION_COLUMNS = [*POINT_KEY, "written_at", "source_id"]


def mark_deleted(points: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add an `is_deleted` flag. A null `written_at` is treated as older than every delete."""
    latest_deletes = deletes.groupBy(DOCUMENT_KEY).agg(
        F.max("requested_at").alias("deleted_at")
    )
    joined = lookup_join(
        points, latest_deletes, DOCUMENT_KEY, "left", spread_by=["point_id"]
    )
    is_deleted = F.expr("coalesce(deleted_at >= written_at, deleted_at IS NOT NULL)")
    return joined.withColumn("is_deleted", is_deleted).drop("deleted_at")


def compute_net_changes(
    stored_points: DataFrame, new_points: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reduce `new_points` (one row per id) and `deletes` to (points to add, points to remove)."""
    to_add = (
        mark_deleted(new_points, deletes).filter("NOT is_deleted").drop("is_deleted")
    )
    return to_add, _filter_affected_points(stored_points, new_points, deletes).select(
        *POINT_KEY, "document_id"
    )


def apply_deletes(store: CollectionStore, deletes: DataFrame) -> Commit:
    """Remove each document's points that were written at or before its delete request."""
    candidate_points = store.points_near(deletes.select(DOCUMENT_KEY))
    return store.commit(
        remove=mark_deleted(candidate_points, deletes).filter("is_deleted")
    )


def apply_changes(
    store: CollectionStore,
    writes: DataFrame,
    deletes: DataFrame,
    label: str | None = None,
) -> Commit:
    """Apply one batch of writes and deletes idempotently. Batches may arrive out of order.

    A late write never overwrites a newer stored point. A journal without vectors tracks earlier
    batches, so a late write cannot restore a removed point or bypass an earlier delete either.
    Store and journal scans are filtered by the batch's ids, so a small batch reads few row groups.
    """
    journal = store.append_table(
        "change_journal", _JOURNAL_SCHEMA, "point_id", "document_id"
    )
    journal.fold(_get_latest_journal_entries, _JOURNAL_BATCHES)
    history = journal.read()
    validated_writes = validate_writes(writes, store.collections())
    delete_requests = deletes.select(*DOCUMENT_KEY, "requested_at")
    with temporary_tables(store.spark), alongside(
        store.spark, quarantine, store, validated_writes, label
    ):
        new_points = materialize(
            latest_points(validated_writes.filter("reason IS NULL")), "written"
        )
        entries = _get_latest_journal_entries(
            new_points.unionByName(delete_requests, allowMissingColumns=True)
        )

        def filter_history(column: str) -> DataFrame:
            return apply_scan_filter(history, new_points.select(column).dropna())

        with alongside(store.spark, journal.append, entries, label):
            stored = materialize(
                _read_stored_versions(store, new_points, delete_requests), "touched"
            )
            prior_deletes = filter_history("document_id").filter(
                "requested_at IS NOT NULL"
            )
            all_deletes = delete_requests.union(
                prior_deletes.select(delete_requests.columns)
            )
            versions = stored.select(_VERSION_COLUMNS), filter_history(
                "point_id"
            ).select(_VERSION_COLUMNS)
            to_add, to_remove = compute_net_changes(
                stored, _drop_superseded_writes(new_points, *versions), all_deletes
            )
            return store.commit(store.scaled(to_add), to_remove, label)


def _read_stored_versions(
    store: CollectionStore, new_points: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Read the stored points that a write or delete may affect, excluding their vectors."""
    keys = new_points.select(POINT_KEY)
    columns = [*_VERSION_COLUMNS, "document_id"]
    overwrite_candidates = store.points_near(keys).join(keys, POINT_KEY, "left_semi")
    delete_candidates = store.points_of(deletes.select(DOCUMENT_KEY)).join(
        keys, POINT_KEY, "left_anti"
    )
    return overwrite_candidates.select(columns).union(delete_candidates.select(columns))


def _filter_affected_points(
    stored_points: DataFrame, new_points: DataFrame, deletes: DataFrame
) -> DataFrame:
    overwritten_keys = new_points.select(
        *POINT_KEY, F.lit(True).alias("is_overwritten")
    )
    flagged_points = mark_deleted(stored_points, deletes).join(
        overwritten_keys, POINT_KEY, "left"
    )
    return flagged_points.filter("is_deleted OR is_overwritten").select(
        stored_points.columns
    )


def _drop_superseded_writes(
    new_points: DataFrame, stored: DataFrame, history: DataFrame
) -> DataFrame:
    is_superseded = F.expr(
        "new.collection_name = known.collection_name AND new.point_id = known.point_id "
        "AND (known.written_at, known.source_id) > (new.written_at, new.source_id)"
    )
    return new_points.alias("new").join(
        stored.union(history).alias("known"), is_superseded, "anti"
    )


def _get_latest_journal_entries(changes: DataFrame) -> DataFrame:
    """Compact `changes` to the latest write per point and the latest delete per document."""
    last_write = F.max(F.struct("written_at", "source_id")).alias("last")
    writes = changes.filter("point_id IS NOT NULL").groupBy(POINT_KEY).agg(last_write)
    last_delete = F.max("requested_at").alias("requested_at")
    deletes = (
        changes.filter("requested_at IS NOT NULL")
        .groupBy(DOCUMENT_KEY)
        .agg(last_delete)
    )
    return writes.select(*POINT_KEY, "last.*").unionByName(
        deletes, allowMissingColumns=True
    )


def build_delete_receipts(points: DataFrame, deletes: DataFrame) -> DataFrame:
    """Build a success receipt per delete request. Only a document's first request removes points."""
    first_request_id = F.min_by(
        "request_id", F.struct("requested_at", "request_id")
    ).alias("request_id")
    point_counts = points.groupBy(DOCUMENT_KEY).agg(F.count("*").alias("points"))
    first_requests = (
        deletes.groupBy(DOCUMENT_KEY)
        .agg(first_request_id)
        .join(point_counts, DOCUMENT_KEY)
    )
    delete_requests = deletes.select("request_id", *DOCUMENT_KEY).distinct()
    return delete_requests.join(
        first_requests.select("request_id", "points"), "request_id", "left"
    ).select(
        *delete_requests.columns,
        F.format_string(DELETE_SUCCESS_MESSAGE, "document_id").alias("message"),
        F.coalesce("points", F.lit(0)).alias("removed_points"),
    )


def compute_daily_growth(
    points: DataFrame, writes: DataFrame, deletes: DataFrame, collections: DataFrame
) -> DataFrame:
    """Count inserted, replaced and removed points per collection and UTC day, with a running total.

    Each point version ends at the next write to its id or the next delete of its document,
    whichever is earlier. Aggregating those end times by day avoids replaying the change log.
    """
    valid_writes = validate_writes(writes, collections).filter("reason IS NULL")
    versions = carry_forward(
        valid_writes.select(
            *POINT_KEY, "document_id", "written_at", "write_id"
        ).distinct(),
        POINT_KEY,
        [F.desc("written_at"), F.desc("write_id")],
        F.col("written_at"),
        "overwritten_at",
    )
    delete_requests = deletes.select(*DOCUMENT_KEY, "requested_at").distinct()
    lifetimes = _compute_snapshot_lifetimes(
        points, versions, delete_requests
    ).unionByName(
        _compute_write_lifetimes(versions, delete_requests), allowMissingColumns=True
    )
    is_removed = "coalesce(deleted_at < overwritten_at, deleted_at IS NOT NULL)"
    events = lifetimes.selectExpr(
        "collection_name",
        f"""stack(2, written_at, 'written',
                  least(deleted_at, overwritten_at),
                  CASE WHEN {is_removed} THEN 'removed'
                       WHEN overwritten_at IS NOT NULL THEN 'replaced' END) AS (moment, event)""",
    ).union(
        delete_requests.selectExpr("collection_name", "requested_at", "'requested'")
    )
    # Snapshot points count as written on a null day, which sorts first and seeds the running total.
    daily_counts = events.groupBy(
        "collection_name", utc_day("moment").alias("change_day")
    ).agg(
        F.expr(
            "count_if(event = 'written') - count_if(event = 'replaced') AS inserted"
        ),
        F.expr("count_if(event = 'replaced') AS replaced"),
        F.expr("count_if(event = 'removed') AS removed"),
    )
    running_window = Window.partitionBy("collection_name").orderBy(
        F.asc_nulls_first("change_day")
    )
    totals = daily_counts.withColumn(
        "total_vectors", F.sum(F.expr("inserted - removed")).over(running_window)
    )
    return totals.filter("change_day IS NOT NULL").join(
        collections, "collection_name", "left_semi"
    )


def _compute_snapshot_lifetimes(
    points: DataFrame, versions: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Add the earliest overwrite and delete times to snapshot points, which predate all changes."""
    first_writes = versions.groupBy(POINT_KEY).agg(
        F.min("written_at").alias("overwritten_at")
    )
    first_deletes = deletes.groupBy(DOCUMENT_KEY).agg(
        F.min("requested_at").alias("deleted_at")
    )
    keys = points.select(*POINT_KEY, "document_id")
    with_deleted_at = lookup_join(
        keys, first_deletes, DOCUMENT_KEY, "left", spread_by=["point_id"]
    )
    return with_deleted_at.join(first_writes, POINT_KEY, "left")


def _compute_write_lifetimes(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """As-of join each write to its document's next delete by forward-filling in reverse time order."""
    timeline = versions.unionByName(deletes, allowMissingColumns=True)
    newest_first = [
        F.coalesce("written_at", "requested_at").desc(),
        F.asc_nulls_first("write_id"),
    ]
    lifetimes = carry_forward(
        timeline, DOCUMENT_KEY, newest_first, F.col("requested_at"), "deleted_at"
    )
    return lifetimes.filter("write_id IS NOT NULL")
