"""Incrementally apply writes and deletes to the collections and their document listing.

Spark allows only one arbitrary stateful operator per query, so three queries are chained through
Parquet logs. The first validates changes and deduplicates them per point and document. The second
tracks each point's latest write, and the third each document's points (see `membership`). Stored
points are read only once, to bootstrap that state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliovec.operators.writes import validate_writes, latest_points, quarantine
from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import lookup_join, apply_scan_filter
from foliovec.schemas import DOCUMENT_KEY, POINT_KEY
from foliovec.sources.tables import stream_log
from foliovec.storage import hadoop
from foliovec.storage.collections import STORED_POINTS_SCHEMA, CollectionStore
from foliovec.storage.tables import AppendTable, Commit, KeyedTable
from foliovec.storage.workspace import (
    bloom_filter_options,
    materialize,
    temporary_tables,
)
from foliovec.streaming import membership
from foliovec.streaming.batches import StreamingQueryChain, for_each_batch, write_log

_LISTING_SCHEMA = (
    "collection_name string, document_id string, filename string, total_pages int, "
    "embedding_dimension int, point_count bigint, point_id string"
)
_FIRST_POINT_COLUMNS = ["point_id", "filename", "total_pages", "embedding_dimension"]
_SECTIONS = f"{_LISTING_SCHEMA}, section int"
_SECTION_KEY = [*DOCUMENT_KEY, "section"]
_ACCEPTED_SCHEMA = f"event string, section int, {STORED_POINTS_SCHEMA}"
_TRAFFIC_SCHEMA = "document string, arrivals bigint, deleted_at timestamp"

_POINTS_PER_CELL, _FEWEST_CELLS = 256, 256
_POINTS_PER_SECTION = 1024
_BATCHES_PER_COMPACTION = 32


def document_listing(store: CollectionStore) -> KeyedTable:
    """Return the table `start_listing` maintains: point count and first `point_id` per document."""
    return store.keyed_table("documents", _LISTING_SCHEMA, DOCUMENT_KEY, "document_id")


def start_listing(
    store: CollectionStore,
    writes: DataFrame,
    deletes: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    capacity: int = 0,
) -> StreamingQueryChain:
    """Apply writes and deletes by event time, and update the listing of the affected documents.

    The first run sizes the state for the stored point count or `capacity`, whichever is larger.
    No other writer may modify the points afterwards; if one has, use a new `checkpoint`.
    """
    pipeline = _ListingPipeline(
        store, writes.sparkSession, checkpoint, interval, capacity
    )
    pipeline.enrol_stored_points()
    start_fns = (
        partial(pipeline.start_intake, writes, deletes),
        pipeline.start_points,
        pipeline.start_documents,
    )
    return StreamingQueryChain(start_fns, in_turn=interval is None)


class _ListingPipeline:
    """The three streaming queries and their intermediate tables, under one checkpoint folder."""

    def __init__(
        self,
        store: CollectionStore,
        session: SparkSession,
        folder: str,
        interval: str | None,
        capacity: int,
    ):
        self._store = store
        self._session = session
        self._folder = folder
        self._interval = interval
        self._accepted = AppendTable(
            store.spark, f"{folder}/accepted", _ACCEPTED_SCHEMA
        )
        self._traffic = self._table(
            "traffic", _TRAFFIC_SCHEMA, ["document"], "document"
        )
        self._sections = self._table("sections", _SECTIONS, _SECTION_KEY, "document_id")
        bucket_count_path = f"{folder}/_CELLS"
        if hadoop.read_bytes(session, bucket_count_path) is None:
            num_buckets = max(capacity, store.points().count()) // _POINTS_PER_CELL
            hadoop.write_bytes(
                session, bucket_count_path, b"%d" % max(num_buckets, _FEWEST_CELLS)
            )
        self._cells = int(hadoop.read_bytes(session, bucket_count_path))

    def enrol_stored_points(self) -> None:
        """Bootstrap a new change log with the stored points, excluding their vectors."""
        if self._accepted.version() != "0":
            return
        stored_points = self._store.points().drop("vector")
        listing = document_listing(self._store)
        if not listing.is_new():
            stored_keys = stored_points.select(DOCUMENT_KEY).distinct()
            listing.commit(
                remove=listing.read().join(stored_keys, DOCUMENT_KEY, "left_anti")
            )
        with temporary_tables(self._store.spark):
            self._log(
                stored_points.withColumn("event", F.lit(membership.STORED)), "stored"
            )

    def start_intake(self, writes: DataFrame, deletes: DataFrame) -> StreamingQuery:
        changes = writes.unionByName(deletes, allowMissingColumns=True)
        return for_each_batch(
            changes, self._accept, f"{self._folder}/intake", self._interval
        )

    def start_points(self) -> StreamingQuery:
        changes = stream_log(
            self._session, self._accepted.folder, membership.CHANGES_SCHEMA
        )
        moves = membership.track_points(changes, self._cells)
        return write_log(
            moves, f"{self._folder}/moves", f"{self._folder}/points", self._interval
        )

    def start_documents(self) -> StreamingQuery:
        moves = stream_log(
            self._session, f"{self._folder}/moves", membership.MOVES_SCHEMA
        )
        outcomes = membership.track_documents(moves, self._cells)
        return for_each_batch(
            outcomes, self._apply, f"{self._folder}/documents", self._interval
        )

    def _accept(self, changes: DataFrame, label: str) -> None:
        """Quarantine invalid writes; log the latest write per point and delete per document."""
        validated = validate_writes(
            changes.filter("write_id IS NOT NULL"), self._store.collections()
        )
        deletes_by_document = changes.filter("write_id IS NULL").groupBy(DOCUMENT_KEY)
        latest_deletes = deletes_by_document.agg(
            F.max("requested_at").alias("written_at")
        )
        latest_writes = latest_points(validated.filter("reason IS NULL"))
        events = latest_writes.withColumn(
            "event", F.lit(membership.WRITTEN)
        ).unionByName(
            latest_deletes.withColumn("event", F.lit(membership.DELETED)),
            allowMissingColumns=True,
        )
        with alongside(self._store.spark, quarantine, self._store, validated, label):
            self._log(materialize(events, "events"), label)

    def _log(self, events: DataFrame, label: str) -> None:
        """Log events, routing each point to one section of its document and each delete to all.

        A document's section count grows as points arrive, which keeps sections small. A new section
        has no record of earlier deletes, so writes superseded by them are marked `VOID` here.
        """
        is_delete = F.col("event") == membership.DELETED
        keyed_events = events.withColumn("document", F.to_json(F.struct(*DOCUMENT_KEY)))
        batch_stats = keyed_events.groupBy("document").agg(
            F.count_if(~is_delete).alias("arrivals"),
            F.max(F.when(is_delete, F.col("written_at"))).alias("deleted_at"),
        )
        existing_stats = _lookup_rows(self._traffic, batch_stats.select("document"))
        agg_exprs = F.sum("arrivals").alias("arrivals"), F.max("deleted_at").alias(
            "deleted_at"
        )
        stats_commit = self._traffic.put(
            batch_stats.union(existing_stats).groupBy("document").agg(*agg_exprs), label
        )

        max_section = F.expr(f"int(arrivals DIV {_POINTS_PER_SECTION})")
        point_section = F.pmod(F.hash("point_id"), max_section + 1)
        sections = F.when(is_delete, F.sequence(F.lit(0), max_section)).otherwise(
            F.array(point_section)
        )
        is_superseded = (F.col("event") == membership.WRITTEN) & F.expr(
            "written_at <= deleted_at"
        )
        routed_events = (
            lookup_join(
                keyed_events,
                stats_commit.added(),
                ["document"],
                "inner",
                spread_by=["point_id"],
            )
            .withColumn("section", F.explode(sections))
            .withColumn(
                "event",
                F.when(is_superseded, membership.VOID).otherwise(F.col("event")),
            )
        )
        self._accepted.append(routed_events, label)
        _compact_if_due(self._traffic)

    def _apply(self, outcomes: DataFrame, label: str) -> None:
        added, removed, summaries = (
            outcomes.filter(F.col("outcome") == outcome)
            for outcome in (membership.ADDED, membership.REMOVED, membership.TALLIED)
        )
        with alongside(self._store.spark, self._list, summaries, label):
            self._store.commit(self._written_points(added), removed, label)

    def _written_points(self, added: DataFrame) -> DataFrame | None:
        """Read full point records from the log. Collects one label per intake batch."""
        join_key = [*POINT_KEY, "batch"]
        log_path = self._accepted.folder
        batches = sorted(
            batch for (batch,) in added.select("batch").distinct().collect()
        )
        if not batches:
            return None
        reader = self._store.spark.read.schema(f"{STORED_POINTS_SCHEMA}, batch string")
        partition_paths = (
            hadoop.escape_glob(f"{log_path}/batch={batch}") for batch in batches
        )
        logged_points = (
            reader.option("basePath", log_path)
            .parquet(*partition_paths)
            .filter("point_id IS NOT NULL")
        )
        return self._store.scaled(
            logged_points.join(added.select(join_key), join_key, "left_semi")
        )

    def _list(self, summaries: DataFrame, label: str) -> None:
        """Store the changed sections' summaries and re-aggregate their documents' listing rows."""
        summaries = summaries.filter("document_id IS NOT NULL")
        listing = document_listing(self._store)
        non_empty_sections = summaries.filter("point_count > 0")
        _replace(
            self._sections, summaries.select(_SECTION_KEY), non_empty_sections, label
        )
        affected_keys = summaries.select(DOCUMENT_KEY).distinct()
        sections = _lookup_rows(self._sections, affected_keys)
        documents = sections.groupBy(DOCUMENT_KEY).agg(
            F.sum("point_count").alias("point_count"),
            F.min_by(F.struct(*_FIRST_POINT_COLUMNS), "point_id").alias("first"),
        )
        _replace(
            listing,
            affected_keys,
            documents.select(*DOCUMENT_KEY, "first.*", "point_count"),
            label,
        )
        _compact_if_due(self._sections)
        _compact_if_due(listing)

    def _table(
        self, name: str, schema: str, key: list[str], bloom_column: str
    ) -> KeyedTable:
        folder = f"{self._folder}/{name}"
        return KeyedTable(
            self._store.spark,
            folder,
            schema,
            key,
            options=bloom_filter_options(bloom_column),
        )


def _lookup_rows(table: KeyedTable, keys: DataFrame) -> DataFrame:
    return apply_scan_filter(table.read(), keys).join(keys, keys.columns, "left_semi")


def _replace(table: KeyedTable, keys: DataFrame, rows: DataFrame, label: str) -> None:
    table.commit(add=rows, remove=None if table.is_new() else keys, label=label)


def _compact_if_due(table: KeyedTable) -> None:
    if int(table.version()) % _BATCHES_PER_COMPACTION == 0:
        table.compact()


def apply_commit_to_listing(
    store: CollectionStore, commit: Commit, label: str | None = None
) -> None:
    """Incrementally update the listing from a batch job's `commit`, idempotently per `label`.

    Each document's count and first point are derived from the commit's added and removed rows.
    Stored points are read only for non-empty documents whose first point was removed.
    """
    listing = document_listing(store)
    deltas = _count_deltas(commit.added(), 1).union(_count_deltas(commit.removed(), -1))
    affected_keys = deltas.select(DOCUMENT_KEY).distinct()
    candidates = apply_scan_filter(listing.read(), affected_keys)
    existing = candidates.join(affected_keys, DOCUMENT_KEY, "left_semi").withColumn(
        "is_listed", F.lit(True)
    )
    summaries = materialize(_aggregate_listing(deltas.unionByName(existing)), "tallies")

    non_empty = summaries.filter("point_count > 0")
    rescanned_points = store.points_of(
        non_empty.filter("lost_its_first").select(DOCUMENT_KEY)
    )
    rows = non_empty.filter("NOT lost_its_first").union(
        _aggregate_listing(_count_deltas(rescanned_points, 1))
    )
    listing.commit(add=rows, remove=summaries.select(DOCUMENT_KEY), label=label)


def _count_deltas(points: DataFrame, sign: int) -> DataFrame:
    delta_columns = F.lit(sign).alias("point_count"), F.lit(False).alias("is_listed")
    return points.filter("document_id IS NOT NULL").select(
        *DOCUMENT_KEY, *_FIRST_POINT_COLUMNS, *delta_columns
    )


def _aggregate_listing(rows: DataFrame) -> DataFrame:
    """Aggregate existing listing rows and point deltas per document.

    An added point takes precedence over an existing listing row with the same `point_id`.
    """
    is_present = F.col("point_count") > 0
    sort_key = F.when(is_present, F.struct("point_id", "is_listed"))
    summaries = rows.groupBy(DOCUMENT_KEY).agg(
        F.sum("point_count").alias("point_count"),
        F.min_by(F.struct(*_FIRST_POINT_COLUMNS, "is_listed"), sort_key).alias("first"),
        F.min(F.when(~is_present, F.col("point_id"))).alias("first_removed"),
    )
    first_removed_expr = (
        "first.is_listed AND first.point_id <=> first_removed AS lost_its_first"
    )
    return summaries.selectExpr(
        *DOCUMENT_KEY, "first.*", "point_count", first_removed_expr
    )
