"""Incremental exact deduplication of documents using a stateful streaming query.

The state is stored in RocksDB, never expires, and has one entry per digest: the id and locator
(file and row) of the first document with that digest. It stores no text. When a later document
matches an entry, both texts are fetched by locator and compared byte for byte, so a digest
collision cannot merge different texts. Each result is appended to a ledger table exactly once.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliovec.llm.corpus import text_or_empty
from foliovec.scaling.joins import lookup_join, prefilter_by_keys, build_scan_filter
from foliovec.sources.tables import stream_parquet
from foliovec.storage import hadoop
from foliovec.storage.tables import AppendTable
from foliovec.storage.workspace import (
    materialize,
    temporary_folder,
    temporary_tables,
    write_table,
)
from foliovec.streaming.batches import for_each_batch, session_for_backlog

_LOCATOR_SCHEMA = "struct<file: string, row: bigint>"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of `text`, used as the default digest."""
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator:
    """Streaming deduplicator for an append-only Parquet table (`doc_id`, `text`).

    The checkpoint and ledger are stored under `base_dir`; a new instance on the same directory
    resumes from the checkpoint. `digest` maps a text to bytes; a weak digest affects performance
    but not correctness. The query fails if a text needed for comparison was removed from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        base_dir: str,
        id_type: str = "bigint",
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._schema = f"doc_id {id_type}, text string"
        self._digest = digest
        self._checkpoint = f"{base_dir}/state"
        # `variant` is empty unless the text differs from the first text with the same digest.
        ledger_schema = f"doc_id {id_type}, locator {_LOCATOR_SCHEMA}, digest binary, variant array<string>"
        self._ledger = AppendTable(spark, f"{base_dir}/ledger", ledger_schema)

    def start(self, interval: str | None = None, **options: str) -> StreamingQuery:
        """Process new files every `interval`, or until caught up; `options` go to the file source.

        By default a backlog runs as one micro-batch, since each batch rereads the earlier files
        that contain its digest matches.
        """
        options = {"maxBytesPerTrigger": str(sys.maxsize)} | options
        new_docs = stream_parquet(
            self._spark, self._source, self._schema, **options
        ).select(
            "doc_id", _row_locator(), self._digest(text_or_empty()).alias("digest")
        )
        # Batch timestamps are fixed at planning, so replays and later rows keep `first_locator` stable.
        occurrence = F.struct(
            F.current_timestamp().alias("seen_at"), "doc_id", "locator"
        )
        first_locator = F.min("sighting")["locator"].alias("first_locator")
        entries = new_docs.withColumn("sighting", occurrence).groupBy("digest")
        entries = entries.agg(first_locator, F.count("*").alias("sightings"))
        updates = new_docs.unionByName(
            entries.filter("sightings > 1"), allowMissingColumns=True
        )
        return for_each_batch(
            updates, self._record, self._checkpoint, interval, "update"
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for every processed row.

        Texts of any length are compared byte for byte, and null equals the empty string. Each
        duplicate group keeps the row with the largest id, with null ordered lowest. For repeated
        rows, the last one in its file is kept. Other columns are ignored, and empty input returns
        no rows.
        """
        ledger = self._ledger.read()
        group_keys = ["digest", "variant"]
        canonical_row = F.max(F.struct("doc_id", "locator")).alias("keeper")
        group_stats = ledger.groupBy(group_keys).agg(
            canonical_row, F.count("*").alias("group_size")
        )
        joined = lookup_join(
            ledger,
            group_stats.filter("group_size > 1"),
            group_keys,
            "left",
            ["locator"],
        )
        return joined.selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "keeper IS NULL OR keeper.locator = locator AS kept",
            "digest",
        )

    def _record(self, updates: DataFrame, label: str) -> None:
        new_docs = updates.filter("sightings IS NULL").select(
            "doc_id", "locator", "digest"
        )
        matched_entries = updates.filter("sightings IS NOT NULL").select(
            "digest", "first_locator"
        )
        matched_entries = materialize(matched_entries, "entries")
        matches = lookup_join(
            new_docs, matched_entries, ["digest"], "inner", spread_by=["locator"]
        )
        locators = matches.filter("locator != first_locator").select(
            "digest", "locator", F.lit(False)
        )
        locators = locators.union(matched_entries.withColumn("is_first", F.lit(True)))
        texts = self._fetch(locators.toDF("digest", "locator", "is_first"))

        first_texts = texts.filter("is_first").select(
            "digest", F.col("text").alias("first_text")
        )
        pairs = lookup_join(
            texts.filter("NOT is_first"), first_texts, ["digest"], "inner", ["locator"]
        )
        collisions = pairs.filter("text != first_text").selectExpr(
            "locator", "array(text) AS variant"
        )
        results = new_docs.join(
            materialize(collisions, "collisions"), "locator", "left"
        )
        self._ledger.append(
            results.withColumn("variant", F.coalesce("variant", F.array())), label
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the `text` at each locator, scanning only the referenced files."""
        locators = materialize(locators, "locators")
        file_filter = build_scan_filter(locators.select("locator.file"), "file")
        docs = locators.sparkSession.read.schema(self._schema).parquet(
            hadoop.escape_glob(self._source)
        )
        docs = docs.withColumn("file", F.col("_metadata.file_path")).filter(file_filter)
        texts = docs.select(_row_locator(), text_or_empty().alias("text"))
        texts = prefilter_by_keys(texts, locators, ["locator"]).join(
            locators, "locator"
        )
        texts = materialize(texts, "texts")
        if num_missing := locators.count() - texts.count():
            raise LookupError(
                f"{self._source} no longer holds {num_missing} of the texts to compare"
            )
        return texts


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `ExactDeduplicator.groups` for any DataFrame (`doc_id`, `text`).

    Locators refer to files, so the input is written to a temporary table for the streaming query.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    base_dir = temporary_folder(spark, "exact-duplicates")
    with temporary_tables(spark):
        source = temporary_folder(spark, "arrivals")
        session = session_for_backlog(
            write_table(docs.select("doc_id", "text"), source)
        )
        ExactDeduplicator(session, source, base_dir, id_type).start().awaitTermination()
    return ExactDeduplicator(spark, source, base_dir, id_type).groups()


def _row_locator() -> Column:
    return (
        F.struct("_metadata.file_path", "_metadata.row_index")
        .cast(_LOCATOR_SCHEMA)
        .alias("locator")
    )
