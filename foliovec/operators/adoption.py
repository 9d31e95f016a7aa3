"""Load runs into an existing collection that has points but no recorded encoder.

Vectors from different encoders are not comparable, even with the same dimension. The first
accepted run therefore sets the collection's encoder, and later runs from other encoders are rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.operators import runs
from foliovec.operators.pages import drop_failed_documents
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import VECTOR_SIZE
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables

_RUN_STATUS_SCHEMA = (
    "collection_name string, run_id bigint, status string, encoder_before string, "
    "offered_encoder string"
)


def run_verdicts(store: CollectionStore) -> KeyedTable:
    """Return the table of each run's latest load status, with the recorded and submitted encoders."""
    return store.keyed_table(
        "run_verdicts", _RUN_STATUS_SCHEMA, ["collection_name", "run_id"]
    )


def load_runs(
    store: CollectionStore,
    collection_name: str,
    pages: DataFrame,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Load the runs in `pages` as if sequentially, ordered by latest `embedded_at`, then run id.

    Returns their `run_verdicts` rows. The status is 'bad_run' for an invalid page or mixed encoders,
    'wrong_encoder' for a mismatch with the collection's encoder, and 'stored' otherwise. Order
    matters only for finding the first valid run, so that run is looked up and all runs are then
    evaluated together. No other collection is read.
    """
    encoder = store.require(collection_name, size)
    with temporary_tables(store.spark):
        validated_pages = materialize(
            runs.validate_pages(repartition_scan(pages), size), "pooled"
        )
        run_summaries = validated_pages.groupBy("run_id").agg(
            F.array(F.unix_micros(F.max("embedded_at")), "run_id").alias("turn"),
            F.min("encoder").alias("offered_encoder"),
            F.expr("count(fault) = 0 AND min(encoder) = max(encoder) AS is_sound"),
        )
        encoder_before = F.lit(encoder).cast("string")
        if encoder is None and (
            first_valid_run := run_summaries.filter("is_sound").orderBy("turn").first()
        ):
            encoder = first_valid_run.offered_encoder
            encoder_before = F.when(
                F.col("turn") > F.lit(first_valid_run.turn).cast("array<bigint>"),
                encoder,
            )
        status_expr = """CASE WHEN is_sound IS NOT TRUE THEN 'bad_run'
                         WHEN offered_encoder != encoder_before THEN 'wrong_encoder'
                         ELSE 'stored' END"""
        columns = {
            "collection_name": F.lit(collection_name),
            "encoder_before": encoder_before,
        }
        statuses = materialize(
            run_summaries.withColumns(columns).withColumn(
                "status", F.expr(status_expr)
            ),
            "runs",
        )

        accepted_pages = drop_failed_documents(
            validated_pages, statuses.filter("status != 'stored'"), "run_id"
        )
        points = runs.as_points(accepted_pages, collection_name)
        if encoder is not None:
            store.claim(points, encoder)
            store.upsert(points, scale=False)
        return run_verdicts(store).put(statuses).added()


def load_run(
    store: CollectionStore,
    collection_name: str,
    pages: DataFrame,
    run_id: int,
    size: int = VECTOR_SIZE,
) -> str | None:
    """Load a single run from `pages` and return its status, or None if the run does not exist."""
    run_pages = pages.filter(F.col("run_id") == run_id)
    status_row = load_runs(store, collection_name, run_pages, size).first()
    return status_row and status_row.status
