"""Stage encoded pages that may arrive out of order, and store each run once it is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliovec.operators import runs
from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import lookup_join, build_scan_filter
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from foliovec.streaming.batches import deduplicate_stream, for_each_batch

_STAGED_PAGES_SCHEMA = (
    "run_id bigint, page_number int, total_pages int, document_id string, filename string, "
    "file_type string, embedded_at timestamp, fault string, tokens_per_page int, "
    "embedding_dimension int, vector array<double>"
)
_STATUS_SCHEMA = (
    "run_id bigint, status string, expected_pages int, received_pages bigint, "
    "completed_at timestamp"
)


def run_status(store: CollectionStore) -> KeyedTable:
    """Return the table of each run's current `status`: 'waiting', 'complete' or 'failed'."""
    return store.keyed_table("run_status", _STATUS_SCHEMA, ["run_id"])


def start_assembly(
    store: CollectionStore,
    collection_name: str,
    pages: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    size: int = VECTOR_SIZE,
) -> StreamingQuery:
    """Start a query that keeps the collection in sync with the set of complete runs.

    Pages are pooled on arrival and staged in a table rather than in streaming state, so there is
    no limit on a run's length or wait time. A later page can also invalidate a stored run, or show
    that it is longer than declared; the run's points are then removed.
    """
    encoder = store.require(collection_name, size)
    staging_table = store.append_table("parked_pages", _STAGED_PAGES_SCHEMA)

    def filter_by_runs(df: DataFrame, selected_runs: DataFrame) -> DataFrame:
        run_ids = selected_runs.select("run_id").distinct()
        return lookup_join(
            df, run_ids, ["run_id"], "left_semi", spread_by=["page_number"]
        )

    def assemble_runs(batch_df: DataFrame, label: str) -> None:
        new_pages = staging_table.append(batch_df, label)
        scan_filter = build_scan_filter(new_pages, "run_id")
        staged_pages = filter_by_runs(
            staging_table.read().filter(scan_filter), new_pages
        )
        with alongside(
            store.spark,
            runs.refused_runs(store).put,
            runs.failed_runs(staged_pages),
            label,
        ):
            status = (
                run_status(store).put(_compute_run_status(staged_pages), label).added()
            )
        complete_run_pages = filter_by_runs(
            staged_pages, status.filter("status = 'complete'")
        )
        stored_points = store.points(collection_name).withColumnRenamed(
            "source_id", "run_id"
        )
        stored_run_points = stored_points.filter(
            scan_filter & (F.col("point_id") == runs.point_id())
        )
        new_points = runs.as_points(complete_run_pages, collection_name)
        store.commit(
            add=new_points,
            remove=filter_by_runs(stored_run_points, status),
            label=label,
        )

    fault = F.when(F.col("encoder") != F.lit(encoder), "wrong_encoder").otherwise(
        F.col("fault")
    )
    pooled_pages = runs.reduce_pages(pages, size).withColumn("fault", fault)
    deduplicated_pages = deduplicate_stream(pooled_pages, PAGE_KEY)
    return for_each_batch(deduplicated_pages, assemble_runs, checkpoint, interval)


def _compute_run_status(pages: DataFrame) -> DataFrame:
    """Aggregate deduplicated pages into one status row per run.

    Page numbers are distinct, so n pages with a minimum of 1 and a maximum of n have no gaps.
    """
    status_expr = """CASE WHEN count(fault) > 0 THEN 'failed'
                     WHEN min(page_number) = 1 AND max(page_number) = max(total_pages)
                          AND count(*) = max(total_pages) THEN 'complete'
                     ELSE 'waiting' END"""
    return pages.groupBy("run_id").agg(
        F.expr(f"{status_expr} AS status"),
        F.max("total_pages").alias("expected_pages"),
        F.count("*").alias("received_pages"),
        F.expr(
            f"if({status_expr} = 'complete', max(embedded_at), NULL) AS completed_at"
        ),
    )
