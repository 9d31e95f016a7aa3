"""Migrate stored files from one encoder's collection to another's as they are re-encoded.

A file is identified by its document id and filename. Either all of its pages migrate or none do,
and its new points are written before the old ones are deleted, so it stays searchable throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.operators.runs import as_points, validate_pages
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import VECTOR_SIZE
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize

FILE_KEY = ["document_id", "filename"]

_FILE_LIST_SCHEMA = "collection_name string, document_id string, filename string"
_IS_COMPLETE_EXPR = """count(fault) = 0 AND min(claim) = max(claim) AND min(page_number) = 1
               AND max(page_number) = max(total_pages) AND count(*) = max(total_pages)"""


def get_latest_complete_runs(pages: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return the pooled pages of the complete run with the highest id for each file and encoder.

    A run is complete if its pages agree on file, encoder and `total_pages`, are numbered from 1
    to `total_pages`, and are all valid.
    """
    validated = materialize(validate_pages(repartition_scan(pages), size), "pooled")
    with_metadata = validated.withColumn(
        "claim", F.struct(*FILE_KEY, "encoder", "total_pages")
    )
    agg_exprs = F.max("claim").alias("claim"), F.expr(_IS_COMPLETE_EXPR).alias(
        "is_whole"
    )
    complete = (
        with_metadata.groupBy("run_id")
        .agg(*agg_exprs)
        .filter("is_whole")
        .select("run_id", "claim.*")
    )
    latest = complete.groupBy(*FILE_KEY, "encoder").agg(F.max("run_id").alias("run_id"))
    latest_run_ids = materialize(latest.select("run_id"), "runs")
    return lookup_join(
        validated, latest_run_ids, ["run_id"], "left_semi", spread_by=["page_number"]
    )


def replace_files(
    store: CollectionStore,
    collection_name: str,
    encoder: str,
    runs: DataFrame,
    size: int,
) -> Commit:
    """Write the encoder's runs to its collection, replacing existing points for the same files.

    `runs` is the output of `get_latest_complete_runs`.
    """
    encoder_runs = runs.filter(F.col("encoder") == encoder)
    points = as_points(encoder_runs, collection_name)
    if store.require(collection_name, size, encoder) is None:
        store.claim(points, encoder)
    return store.commit(
        add=points,
        remove=_filter_points_by_files(store.points(collection_name), encoder_runs),
    )


def migrate(
    store: CollectionStore,
    source: str,
    target: str,
    encoder: str,
    runs: DataFrame,
    size: int = VECTOR_SIZE,
) -> None:
    """Move every file that has a run for `encoder` from collection `source` to `target`.

    `runs` is the output of `get_latest_complete_runs`. Each step is atomic and idempotent, so an
    interrupted migration can simply be rerun.
    """
    added_points = replace_files(store, target, encoder, runs, size).added()
    superseded_points = _filter_points_by_files(store.points(source), added_points)
    moved_files(store).put(_get_distinct_files(superseded_points))
    store.commit(remove=superseded_points)
    pending_table = pending_files(store)
    previous_pending = pending_table.read().filter(F.col("collection_name") == source)
    pending_table.commit(
        add=_get_distinct_files(store.points(source)), remove=previous_pending
    )


def moved_files(store: CollectionStore) -> KeyedTable:
    """Return the table of files migrated out of each collection."""
    return store.keyed_table(
        "moved_files", _FILE_LIST_SCHEMA, ["collection_name", *FILE_KEY]
    )


def pending_files(store: CollectionStore) -> KeyedTable:
    """Return the table of files still awaiting re-encoding after each collection's last migration."""
    return store.keyed_table(
        "pending_files", _FILE_LIST_SCHEMA, ["collection_name", *FILE_KEY]
    )


def _get_distinct_files(points: DataFrame) -> DataFrame:
    return points.select("collection_name", *FILE_KEY).dropna().distinct()


def _filter_points_by_files(points: DataFrame, pages: DataFrame) -> DataFrame:
    return lookup_join(
        points, pages.select(FILE_KEY).distinct(), FILE_KEY, "left_semi", ["point_id"]
    )
