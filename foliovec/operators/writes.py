"""Validate incoming point writes and upsert them into collections by point id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec import schemas
from foliovec.functions.vectors import is_finite, is_vector, l2_normalize
from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import COSINE, PAYLOAD_COLUMNS, POINT_KEY, VECTOR_SIZE
from foliovec.storage.collections import DIMENSION_ERROR, CollectionStore
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize

_REJECTED_WRITES_SCHEMA = (
    f"{schemas.TABLE_SCHEMAS['point_writes']}, reason string, detail string"
)


def validate_writes(writes: DataFrame, collections: DataFrame) -> DataFrame:
    """Add each write's rejection `reason` (null if valid) and expected and actual dimensions."""
    expected_dims = collections.selectExpr(
        "collection_name", "vector_size AS expected_dim"
    )
    joined = lookup_join(
        writes, expected_dims, ["collection_name"], "left", spread_by=["write_id"]
    )
    dim_mismatch = F.expr("actual_dim != expected_dim")
    reason = (
        F.when(F.col("expected_dim").isNull(), "unknown_collection")
        .when(F.col("vector").isNull(), "no_vector")
        .when(dim_mismatch, "wrong_dimension")
        .when(~is_finite("vector"), "not_finite")
    )
    detail = F.when(
        dim_mismatch, F.format_string(DIMENSION_ERROR, "expected_dim", "actual_dim")
    )
    with_dims = joined.withColumn("actual_dim", F.array_size("vector"))
    return with_dims.withColumns({"reason": reason, "detail": detail})


def latest_points(writes: DataFrame) -> DataFrame:
    """Return the latest version of each point by `written_at`, breaking ties by `write_id`."""
    point = F.struct(
        "vector", *PAYLOAD_COLUMNS, F.col("write_id").alias("source_id"), "written_at"
    )
    latest = F.max_by(point, F.struct("written_at", "write_id")).alias("point")
    return writes.groupBy(POINT_KEY).agg(latest).select(*POINT_KEY, "point.*")


def refused_writes(store: CollectionStore) -> KeyedTable:
    """Return the quarantine table: rejected writes, stored in full for replay, with reasons."""
    return store.keyed_table("refused_writes", _REJECTED_WRITES_SCHEMA, ["write_id"])


def quarantine(
    store: CollectionStore, checked: DataFrame, label: str | None = None
) -> None:
    """Save the invalid writes in `checked` to the store's quarantine table."""
    rejected = checked.filter("reason IS NOT NULL").dropDuplicates(["write_id"])
    refused_writes(store).put(rejected, label)


def upsert_writes(store: CollectionStore, writes: DataFrame) -> Commit:
    """Upsert valid writes and quarantine the rest; the commit lists replaced points as removed."""
    validated = validate_writes(writes, store.collections())
    with alongside(store.spark, quarantine, store, validated):
        return store.upsert(latest_points(validated.filter("reason IS NULL")))


def merge_collection(store: CollectionStore, source: str, target: str) -> Commit:
    """Upsert compatible points from `source` into `target`, overwriting on id conflicts."""
    settings = store.collections().filter(F.col("collection_name") == target).first()
    if settings is None:
        raise ValueError(f"There is no collection {target!r}")
    compatible = repartition_scan(store.points(source)).filter(
        is_vector("vector", settings.vector_size)
    )
    if settings.distance == COSINE:
        compatible = compatible.withColumn("vector", l2_normalize("vector"))
    return store.upsert(
        compatible.withColumn("collection_name", F.lit(target)), scale=False
    )


def recreate_mismatched(
    store: CollectionStore, writes: DataFrame, size: int = VECTOR_SIZE
) -> tuple[DataFrame, Commit]:
    """Recover from dimension mismatches; return the recreated collections and the commit.

    If writes of dimension `size` target a collection of another dimension, all its points are
    deleted. It is recreated as a cosine collection of dimension `size` containing those writes.
    """
    validated = validate_writes(
        writes.filter(is_vector("vector", size)), store.collections()
    )
    retry_points = materialize(
        latest_points(validated.filter("reason = 'wrong_dimension'")), "resent"
    )
    recreated = retry_points.select("collection_name").distinct()
    return recreated, store.recreate(recreated, retry_points, size)
