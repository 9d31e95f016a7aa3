"""Process precomputed encoder output: one token matrix per page of a run.

A run is one pass of an encoder over one file. Pages may be delivered more than once. Where
possible, each matrix is reduced to a vector or a few scalars before deduplication, to avoid
shuffling the matrices themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.functions import matrices
from foliovec.functions.ids import stable_uuid
from foliovec.functions.vectors import l2_normalize
from foliovec.operators.ingest import SUCCESS_MESSAGES
from foliovec.operators.pages import drop_failed_documents
from foliovec.scaling.joins import lookup_join, deduplicate_rows
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables, write_table

FAILED_RUNS_SCHEMA = "run_id bigint, first_bad_page int, reason string, bad_pages bigint, withheld_pages bigint"
_ENCODER_MISMATCH_SCHEMA = "collection_name string, run_id bigint, expected_encoder string, offered_encoder string"


class QuarantineResult(NamedTuple):
    """The stored result of `quarantine_runs`."""

    failed_runs: DataFrame
    quarantined: DataFrame
    clean: DataFrame


def pool_pages(pages: DataFrame) -> DataFrame:
    """Compute the mean-pooled `avg_embedding` of each distinct valid page, at any dimension."""
    pooled = (
        matrices.mean_pool("embeddings").cast("array<float>").alias("avg_embedding")
    )
    return _filter_valid_pages(pages).select(*PAGE_KEY, pooled).dropDuplicates(PAGE_KEY)


def preview_pages(pages: DataFrame) -> DataFrame:
    """Return the leading values of each valid page's token matrix and mean-pooled vector."""
    pooled = matrices.mean_pool("embeddings", values=20)
    previews = _filter_valid_pages(pages).select(
        *PAGE_KEY,
        matrices.corner("embeddings", tokens=3, values=10).alias("token_preview"),
        pooled.cast("array<float>").alias("pooled_preview"),
    )
    return previews.dropDuplicates(PAGE_KEY)


def compute_page_shapes(pages: DataFrame) -> DataFrame:
    """Replace each distinct page's matrix with its `tokens` and `dimension`; null if invalid."""
    shape = F.when(
        matrices.is_matrix("embeddings"), F.struct(*_build_shape_columns())
    ).alias("shape")
    with_shape = pages.select("*", shape).select("*", "shape.*")
    return with_shape.drop("embeddings", "shape").distinct()


def describe_pages(pages: DataFrame) -> DataFrame:
    """Like `compute_page_shapes`, plus `stats`: the min, max, mean and population std of all cells.

    The cells stream through a codegen aggregate in the scan stage, which is several times faster
    than higher-order array functions. Duplicate pages do not affect any of the four statistics.
    """
    cells = pages.filter(matrices.is_matrix("embeddings")).select(
        *PAGE_KEY, *_build_shape_columns(), F.flatten("embeddings").alias("cells")
    )
    stats = F.struct(F.min("cell"), F.max("cell"), F.avg("cell"), F.stddev_pop("cell"))
    page_stats = (
        cells.withColumn("cell", F.explode_outer("cells"))
        .groupBy(*PAGE_KEY, "tokens", "dimension")
        .agg(stats.cast(matrices.STATS_SCHEMA).alias("stats"))
    )
    return pages.drop("embeddings").distinct().join(page_stats, PAGE_KEY, "left")


def reduce_pages(pages: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Replace each row's matrix with its `fault`, `tokens_per_page` and mean-pooled `vector`.

    Spark computes the vector only if it is used.
    """
    summary_cols = {
        "tokens_per_page": matrices.token_count("embeddings"),
        "embedding_dimension": F.lit(size),
        "vector": F.when(F.col("fault").isNull(), matrices.mean_pool("embeddings")),
    }
    validated = pages.withColumn(
        "fault", matrices.matrix_validation_error("embeddings", size)
    )
    return validated.withColumns(summary_cols).drop("embeddings")


def validate_pages(pages: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Apply `reduce_pages` and deduplicate by page key."""
    return reduce_pages(pages, size).dropDuplicates(PAGE_KEY)


def failed_runs(validated_pages: DataFrame) -> DataFrame:
    """Return one row per run with invalid pages: the first such page, its error, and page counts."""
    bad_page = F.when(F.col("fault").isNotNull(), F.col("page_number"))
    runs = validated_pages.groupBy("run_id").agg(
        F.min(bad_page).alias("first_bad_page"),
        F.min_by("fault", bad_page).alias("reason"),
        F.count("fault").alias("bad_pages"),
        F.count("*").alias("withheld_pages"),
    )
    return runs.filter("bad_pages > 0")


def build_run_receipts(validated_pages: DataFrame) -> DataFrame:
    """Build one receipt per valid run, with its page count and the shape of its last page."""
    page_metadata = F.struct(
        "document_id", "filename", "file_type", "embedding_dimension", "tokens_per_page"
    )
    runs = validated_pages.groupBy("run_id").agg(
        F.count("fault").alias("bad_pages"),
        F.count("*").cast("int").alias("total_pages"),
        F.max_by(page_metadata, "page_number").alias("last"),
    )
    message = F.when(
        F.col("last.file_type") == "image", SUCCESS_MESSAGES["image"]
    ).otherwise(F.format_string(SUCCESS_MESSAGES["pdf"], "total_pages"))
    return runs.filter("bad_pages = 0").select(
        "run_id",
        "last.document_id",
        "last.filename",
        "total_pages",
        "last.embedding_dimension",
        "last.tokens_per_page",
        message.alias("message"),
    )


def quarantine_runs(
    pages: DataFrame, folder: str, size: int = VECTOR_SIZE
) -> QuarantineResult:
    """Write each run in full to either `pages/verdict=clean` or `pages/verdict=quarantined`.

    Both partitions are written in one pass over the matrices; `failed_runs` records the reasons.
    """
    failed = write_table(
        failed_runs(validate_pages(pages, size)), f"{folder}/failed_runs"
    )
    reasons = failed.select("run_id", "reason")
    unique_pages = deduplicate_rows(pages, PAGE_KEY)
    classified = lookup_join(
        unique_pages, reasons, ["run_id"], "left", spread_by=["page_number"]
    )
    classified = classified.withColumn(
        "verdict", F.expr("if(reason IS NULL, 'clean', 'quarantined')")
    )
    stored = write_table(classified, f"{folder}/pages", partition_by=["verdict"])
    quarantined = stored.filter("verdict = 'quarantined'").drop("verdict")
    return QuarantineResult(
        failed,
        quarantined,
        stored.filter("verdict = 'clean'").drop("verdict", "reason"),
    )


def point_id() -> Column:
    """Return an expression for a page's deterministic point id, based on its run and page number."""
    return stable_uuid("run", *PAGE_KEY)


def as_points(validated_pages: DataFrame, collection_name: str) -> DataFrame:
    """Convert validated pages to collection points with L2-normalized vectors."""
    point_cols = {
        "collection_name": F.lit(collection_name),
        "point_id": point_id(),
        "vector": l2_normalize("vector"),
        "source_id": F.col("run_id"),
        "written_at": F.col("embedded_at"),
    }
    return validated_pages.withColumns(point_cols)


def refused_runs(store: CollectionStore) -> KeyedTable:
    """Return the quarantine table of rejected runs and their failure reasons."""
    return store.keyed_table("refused_runs", FAILED_RUNS_SCHEMA, ["run_id"])


def foreign_runs(store: CollectionStore) -> KeyedTable:
    """Return the table of runs rejected for an encoder mismatch, with expected and actual encoders."""
    return store.keyed_table(
        "foreign_runs", _ENCODER_MISMATCH_SCHEMA, ["collection_name", "run_id"]
    )


def store_runs(
    store: CollectionStore,
    collection_name: str,
    pages: DataFrame,
    size: int = VECTOR_SIZE,
) -> Commit:
    """Upsert one pooled point per page of every valid run. Replaying the input adds no points.

    If the collection is bound to an encoder, runs with any page from another encoder are rejected.
    """
    if (expected := store.require(collection_name, size)) is not None:
        mismatches_by_run = pages.filter(F.col("encoder") != expected).groupBy("run_id")
        collection_cols = {
            "collection_name": F.lit(collection_name),
            "expected_encoder": F.lit(expected),
        }
        mismatches = mismatches_by_run.agg(
            F.min("encoder").alias("offered_encoder")
        ).withColumns(collection_cols)
        matching_pages = drop_failed_documents(
            pages, foreign_runs(store).put(mismatches).added(), "run_id"
        )
    else:
        matching_pages = pages
    with temporary_tables(store.spark):
        validated = materialize(
            validate_pages(repartition_scan(matching_pages, like=pages), size), "pooled"
        )
        rejected = refused_runs(store).put(failed_runs(validated)).added()
        points = as_points(
            drop_failed_documents(validated, rejected, "run_id"), collection_name
        )
        return store.upsert(points, scale=False)


def _filter_valid_pages(pages: DataFrame) -> DataFrame:
    return repartition_scan(pages).filter(matrices.is_matrix("embeddings"))


def _build_shape_columns() -> list[Column]:
    num_tokens = matrices.token_count("embeddings")
    dimension = matrices.token_size("embeddings")
    return [num_tokens.alias("tokens"), dimension.alias("dimension")]
