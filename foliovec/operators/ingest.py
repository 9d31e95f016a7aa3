"""Ingest uploads, storing one vector per page and one success or error response per upload.

An upload is rejected with status 400 if its filename is invalid for its route, and with 500 if any
page cannot be read or encoded or is incompatible with its collection. No pages from a rejected
upload are stored. Duplicate and already processed uploads are detected by id, so each file is read
once and never shuffled. A collection is bound to the encoder of its first accepted upload.

Several functions share two options. With a `cache`, such as `page_cache(store)`, only cache misses
are encoded. Vectors are normalized to unit length in cosine collections, or in all collections if
`always_scale` is set.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.ids import stable_uuid
from foliovec.functions.times import utc_day
from foliovec.functions.vectors import divide_by_norm, norm
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators import intake, pages
from foliovec.operators.reading import process_file_pages
from foliovec.operators.reuse import EmbeddingCache, Survey, fingerprint_files
from foliovec.scaling.concurrency import alongside, run_with_ordered_commits
from foliovec.scaling.joins import lookup_join, build_scan_filter
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import COSINE, DOCUMENT_KEY
from foliovec.storage.collections import (
    DIMENSION_ERROR,
    ENCODER_ERROR,
    SETTINGS_SCHEMA,
    CollectionStore,
)
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables

# Response messages, keyed by route.
SUCCESS_MESSAGES = {
    "pdf": "Successfully ingested PDF with %d pages",
    "image": "Successfully ingested image",
}
FAILURE_MESSAGES = {
    "pdf": "Failed to process document",
    "image": "Failed to process image",
}

RESPONSES_SCHEMA = (
    "upload_id bigint, received_at timestamp, collection_name string, route string, "
    "filename string, status_code int, message string, cause string, document_id string, "
    "total_pages int, embedding_dimension int, tokens_per_page int"
)

_REQUEST_COLUMNS = [
    "upload_id",
    "received_at",
    "collection_name",
    "route",
    "filename",
    "document_id",
]
_STATUS_CODE_EXPR = (
    "CASE WHEN misnamed THEN 400 WHEN error IS NOT NULL THEN 500 ELSE 200 END"
)


def get_responses_table(store: CollectionStore) -> KeyedTable:
    """Return the table of success (status 200) and error responses, one row per processed upload."""
    return store.keyed_table(
        "upload_answers", RESPONSES_SCHEMA, ["upload_id"], "upload_id"
    )


def page_cache(store: CollectionStore) -> EmbeddingCache:
    """Return the page embedding cache stored alongside the collections."""
    return EmbeddingCache(store.spark, f"{store.root}/page_cache/means")


def ingest(
    store: CollectionStore,
    uploads: DataFrame,
    tools: Toolkit = DEFAULT_TOOLKIT,
    cache: EmbeddingCache | None = None,
    always_scale: bool = False,
) -> Commit:
    """Encode `uploads` and upsert their pages, creating any missing collections.

    Uploads for an existing document id add points to that document. Previously successful uploads
    are skipped before encoding, so replays are idempotent. Previously rejected uploads are retried.
    """
    pending = uploads
    if not get_responses_table(store).is_new():
        pending = _filter_unprocessed_uploads(
            uploads,
            _read_candidate_responses(store, uploads).filter("status_code = 200"),
        )
    encode = partial(
        encode_uploads, pending, store.settings(), tools, cache, always_scale
    )
    return _encode_and_store(
        store, uploads, tools, encode, partial(store.upsert, scale=False)
    )


def ingest_new_uploads(
    store: CollectionStore,
    uploads: DataFrame,
    label: str,
    tools: Toolkit = DEFAULT_TOOLKIT,
    cache: EmbeddingCache | None = None,
    always_scale: bool = False,
) -> Commit:
    """Ingest uploads that have no recorded response, using `label` as the idempotency key.

    Reads no points and scans only responses with ids near the incoming ones, so the cost is
    independent of collection size. Used for streaming ingestion.
    """
    pending = uploads
    if not get_responses_table(store).is_new():
        pending = _filter_unprocessed_uploads(
            uploads, _read_candidate_responses(store, uploads)
        )
    encode = partial(
        encode_uploads, pending, store.settings(), tools, cache, always_scale
    )
    append_once = partial(store.commit, label=label)
    return _encode_and_store(store, uploads, tools, encode, append_once, label)


def replace_documents(
    store: CollectionStore, uploads: DataFrame, tools: Toolkit = DEFAULT_TOOLKIT
) -> Commit:
    """Replace the points of each given `document_id` with the pages of its latest valid upload.

    All uploads are validated, but only the latest valid one per document is encoded, skipping
    pages already in the store's `page_cache`. A rejected upload never deletes existing points.
    """
    keyed_uploads = uploads.filter("document_id IS NOT NULL")
    settings = store.settings()

    def encode() -> DataFrame:
        files = _validate_collections(
            _validate_filenames(keyed_uploads), settings, tools
        )
        valid_fingerprints, _ = fingerprint_files(
            files, "upload_id", tools, like=keyed_uploads
        ).split("upload_id")
        latest_id_expr = F.max(F.struct("received_at", "upload_id"))["upload_id"].alias(
            "upload_id"
        )
        latest_ids = (
            valid_fingerprints.pages.groupBy(DOCUMENT_KEY)
            .agg(latest_id_expr)
            .select("upload_id")
        )
        latest_pages = lookup_join(
            valid_fingerprints.pages,
            latest_ids,
            ["upload_id"],
            "left_semi",
            ["page_number"],
        )
        latest_fingerprints = valid_fingerprints._replace(
            pages=materialize(latest_pages, "winners")
        )
        return _prepare_for_storage(
            _pool_with_cache(page_cache(store), latest_fingerprints, tools),
            always_scale=False,
        )

    def replace_points(new_points: DataFrame) -> Commit:
        return store.commit(
            add=new_points, remove=store.points_of(new_points.select(DOCUMENT_KEY))
        )

    return _encode_and_store(store, keyed_uploads, tools, encode, replace_points)


def encode_uploads(
    uploads: DataFrame,
    collections: DataFrame,
    tools: Toolkit = DEFAULT_TOOLKIT,
    cache: EmbeddingCache | None = None,
    always_scale: bool = False,
) -> DataFrame:
    """Return one row per page of each distinct upload, with the `vector` to store or an `error`.

    Pages are encoded eagerly, so reusing the result does not re-encode them.
    """
    files = _validate_collections(_validate_filenames(uploads), collections, tools)
    if cache is None:
        embed_pooled = partial(
            pages.embed, encoder=tools.encoder, output=pages.POOLED_OUTPUT
        )
        return _prepare_for_storage(
            process_file_pages(files, "upload_id", tools, embed_pooled, like=uploads),
            always_scale,
        )
    valid_fingerprints, errors = fingerprint_files(
        files, "upload_id", tools, like=uploads
    ).split("upload_id")
    pooled = _pool_with_cache(cache, valid_fingerprints, tools).unionByName(
        errors, allowMissingColumns=True
    )
    return _prepare_for_storage(pooled, always_scale)


def validate_uploads(
    uploads: DataFrame, collections: DataFrame, tools: Toolkit = DEFAULT_TOOLKIT
) -> DataFrame:
    """Validate uploads in a dry run that reads every page without encoding it or shuffling files.

    Returns one row per upload with `status_code`, `content_bytes` and `page_count` (0 if rejected).
    """
    content_bytes = F.expr("bigint(coalesce(length(content), 0))")
    files = _validate_filenames(
        repartition_scan(uploads).withColumn("content_bytes", content_bytes),
        "content_bytes",
    )
    files = _validate_collections(files, collections, tools).drop(
        "vector_size", "distance"
    )
    single_part_files = pages.split_into_parts(files, F.lit(1))
    return (
        pages.rasterize(
            single_part_files, pages.make_file_parts_source(tools), pages.SIZE_OUTPUT
        )
        .groupBy(*_REQUEST_COLUMNS, "misnamed", "content_bytes")
        .agg(F.min("error").alias("error"), F.max("total_pages").alias("pages"))
        .selectExpr(
            *_REQUEST_COLUMNS,
            "content_bytes",
            "pages",
            f"{_STATUS_CODE_EXPR} AS status_code",
        )
        .withColumn("page_count", F.expr("if(status_code = 200, pages, 0)"))
        .drop("pages")
    )


def build_outcome_report(validation_results: DataFrame) -> DataFrame:
    """Aggregate the output of `validate_uploads` by UTC day, route and status code."""
    day = utc_day("received_at").alias("received_day")
    return validation_results.groupBy(day, "route", "status_code").agg(
        F.count("*").alias("upload_count"),
        F.sum("content_bytes").alias("content_bytes"),
        F.sum("page_count").alias("page_count"),
    )


def _validate_filenames(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Flag uploads with invalid suffixes and null their content before it is transferred or opened."""
    return (
        intake.assign_document_ids(uploads)
        .withColumn("error", intake.get_filename_error())
        .selectExpr(
            *_REQUEST_COLUMNS,
            *extra_columns,
            "error",
            "error IS NOT NULL AS misnamed",
            "route AS file_type",
            "if(error IS NULL, content, NULL) AS content",
        )
    )


def _validate_collections(
    files: DataFrame, collections: DataFrame, tools: Toolkit
) -> DataFrame:
    """Add each collection's `vector_size` and `distance`, and flag encoder or dimension mismatches."""
    settings = collections.to(StructType.fromDDL(SETTINGS_SCHEMA))
    joined = lookup_join(
        files, settings, ["collection_name"], "left", spread_by=["upload_id"]
    )
    with_defaults = joined.fillna(
        {"vector_size": tools.encoder.dimension, "distance": COSINE}
    )
    encoder_name = F.lit(tools.encoder.name)
    encoder_error = F.when(
        F.col("encoder") != encoder_name,
        F.format_string(ENCODER_ERROR, "encoder", encoder_name),
    )
    validated = _flag_dimension_mismatches(
        with_defaults, F.lit(tools.encoder.dimension)
    )
    return validated.withColumn("error", F.coalesce("error", encoder_error)).drop(
        "encoder"
    )


def _flag_dimension_mismatches(df: DataFrame, dimension: Column) -> DataFrame:
    message = F.format_string(DIMENSION_ERROR, "vector_size", dimension)
    dimension_error = F.when(F.col("vector_size") != dimension, message)
    return df.withColumn("error", F.coalesce("error", dimension_error))


def _pool_with_cache(
    cache: EmbeddingCache, fingerprints: Survey, tools: Toolkit
) -> DataFrame:
    means = cache.embed(fingerprints, tools.encoder).withColumn("norm", norm("vector"))
    return materialize(
        means.withColumn("vector", divide_by_norm("vector", F.col("norm"))), "pooled"
    )


def _prepare_for_storage(pooled: DataFrame, always_scale: bool) -> DataFrame:
    unnormalized = F.transform(
        "vector", lambda value: (value * F.col("norm")).cast("float")
    )
    should_normalize = (F.col("distance") == COSINE) | always_scale
    vector = F.when(should_normalize, F.col("vector")).otherwise(unnormalized)
    return _flag_dimension_mismatches(
        pooled.withColumn("vector", vector), F.col("embedding_dimension")
    )


def _read_candidate_responses(store: CollectionStore, uploads: DataFrame) -> DataFrame:
    return (
        get_responses_table(store)
        .read()
        .filter(build_scan_filter(uploads, "upload_id"))
    )


def _filter_unprocessed_uploads(uploads: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop uploads found in `responses`, semi-joining ids first so a large history won't shuffle files."""
    processed = responses.join(
        uploads.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    return lookup_join(
        uploads, processed.select("upload_id"), ["upload_id"], "anti", ["upload_id"]
    )


def _encode_and_store(
    store: CollectionStore,
    uploads: DataFrame,
    tools: Toolkit,
    encode: Callable[[], DataFrame],
    write: Callable[[DataFrame], Commit],
    label: str | None = None,
) -> Commit:
    encoder = tools.encoder

    def prepare_collections() -> bool:
        """Create missing collections and return whether any others may need binding to this encoder."""
        store.ensure(uploads, encoder.dimension, encoder.name)
        claimable = store.unclaimed(uploads).filter(
            F.col("vector_size") == encoder.dimension
        )
        return not claimable.isEmpty()

    with temporary_tables(store.spark):
        with alongside(store.spark, prepare_collections) as can_claim_future:
            encoded = encode()
        valid_pages = pages.drop_failed_documents(
            encoded, encoded.filter("error IS NOT NULL"), "upload_id"
        )
        _, commit, _ = run_with_ordered_commits(
            store.spark,
            lambda: (
                store.claim(valid_pages, encoder.name)
                if can_claim_future.result()
                else None
            ),
            lambda: write(_points(valid_pages)),
            lambda: get_responses_table(store).put(_build_responses(encoded), label),
        )
    return commit


def _points(valid_pages: DataFrame) -> DataFrame:
    point_id = stable_uuid("upload", "upload_id", "page_number")
    column_mapping = {
        "route": "file_type",
        "upload_id": "source_id",
        "received_at": "written_at",
    }
    return valid_pages.withColumn("point_id", point_id).withColumnsRenamed(
        column_mapping
    )


def _build_responses(encoded: DataFrame) -> DataFrame:
    """Build one response per upload. Success responses report the last page's embedding shape."""
    uploads = encoded.groupBy(*_REQUEST_COLUMNS, "misnamed").agg(
        F.min("error").alias("error"),
        F.max("total_pages").alias("total_pages"),
        F.max_by("embedding_dimension", "page_number").alias("embedding_dimension"),
        F.max_by("tokens_per_page", "page_number").alias("tokens_per_page"),
    )
    status = F.expr(_STATUS_CODE_EXPR)
    is_pdf = F.col("route") == "pdf"
    message = (
        F.when(status == 400, F.col("error"))
        .when(
            status == 500,
            F.when(is_pdf, FAILURE_MESSAGES["pdf"]).otherwise(
                FAILURE_MESSAGES["image"]
            ),
        )
        .when(is_pdf, F.format_string(SUCCESS_MESSAGES["pdf"], "total_pages"))
        .otherwise(SUCCESS_MESSAGES["image"])
    )
    success_columns = (
        "document_id",
        "total_pages",
        "embedding_dimension",
        "tokens_per_page",
    )
    return uploads.withColumns(
        {
            "status_code": status,
            "message": message,
            "cause": F.when(status == 500, F.col("error")),
        }
        | {name: F.when(status == 200, F.col(name)) for name in success_columns}
    )
