"""Ingest scans that arrive as separate, unordered page rasters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions.ids import stable_uuid
from foliovec.functions.vectors import l2_normalize
from foliovec.media.encoders import Encoder
from foliovec.operators import pages
from foliovec.operators.reuse import EmbeddingCache, fingerprint_rasters
from foliovec.scaling.ordering import number_rows
from foliovec.scaling.sizes import repartition_scan
from foliovec.storage.collections import DIMENSION_ERROR, CollectionStore
from foliovec.storage.tables import Commit, KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables


def number_pages(rasters: DataFrame) -> DataFrame:
    """Add `page_number` (by `sheet_order`, nulls last, then `raster_id`) and `total_pages`."""
    order_cols = [F.asc_nulls_last("sheet_order"), "raster_id"]
    page_cols = {
        "page_number": F.expr("int(row_number)"),
        "total_pages": F.expr("int(group_size)"),
    }
    numbered = number_rows(rasters, ["scan_id"], order_cols)
    return numbered.withColumns(page_cols).drop("row_number", "group_size")


def refused_scans(store: CollectionStore) -> KeyedTable:
    """Return the quarantine table of rejected scans, each with the error from one of its rasters."""
    return store.keyed_table(
        "refused_scans", "scan_id bigint, error string", ["scan_id"]
    )


def ingest_scans(
    store: CollectionStore,
    collection_name: str,
    rasters: DataFrame,
    encoder: Encoder,
    cache: EmbeddingCache | None = None,
) -> Commit:
    """Upsert each scan as a document keyed by `scan_id`, rejecting the scan if any page fails.

    With a `cache` of mean-pooled embeddings, only cache misses are encoded.
    """
    recorded_encoder = store.require(collection_name, encoder.dimension, encoder.name)
    dimension_error = F.when(
        F.col("embedding_dimension") != encoder.dimension,
        F.format_string(
            DIMENSION_ERROR, F.lit(encoder.dimension), "embedding_dimension"
        ),
    )
    point_cols = {
        "collection_name": F.lit(collection_name),
        "point_id": stable_uuid("raster", "raster_id"),
        "document_id": F.col("scan_id").cast("string"),
        "filename": F.format_string("scan-%d", "scan_id"),
        "file_type": F.lit("image"),
        "source_id": F.col("raster_id"),
    }
    with temporary_tables(store.spark):
        pooled = _embed_and_pool(repartition_scan(rasters), encoder, cache)
        encoded = materialize(
            pooled.withColumn("error", F.coalesce("error", dimension_error)), "encoded"
        )
        rejected = refused_scans(store).put(pages.failures(encoded, "scan_id")).added()
        numbered = number_pages(
            pages.drop_failed_documents(encoded, rejected, "scan_id", page="raster_id")
        )
        points = numbered.withColumns(point_cols)
        if recorded_encoder is None:
            store.claim(points, encoder.name)
        return store.upsert(points, scale=False)


def _embed_and_pool(
    rasters: DataFrame, encoder: Encoder, cache: EmbeddingCache | None
) -> DataFrame:
    if cache is None:
        return pages.embed(rasters, pages.RASTER_SOURCE, encoder, pages.POOLED_OUTPUT)
    return cache.embed(fingerprint_rasters(rasters), encoder).withColumn(
        "vector", l2_normalize("vector")
    )
