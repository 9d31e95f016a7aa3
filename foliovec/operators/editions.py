"""Deduplicate and group files that were ingested more than once, under the same or different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions.vectors import fingerprint, is_finite, is_nonzero
from foliovec.scaling.components import connected_components
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.ordering import top_k_per_group
from foliovec.schemas import DOCUMENT_KEY

# A page shared by more documents than this (e.g. a blank page) does not imply they are related.
COMMON_PAGE_THRESHOLD = 20

# Node ids are unique across collections and sort in document id order within a collection.
_NODE_PREFIX_EXPR = "concat(length(collection_name), ':', collection_name)"


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by page and vector, keeping the smallest point id.

    `copies_removed` counts the dropped duplicates. Points with a null document id, file name or
    page number are never treated as duplicates.
    """
    page_key = [*DOCUMENT_KEY, "filename", "page_number"]
    has_null_key = "document_id IS NULL OR filename IS NULL OR page_number IS NULL"
    value_struct = F.struct(*(name for name in points.columns if name not in page_key))
    return (
        points.groupBy(
            *page_key,
            fingerprint("vector").alias("content"),
            F.expr(f"if({has_null_key}, point_id, NULL) AS alone"),
        )
        .agg(
            F.min_by(value_struct, "point_id").alias("kept"),
            (F.count("*") - 1).alias("copies_removed"),
        )
        .select(*page_key, "kept.*", "copies_removed")
    )


def group_document_versions(
    points: DataFrame, common: int = COMMON_PAGE_THRESHOLD
) -> DataFrame:
    """Group documents into families, the connected components of the shared-page graph.

    `family_id` is the family's smallest document id and `family_size` is its document count.
    """
    node_points = points.filter("document_id IS NOT NULL").withColumn(
        "node", F.expr(f"concat({_NODE_PREFIX_EXPR}, document_id)")
    )
    components = connected_components(_build_shared_page_edges(node_points, common))
    families = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    node_families = lookup_join(
        components, families, ["component"], "inner", spread_by=["node"]
    )
    documents = node_points.select(*DOCUMENT_KEY, "node").distinct()
    return documents.join(node_families, "node", "left").selectExpr(
        *DOCUMENT_KEY,
        f"coalesce(substr(first, length({_NODE_PREFIX_EXPR}) + 1), document_id) AS family_id",
        "coalesce(size, 1) AS family_size",
    )


def _build_shared_page_edges(points: DataFrame, common: int) -> DataFrame:
    """Build edges between documents that share a page found in at most `common` documents.

    Each document links to the page's smallest node, forming a star graph instead of all pairs.
    """
    content_key = ["collection_name", "content"]
    valid_points = points.filter(is_finite("vector") & is_nonzero("vector"))
    page_nodes = valid_points.select(
        "collection_name", fingerprint("vector").alias("content"), "node"
    )
    # Keeping one document more than the threshold is enough to detect a common page.
    shared_pages = (
        top_k_per_group(page_nodes.distinct(), content_key, ["node"], common + 1)
        .groupBy(content_key)
        .agg(F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes").between(2, common))
    )
    return shared_pages.select(
        F.array_min("nodes").alias("left"), F.explode("nodes").alias("right")
    )
