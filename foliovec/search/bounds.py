"""Exact nearest-page search for large query batches, without scoring every pair.

Points are clustered into temporary cells, and each query skips the cells that `balls` prunes.
A stored `VectorIndex` does the same within one collection, and also benefits small query batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.sizes import limit, repartition_scan
from foliovec.schemas import POINT_KEY, VECTOR_SIZE
from foliovec.search import balls, cosine
from foliovec.search.cells import CellTree
from foliovec.search.cosine import DEFAULT_DEPTH
from foliovec.search.ranking import Ranking
from foliovec.search.vector_index import pack_searchable_points
from foliovec.storage.workspace import materialize, temporary_folder

# Clustering the points costs as much as a full scan for a few thousand queries, which occupy this
# fraction of the broadcast limit.
_FULL_SCAN_QUERY_RATIO = 1 / 16
_RESULT_COLUMNS = ["document_id", "page_number"]


def nearest_pages(
    points: DataFrame,
    queries: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the same hits as `cosine.nearest_pages`, pruning cells if there are many queries."""
    max_full_scan_queries = (
        _FULL_SCAN_QUERY_RATIO
        * limit(points.sparkSession, "broadcastBytes")
        / (8 * size)
    )
    search = (
        cosine.nearest_pages
        if queries.count() <= max_full_scan_queries
        else within_bounds
    )
    return search(points, queries, depth, size)


def within_bounds(
    points: DataFrame,
    queries: DataFrame,
    depth: int = DEFAULT_DEPTH,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Search only the cells that can contain one of each query's top hits."""
    vectors = pack_searchable_points(
        repartition_scan(points), *_RESULT_COLUMNS, size=size
    )
    # The tree clusters each collection separately, so merge all points into one unnamed collection.
    merged = vectors.withColumns(
        {"point_id": F.struct(POINT_KEY), "collection_name": F.lit("")}
    )
    merged = materialize(merged, "vectors")
    tree = CellTree.train(merged, temporary_folder(points.sparkSession, "cells"), size)
    routed = tree.nearest_cells(merged, POINT_KEY, probes=1)
    assignments = routed.withColumns(balls.build_cell_assignment_columns()).drop(
        "cells", "remoteness"
    )
    assignments = materialize(assignments, "filed")
    candidates = assignments.select("point_id.*", "vector", *_RESULT_COLUMNS, "cell")

    def rank(query_rows: DataFrame, on: Sequence[str]) -> DataFrame:
        join_keys = [name for name in on if name != "collection_name"]
        ranking = Ranking(
            cosine.cosine_scorer(size), POINT_KEY, on=join_keys, carry=_RESULT_COLUMNS
        )
        return ranking.search(candidates, query_rows)

    pooled_queries = cosine.query_vectors(
        queries, F.lit(depth).alias("depth"), size=size
    )
    pooled_queries = materialize(
        pooled_queries.withColumn("collection_name", F.lit("")), "asked"
    )
    return balls.search_top_k(
        pooled_queries,
        tree,
        materialize(balls.compute_bounding_balls(assignments, tree), "balls"),
        rank,
    )
