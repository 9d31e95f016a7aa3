"""Prune cells of vectors using angular bounding balls.

Each cell lies within a known angle, its radius, of its centroid. By the triangle inequality on the
sphere, no member is closer to a query than the angle to the centroid minus that radius. A cell
whose upper bound on the score is below the query's threshold can be skipped.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import to_rows, normalize_rows
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.tiles import BlockJoin
from foliovec.search.cells import CELL_KEY, CellTree
from foliovec.storage.workspace import materialize

# Scores query rows against the vectors that match them on the given join keys.
SearchFn = Callable[[DataFrame, Sequence[str]], DataFrame]

_INITIAL_PROBES = 2
# Exceeds both the error of a float32 cosine and the rounding step of ranking scores.
_BOUND_TOLERANCE = 2e-5
# Above this fraction of candidate cells, a full scan is cheaper for the query.
_MAX_CANDIDATE_CELL_FRACTION = 1 / 2
_MAX_BOUNDS_PER_BATCH = 1 << 20


def build_cell_assignment_columns() -> dict[str, Column]:
    """Build a routed vector's `cell` and `closeness` (cosine to its centroid, null without one)."""
    return {
        "cell": F.expr("cells[0]"),
        "closeness": F.expr("-nullif(remoteness[0], 0F)"),
    }


def compute_bounding_balls(assignments: DataFrame, tree: CellTree) -> DataFrame:
    """Return each cell's `centroid` and minimum `closeness`, without reading its vectors.

    A cell with a vector of unknown closeness spans the whole sphere.
    """
    min_closeness = F.min(F.expr("nvl(closeness, -1F)")).alias("closeness")
    balls = (
        assignments.groupBy(CELL_KEY)
        .agg(min_closeness)
        .join(tree.centroids(), CELL_KEY, "left")
    )
    return balls.withColumn(
        "centroid", F.coalesce("centroid", F.lit(bytes(4 * tree.size)))
    )


def search_top_k(
    queries: DataFrame, tree: CellTree, balls: DataFrame, rank: SearchFn
) -> DataFrame:
    """Return the same hits as running `rank` on whole collections, reading only candidate cells.

    An initial probe of a query's nearest cells gives a lower bound on its top `depth` scores.
    """
    routed = materialize(
        tree.nearest_cells(queries, ["query_id"], _INITIAL_PROBES), "probes"
    )
    initial_hits = rank(
        routed.select(*queries.columns, F.explode("cells").alias("cell")), CELL_KEY
    )
    aggregates = F.count("*").alias("found"), F.min("score").alias("floor")
    thresholds = initial_hits.groupBy("query_id").agg(*aggregates)
    with_thresholds = routed.select(queries.columns).join(
        thresholds, "query_id", "left"
    )
    with_thresholds = with_thresholds.withColumn(
        "floor", F.expr("if(found = depth, floor, NULL)")
    ).drop("found")
    return search_above_thresholds(with_thresholds, tree, balls, rank)


def search_above_thresholds(
    queries: DataFrame, tree: CellTree, balls: DataFrame, search: SearchFn
) -> DataFrame:
    """Run `search` only on the cells that can reach each query's score threshold (`floor`).

    A query with no threshold, or one that prunes too few cells, scans its whole collection.
    """
    queries = materialize(queries, "floors")
    candidate_cells = _find_candidate_cells(
        queries.filter("floor IS NOT NULL"), balls, tree.size
    )
    candidate_cells = materialize(candidate_cells, "open-cells")
    candidate_counts = candidate_cells.groupBy("query_id").agg(
        F.count("*").alias("open_cells")
    )
    cell_counts = balls.groupBy("collection_name").agg(F.count("*").alias("all_cells"))
    with_counts = queries.join(candidate_counts, "query_id", "left")
    with_counts = lookup_join(
        with_counts, cell_counts, ["collection_name"], "inner", spread_by=["query_id"]
    )
    needs_full_scan = F.isnull("floor") | (
        F.col("open_cells") > _MAX_CANDIDATE_CELL_FRACTION * F.col("all_cells")
    )
    classified = materialize(
        with_counts.select(*queries.columns, needs_full_scan.alias("is_vague")),
        "judged",
    )

    probes = lookup_join(
        candidate_cells,
        classified.filter("NOT is_vague"),
        ["query_id"],
        "inner",
        ["cell"],
    )
    hits = search(materialize(probes, "probes"), CELL_KEY)
    full_scan_queries = classified.filter("is_vague")
    return (
        hits
        if full_scan_queries.isEmpty()
        else hits.unionByName(search(full_scan_queries, ["collection_name"]))
    )


def _find_candidate_cells(queries: DataFrame, balls: DataFrame, size: int) -> DataFrame:
    """Return the (`query_id`, `cell`) pairs whose score upper bound reaches the query's `floor`."""

    def iter_candidate_pairs(
        query_block: pa.Table, cells: pa.Table
    ) -> Iterator[pa.Table]:
        centroids = normalize_rows(to_rows(cells["centroid"], size))
        radii = _cosines_to_angles(
            cells["closeness"].to_numpy().astype(np.float64) - _BOUND_TOLERANCE
        )
        for batch in query_block.to_batches(
            max(1, _MAX_BOUNDS_PER_BATCH // len(cells))
        ):
            centroid_angles = _cosines_to_angles(
                normalize_rows(to_rows(batch["vector"], size)) @ centroids.T
            )
            max_angles = _cosines_to_angles(
                batch["floor"].to_numpy() - _BOUND_TOLERANCE
            )
            rows, columns = np.nonzero(centroid_angles - radii <= max_angles[:, None])
            yield pa.table(
                [batch["query_id"].take(rows), cells["cell"].take(columns)],
                schema.names,
            )

    def kernel(query_block: pa.Table, cells: pa.Table) -> pa.Table:
        return pa.concat_tables(iter_candidate_pairs(query_block, cells))

    schema = StructType.fromDDL("query_id bigint, cell bigint")
    return BlockJoin(kernel, schema, ["collection_name"], ["query_id"], ["cell"]).run(
        queries, balls
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
