"""Approximate k-nearest-neighbour self-join that finds similar pages in other documents.

Each page is compared only with the pages in a few nearby cells, so the cost is linear rather than
quadratic in the collection size. The probe count is calibrated by computing exact neighbours for a
few hundred sampled pages and widening the search until it reaches the target recall. A page is
shuffled once per region of sibling cells, regardless of how many of those cells it probes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.ordering import top_k_per_group
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import POINT_KEY, VECTOR_SIZE
from foliovec.search.cells import MAX_CHILDREN, CellTree
from foliovec.search.cosine import cosine_scorer
from foliovec.search.probing import CellRanking
from foliovec.search.ranking import Ranking, Scorer, rank_by_score
from foliovec.search.vector_index import pack_searchable_points
from foliovec.storage.workspace import ZSTD_OPTIONS, materialize, temporary_folder

_CALIBRATION_PAGES = 500
_INITIAL_PROBES = 16


def find_similar_pages(
    points: DataFrame,
    depth: int = 5,
    target_recall: float = 0.95,
    size: int = VECTOR_SIZE,
    fanout: int = MAX_CHILDREN,
) -> DataFrame:
    """Return up to `depth` neighbours per point within its collection, with exact cosine scores.

    Recall against exact search is roughly `target_recall` or higher. A point with a null document
    id is treated as a separate document.
    """
    document_hash = F.expr(
        "if(document_id IS NULL, xxhash64(0, point_id), xxhash64(1, document_id))"
    )
    packed_points = pack_searchable_points(
        repartition_scan(points), "document_id", size=size
    ).select(
        *POINT_KEY, "vector", document_hash.alias("owner"), F.lit(depth).alias("depth")
    )
    vectors = materialize(packed_points, "vectors", ZSTD_OPTIONS)
    with alongside(
        points.sparkSession, _sample_exact_neighbours, vectors, size
    ) as ground_truth_future:
        tree = CellTree.train(
            vectors, temporary_folder(points.sparkSession, "cells"), size, fanout
        )
    num_probes, margin = _calibrate_probes(
        vectors, tree, ground_truth_future.result(), target_recall
    )
    distances = F.col("remoteness")
    probed_cells = F.filter("cells", lambda _, i: distances[i] - distances[0] <= margin)
    routed = _route_to_cells(vectors, tree, num_probes).select(
        *vectors.columns, probed_cells.alias("cells")
    )
    queries = materialize(routed, "routed", ZSTD_OPTIONS)

    assigned = queries.select(*vectors.columns, F.col("cells")[0].alias("cell"))
    candidates = _as_neighbours(_cap_duplicate_vectors(assigned, depth))
    hits = CellRanking(
        _cross_document_scorer(size),
        item=["neighbor_id"],
        query=POINT_KEY,
        on=["collection_name"],
        merged_by="score",
        cells_per_region=tree.cells_per_region,
    ).by_region(candidates, queries)
    # Spark sorts much faster when the leading key column has high cardinality.
    top_hits = rank_by_score(
        hits, ["point_id", "collection_name"], ["neighbor_id"], depth
    )
    return top_hits.select(*POINT_KEY, "hit_rank", "neighbor_id", "score")


def _sample_exact_neighbours(vectors: DataFrame, size: int) -> DataFrame:
    """Compute the exact neighbours of a few hundred sampled pages in a single pass."""
    sample = vectors.filter(
        F.pmod(F.xxhash64(*POINT_KEY), max(vectors.count(), 1)) < _CALIBRATION_PAGES
    )
    exact_ranking = Ranking(
        _cross_document_scorer(size), ["neighbor_id"], POINT_KEY, ["collection_name"]
    )
    return materialize(exact_ranking.search(_as_neighbours(vectors), sample), "trial")


def _route_to_cells(vectors: DataFrame, tree: CellTree, num_probes: int) -> DataFrame:
    return tree.nearest_cells(vectors, POINT_KEY, num_probes, beam=num_probes // 2)


def _calibrate_probes(
    vectors: DataFrame, tree: CellTree, ground_truth: DataFrame, target_recall: float
) -> tuple[int, float]:
    """Return the probe count and distance margin that reach `target_recall` on the sample.

    The margin limits how much farther a probed cell may be than the nearest one. A page far from
    any cell boundary probes only its own cell, while a page near several boundaries probes many.
    """
    gap = """coalesce(get(remoteness, int(array_position(cells, home)) - 1) - remoteness[0],
                      float('inf'))"""
    sample_keys = ground_truth.selectExpr(
        "collection_name", "explode(array(point_id, neighbor_id)) AS point_id"
    )
    sample_vectors = lookup_join(
        vectors, sample_keys.distinct(), POINT_KEY, "left_semi", ["point_id"]
    )
    sample_vectors = materialize(sample_vectors, "involved")
    num_probes = _INITIAL_PROBES
    while True:
        routed = materialize(
            _route_to_cells(sample_vectors, tree, num_probes), "routed"
        )
        neighbour_cells = _as_neighbours(
            routed.selectExpr(*POINT_KEY, "cells[0] AS home")
        )
        truth_with_cells = ground_truth.join(
            neighbour_cells, ["collection_name", "neighbor_id"]
        )
        pairs = lookup_join(
            routed, truth_with_cells, POINT_KEY, "inner", spread_by=["point_id"]
        )
        margin = (
            pairs.agg(F.percentile_approx(F.expr(gap), target_recall)).first()[0] or 0.0
        )
        if math.isfinite(margin):
            return num_probes, margin
        num_probes *= 4


def _cap_duplicate_vectors(points: DataFrame, depth: int) -> DataFrame:
    """Cap points with identical vectors, keeping enough for any page to find `depth` neighbours.

    Keeping `depth` per document and twice that overall leaves enough after excluding any one
    document. Top scores are unchanged, and a hot vector, such as a blank page that makes up a third
    of a collection, costs no more than any other.
    """
    dedup_key = ["copy", "collection_name"]
    hashed = points.withColumn("copy", F.xxhash64("vector"))
    counts = hashed.groupBy(dedup_key).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > 2 * depth).drop("count"), "crowded"
    )
    cold_rows, hot_rows = (
        lookup_join(hashed, hot_keys, dedup_key, how, spread_by=["point_id"])
        for how in ("anti", "semi")
    )
    per_document = top_k_per_group(
        hot_rows, [*dedup_key, "vector", "owner"], ["point_id"], depth
    )
    capped = top_k_per_group(
        per_document, [*dedup_key, "vector"], ["point_id"], 2 * depth
    )
    return cold_rows.unionByName(materialize(capped.drop("place"), "copies")).drop(
        "copy"
    )


def _as_neighbours(vectors: DataFrame) -> DataFrame:
    return vectors.withColumnRenamed("point_id", "neighbor_id").drop("depth")


def _cross_document_scorer(size: int) -> Scorer:
    def prepare(candidates: pa.Table):
        score_fn = cosine_scorer(size)(candidates)
        document_hashes = candidates["owner"].to_numpy()

        def score(pages: pa.Table) -> np.ndarray:
            scores = score_fn(pages)
            scores[pages["owner"].to_numpy()[:, None] == document_hashes] = -np.inf
            return scores

        return score

    return prepare
