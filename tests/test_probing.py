"""Multi-level tree traversal and multi-cell probing without shuffling a vector once per cell."""

import numpy as np
import pytest

from foliovec.schemas import POINT_KEY
from foliovec.search.cells import CellTree
from foliovec.search.neighbours import find_similar_pages
from foliovec.search.vector_index import pack_searchable_points
from foliovec.storage.workspace import materialize
from tests.helpers import index_by_key, make_df, plan_nodes, shuffle_row_counts, values
from tests.test_search import check_neighbours, points_of, generate_clustered_vectors


def test_single_pass_tree_traversal_matches_level_by_level_traversal(spark, tmp_path):
    def run_traversals():
        described = tree.describe(
            vectors, POINT_KEY, "x float", lambda _, centroids: [centroids[:, 0]]
        )
        return tree.nearest_cells(vectors, POINT_KEY, 6, beam=3), described

    session = spark.newSession()
    points = make_df(
        session, "points", points_of(generate_clustered_vectors(1200, seed=1))
    )
    vectors = materialize(pack_searchable_points(points.coalesce(2)), "vectors")
    tree = CellTree.train(vectors, str(tmp_path), 128, fanout=5)
    assert len(tree.levels) == 2
    routed, described = run_traversals()
    for result in (routed, described):
        node_names = [node.nodeName() for node in plan_nodes(result)]
        assert node_names.count("MapInArrow") == 1 and "Exchange" not in node_names

    session.conf.set("spark.foliovec.broadcastBytes", "-1")
    routed_by_level, described_by_level = run_traversals()
    assert index_by_key(described, "point_id") == index_by_key(
        described_by_level, "point_id"
    )
    assert values(routed, "point_id", "cells") == values(
        routed_by_level, "point_id", "cells"
    )


def test_page_is_shuffled_once_per_region_regardless_of_probe_count(spark):
    points = points_of(np.random.default_rng(0).normal(size=(1200, 128)))
    hits = find_similar_pages(make_df(spark, "points", points).coalesce(2), fanout=5)
    check_neighbours([hit.asDict() for hit in hits.collect()], points)
    hit_count, *vector_counts = shuffle_row_counts(hits)
    assert sum(vector_counts) <= (1 + 5) * len(points)
    assert hit_count <= 5 * 5 * len(points)


@pytest.mark.usefixtures("as_if_large")
def test_oversized_region_is_split_into_tiles(spark):
    points = points_of(generate_clustered_vectors(600, seed=1))
    check_neighbours(
        find_similar_pages(make_df(spark, "points", points).coalesce(2), fanout=4),
        points,
    )
