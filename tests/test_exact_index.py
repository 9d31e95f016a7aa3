"""Test that a persisted index returns exact results while pruning cells by their bounds."""

import numpy as np
import pytest

from foliovec.search import cosine
from foliovec.search.vector_index import VectorIndex
from tests.brute_force import normalized_mean_token
from tests.helpers import assert_same_rows, make_df, collect_rows, scanned
from tests.test_search import points_of, make_query_rows, generate_clustered_vectors


def reference_matches(points, queries, threshold):
    point_vectors = [
        (point, normalized_mean_token([point["vector"]]))
        for point in collect_rows(points)
    ]
    for query in collect_rows(queries):
        query_vector = normalized_mean_token(query["embeddings"])
        for point, vector in point_vectors:
            score = float(query_vector @ vector)
            meets_threshold = round(score, 6) >= threshold
            if meets_threshold and point["collection_name"] == query["collection_name"]:
                yield {
                    "query_id": query["query_id"],
                    "point_id": point["point_id"],
                    "score": score,
                }


@pytest.fixture
def lookups(monkeypatch):
    """Capture the DataFrames returned by `VectorIndex.entries_of`."""

    def record_lookup(index, requested):
        captured_dfs.append(original_entries_of(index, requested))
        return captured_dfs[-1]

    captured_dfs = []
    original_entries_of = VectorIndex.entries_of
    monkeypatch.setattr(VectorIndex, "entries_of", record_lookup)
    return captured_dfs


def test_exact_search_scans_small_fraction_of_entries(spark, tmp_path, lookups):
    vectors = generate_clustered_vectors(8000, seed=1)
    points = make_df(spark, "points", points_of(vectors))
    queries = make_df(spark, "search_queries", make_query_rows(vectors[:1]))
    index = VectorIndex.build(points, str(tmp_path))
    hits = index.saved_searches(queries, exact=True)
    assert_same_rows(hits, cosine.saved_searches(points, queries))
    assert 0 < sum(scanned(df)["numOutputRows"] for df in lookups) < len(vectors) / 4


def test_bounds_stay_valid_after_outliers_deletes_and_new_collections(spark, tmp_path):
    vectors = generate_clustered_vectors(1500, seed=1)
    outliers = np.random.default_rng(3).normal(size=(6, 128))
    initial = make_df(spark, "points", points_of(vectors))
    index = VectorIndex.build(initial, str(tmp_path), fanout=6)
    index.balls()

    upserts = make_df(
        spark, "points", points_of(outliers) + points_of(outliers, "unseen")
    )
    index.update(add=upserts, remove=upserts)
    points = initial.join(
        upserts, ["collection_name", "point_id"], "left_anti"
    ).unionByName(upserts)
    queries = make_df(
        spark, "search_queries", make_query_rows(np.vstack([outliers, vectors[:9]]))
    )
    unseen_queries = queries.replace(queries.first().collection_name, "unseen")
    queries = queries.union(
        unseen_queries.withColumn("query_id", unseen_queries.query_id + 100)
    )
    hits = index.saved_searches(queries, exact=True)
    assert_same_rows(hits, cosine.saved_searches(points, queries))
    assert_same_rows(
        index.matches(queries, 0.9), reference_matches(points, queries, 0.9)
    )
