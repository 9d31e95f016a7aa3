"""Tests for the data a vector index search broadcasts to Python workers."""

import numpy as np

from foliovec.search.vector_index import VectorIndex
from tests.helpers import make_df
from tests.test_search import check_cosine_hits, points_of, make_query_rows


def test_expanding_search_broadcasts_each_query_once(spark, tmp_path, monkeypatch):
    def broadcast_spy(table):
        row_counts.append(len(table))
        return original_broadcast(table)

    rng = np.random.default_rng(0)
    row_counts = []
    original_broadcast = spark.sparkContext.broadcast
    points = points_of(rng.normal(size=(900, 128)))
    queries = make_query_rows(rng.normal(size=(9, 128)))
    index = VectorIndex.build(make_df(spark, "points", points), str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    hits_df = index.saved_searches(make_df(spark, "search_queries", queries))
    check_cosine_hits(hits_df, points, queries)
    assert max(row_counts) == len(queries)
