"""Tests for incremental token index updates: inserting, replacing and deleting pages."""

import numpy as np
import pytest

from foliovec.search.token_index import TokenIndex
from tests.helpers import make_df, load, plan_nodes, sorted_tuples, values
from tests.test_search import (
    check_late_hits,
    make_query_rows,
    generate_clustered_vectors,
)


def generate_pages(run_ids, seed):
    """Generate two pages of six tokens for each run in `run_ids`."""
    matrices = np.float32(generate_clustered_vectors(12 * len(run_ids), seed)).reshape(
        len(run_ids), 2, 6, 128
    )
    return [
        {"run_id": run_id, "page_number": page_number, "embeddings": matrix}
        for run_id, run_matrices in zip(run_ids, matrices.tolist(), strict=True)
        for page_number, matrix in enumerate(run_matrices, 1)
    ]


def test_retried_update_applies_once_without_rewriting_files(
    spark, tmp_path, monkeypatch
):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    old_pages = generate_pages(range(200), seed=1)
    new_pages = generate_pages(range(190, 260), seed=2)
    index = TokenIndex.build(make_df(spark, "page_matrices", old_pages), str(tmp_path))
    initial_mtimes = get_file_mtimes()
    added_df = make_df(spark, "page_matrices", new_pages + new_pages[:3])
    removed_df = make_df(spark, "run_id bigint", [(n,) for n in [*range(50), 7, 999]])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TokenIndex, "_posted", lambda *args: 1 / 0)
        index.update(added_df, removed_df, "monday")
    for _ in range(2):
        TokenIndex(spark, str(tmp_path)).update(added_df, removed_df, "monday")

    active_pages = [
        page for page in old_pages if 50 <= page["run_id"] < 190
    ] + new_pages
    expected = [(*key, 6) for key in values(active_pages, "run_id", "page_number")]
    assert (
        sorted_tuples(index.postings.groupBy("run_id", "page_number").count())
        == expected
    )
    assert sorted_tuples(index.matrices.drop("embeddings")) == expected
    assert initial_mtimes.items() <= get_file_mtimes().items()

    # Query with tokens from deleted and replaced pages, so any stale postings would rank highest.
    queries = make_query_rows(
        [
            page["embeddings"][0]
            for page in old_pages[:4] + old_pages[-4:] + new_pages[::20]
        ]
    )
    queries_df = make_df(spark, "search_queries", queries)
    check_late_hits(index.search(queries_df, shortlist=40), active_pages, queries)
    assert min(values(index.shortlists(queries_df, 10, 4), "run_id")) >= 50


def test_shuffled_hits_stay_bounded_when_probing_many_cells(spark, tmp_path):
    session = spark.newSession()
    pages_df = make_df(session, "page_matrices", generate_pages(range(300), seed=1))
    index = TokenIndex.build(pages_df, str(tmp_path))
    queries_df = make_df(
        session,
        "search_queries",
        make_query_rows(generate_clustered_vectors(20, seed=3)),
    )
    # The query tokens fit under this broadcast threshold, but not if replicated per probed cell.
    session.conf.set("spark.foliovec.broadcastBytes", "100000")
    candidates_df = index.shortlists(queries_df, 5, 28).select(
        "query_id", "run_id", "page_number"
    )
    candidate_rows = sorted(map(tuple, candidates_df.collect()))
    assert len(candidate_rows) == 20 * 5
    shuffles = (
        node for node in plan_nodes(candidates_df) if node.nodeName() == "Exchange"
    )
    hit_shuffle_metrics = (
        node.metrics() for node in shuffles if "score" in node.schema().toDDL()
    )
    max_records = 20 * 5 * min(session.sparkContext.defaultParallelism, 28)
    assert (
        max(
            metrics.apply("shuffleRecordsWritten").value()
            for metrics in hit_shuffle_metrics
        )
        <= max_records
    )

    session.conf.set("spark.foliovec.broadcastBytes", "-1")
    assert (
        sorted_tuples(index.shortlists(queries_df, 5, 28).select(candidates_df.columns))
        == candidate_rows
    )
