"""Approximate search compared with brute force, and exact search on hand-checked cases."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foliovec.functions.arrays import from_matrices, to_rows, normalize_rows
from foliovec.plans import reports, sql
from foliovec.plans import search as jobs
from foliovec.search import cosine, tokens
from foliovec.search.neighbours import find_similar_pages
from foliovec.search.token_index import TokenIndex
from foliovec.search.vector_index import VectorIndex
from tests.brute_force import as_matrix, normalized_mean_token
from tests.helpers import (
    append_table_file,
    make_df,
    load,
    physical_plan,
    plan_nodes,
    collect_rows,
    shuffle_row_counts,
    values,
)


def assert_close_to_exact(
    hits, exact_scores, query_key, item_key, top_k, all_places=True
):
    """Assert that hits are correctly scored and ranked, with at least 90% recall.

    `exact_scores` maps each query to the exact score of each of its candidates.
    """
    hits_by_query = defaultdict(list)
    for hit in sorted(collect_rows(hits), key=lambda hit: hit["hit_rank"]):
        hits_by_query[tuple(hit[name] for name in query_key)].append(hit)
    assert set(hits_by_query) <= set(exact_scores)
    num_correct = num_expected = 0
    for key, scores in exact_scores.items():
        k = top_k[key] if isinstance(top_k, dict) else top_k
        top_scores = sorted(scores.values(), reverse=True)[:k]
        items = [tuple(hit[name] for name in item_key) for hit in hits_by_query[key]]
        actual_scores = [hit["score"] for hit in hits_by_query[key]]
        assert len(set(items)) == len(items) <= len(top_scores)
        assert len(items) == len(top_scores) or not all_places
        assert [hit["hit_rank"] for hit in hits_by_query[key]] == list(
            range(1, len(items) + 1)
        )
        assert actual_scores == sorted(actual_scores, reverse=True)
        assert actual_scores == pytest.approx(
            [scores[item] for item in items], abs=1e-9
        )
        num_correct += sum(score >= top_scores[-1] - 1e-6 for score in actual_scores)
        num_expected += len(top_scores)
    assert num_expected and num_correct >= 0.9 * num_expected


def group_by_collection(points):
    collections = defaultdict(list)
    for point in points:
        if (vector := normalized_mean_token([point["vector"]])) is not None:
            collections[point["collection_name"]].append((point, vector))
    return collections


def check_cosine_hits(hits, points, queries):
    collections = group_by_collection(points)
    exact_scores = {
        (query["query_id"],): {
            (point["point_id"],): query_vector @ vector
            for point, vector in collections[query["collection_name"]]
        }
        for query in queries
        if (query_vector := normalized_mean_token(query["embeddings"])) is not None
    }
    assert_close_to_exact(hits, exact_scores, ["query_id"], ["point_id"], 10)


def check_neighbours(hits, points):
    exact_scores = {}
    for name, members in group_by_collection(points).items():
        vectors = np.array([vector for _, vector in members])
        for (point, _), scores in zip(
            members, (vectors @ vectors.T).tolist(), strict=True
        ):
            doc_id = point["document_id"]
            exact_scores[name, point["point_id"]] = {
                (other["point_id"],): score
                for (other, _), score in zip(members, scores, strict=True)
                if other is not point
                and (doc_id is None or other["document_id"] != doc_id)
            }
    key = ["collection_name", "point_id"]
    assert_close_to_exact(hits, exact_scores, key, ["neighbor_id"], 5, all_places=False)


def check_late_hits(hits, pages, queries):
    matrices = {
        (page["run_id"], page["page_number"]): matrix
        for page in pages
        if (matrix := as_matrix(page["embeddings"], 128)) is not None
    }
    exact_scores = {
        (query["query_id"],): {
            key: (query_matrix @ m.T).max(axis=1).sum() for key, m in matrices.items()
        }
        for query in queries
        if (query_matrix := as_matrix(query["embeddings"], 128)) is not None
    }
    assert_close_to_exact(
        hits, exact_scores, ["query_id"], ["run_id", "page_number"], 10
    )


def test_undersized_shortlist_is_expanded(spark, tmp_path):
    rng = np.random.default_rng(0)
    noise = np.float32(rng.normal(size=(500, 4, 128))).tolist()
    pages = [
        {"run_id": n, "page_number": 1, "embeddings": m} for n, m in enumerate(noise)
    ]
    queries = make_query_rows(rng.normal(size=(20, 128)))
    TokenIndex.build(make_df(spark, "page_matrices", pages), str(tmp_path))
    index = TokenIndex(spark, str(tmp_path))
    hits = index.search(make_df(spark, "search_queries", queries), shortlist=20)
    check_late_hits(hits, pages, queries)


def points_of(vectors, collection="main", document=str):
    common_fields = {"collection_name": collection}
    return [
        common_fields
        | {"point_id": f"p{n}", "vector": vector, "document_id": document(n)}
        for n, vector in enumerate(np.float32(vectors).tolist())
    ]


def make_query_rows(vectors, collection="main"):
    return [
        {"query_id": n, "collection_name": collection, "embeddings": [vector]}
        for n, vector in enumerate(np.float32(vectors).tolist())
    ]


def generate_clustered_vectors(count, seed):
    centroids = np.random.default_rng(0).normal(size=(40, 128))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(40, size=count)] + 0.5 * rng.normal(size=(count, 128))


def test_multi_level_index_can_be_reopened_updated_and_searched(spark, tmp_path):
    points = points_of(generate_clustered_vectors(3000, seed=1))
    VectorIndex.build(make_df(spark, "points", points), str(tmp_path), fanout=4)
    index = VectorIndex(spark, str(tmp_path))
    assert len(index.tree.levels) == 3

    new_points = points_of(generate_clustered_vectors(30, seed=2), "new")
    index.update(
        add=make_df(spark, "points", new_points),
        remove=make_df(spark, "points", points[:500]),
    )
    queries = make_query_rows(generate_clustered_vectors(40, seed=3))
    queries[0]["collection_name"] = "new"
    hits = index.search(make_df(spark, "search_queries", queries))
    check_cosine_hits(hits, points[500:] + new_points, queries)


def test_search_returns_full_top_k_when_probed_cells_are_empty(spark, tmp_path):
    points = points_of(generate_clustered_vectors(1500, seed=1))
    index = VectorIndex.build(make_df(spark, "points", points), str(tmp_path))
    index.update(
        add=make_df(spark, "points", []), remove=make_df(spark, "points", points[12:])
    )
    queries = make_query_rows(generate_clustered_vectors(5, seed=3))
    hits = index.search(make_df(spark, "search_queries", queries), probes=1)
    check_cosine_hits(hits, points[:12], queries)


def test_index_search_widens_for_unclustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = points_of(rng.normal(size=(3000, 128)))
    queries = make_query_rows(rng.normal(size=(20, 128)))
    index = VectorIndex.build(make_df(spark, "points", points), str(tmp_path))
    check_cosine_hits(
        index.search(make_df(spark, "search_queries", queries)), points, queries
    )


def test_neighbour_search_widens_for_unclustered_vectors(spark):
    points = points_of(np.random.default_rng(0).normal(size=(1200, 128)))
    check_neighbours(find_similar_pages(make_df(spark, "points", points)), points)


def test_neighbour_search_handles_duplicate_vectors_and_document_skew(spark):
    vectors = generate_clustered_vectors(1500, seed=1)
    vectors[::3] = 1
    points = points_of(
        vectors, document=lambda n: "inbox" if n < 1400 and n % 2 else str(n // 4)
    )
    check_neighbours(
        find_similar_pages(make_df(spark, "points", points), fanout=6), points
    )


def test_late_interaction_score_matches_hand_computed_value(spark):
    page = {"run_id": 1, "page_number": 1, "embeddings": [[1.0, 2.0], [3.0, 6.0]]}
    query = {"query_id": 1, "embeddings": [[1.0, 0.0], [0.0, 1.0]]}
    pages = make_df(spark, "page_matrices", [page] * 2)
    queries = make_df(spark, "search_queries", [query])
    assert values(tokens.find_top_pages(pages, queries, size=2), "score") == [9]


def test_scores_tied_to_six_decimals_are_ordered_by_id(spark):
    points = make_df(
        spark, "points", points_of([[1, 0.01], [1, 0.0005], [5, 0], [1, 0.0002]])
    )
    queries = make_df(spark, "search_queries", make_query_rows([[1, 0]]))
    hits = cosine.nearest_pages(points.coalesce(1), queries, depth=2, size=2)
    assert values(hits, "hit_rank", "point_id") == [(1, "p1"), (2, "p2")]


@pytest.mark.usefixtures("as_if_large")
def test_queries_above_broadcast_threshold_use_block_join(spark, awkward_dir):
    plan = physical_plan(jobs.knn_join(spark, awkward_dir))
    assert "FlatMapCoGroupsInArrow" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_scan_returns_only_probed_cells_for_large_probe_set(spark, tmp_path):
    points = points_of(generate_clustered_vectors(600, seed=1)) + points_of(
        generate_clustered_vectors(600, 2), "other"
    )
    index = VectorIndex.build(make_df(spark, "points", points), str(tmp_path))
    probes_df = spark.range(0, 6000, 2).selectExpr(
        "id AS cell", "'main' AS collection_name"
    )
    expected = index.entries.read().filter("cell % 2 = 0 AND collection_name = 'main'")
    key = "collection_name", "point_id"
    assert values(index.entries_of(probes_df), *key) == values(expected, *key) != []


def test_centroid_is_normalized_mean_of_unit_vectors(spark, tmp_path):
    vectors = np.float32(generate_clustered_vectors(64, seed=1))
    index = VectorIndex.build(
        make_df(spark, "points", points_of(vectors)), str(tmp_path)
    )
    (centroid,) = to_rows(index.tree.levels[0].toArrow()["centroids"], 128)
    assert centroid == pytest.approx(
        normalized_mean_token(normalize_rows(vectors)), abs=1e-6
    )


def test_token_index_reranks_small_fraction_of_full_size_pages(
    spark, tmp_path, monkeypatch
):
    def sample_tokens(topic, count):
        noisy = vocab[topic, rng.integers(24, size=count)] + 0.5 * rng.normal(
            size=(count, 16)
        )
        return np.float32(normalize_rows(noisy))

    def spy_score_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return tokens.score_pairs(pairs, *args)

    rng, pair_counts = np.random.default_rng(0), []
    vocab = rng.normal(size=(20, 24, 16))
    matrices = [sample_tokens(n % 20, 1024) for n in range(400)]
    query_matrices = [sample_tokens(n, 12) for n in range(8)]
    pages = {"run_id": range(400), "embeddings": from_matrices(matrices)}
    pages = spark.createDataFrame(pa.table(pages)).selectExpr("*", "1 AS page_number")
    queries = pa.table(
        {"query_id": range(8), "embeddings": from_matrices(query_matrices)}
    )
    index = TokenIndex.build(pages, str(tmp_path), size=16)
    monkeypatch.setattr("foliovec.search.token_index.score_pairs", spy_score_pairs)
    monkeypatch.delattr(TokenIndex, "_exact")
    hits = index.search(spark.createDataFrame(queries))
    exact_scores = {
        (q,): {
            (n, 1): (np.float64(query) @ m.T).max(axis=1).sum()
            for n, m in enumerate(matrices)
        }
        for q, query in enumerate(query_matrices)
    }
    assert_close_to_exact(
        hits, exact_scores, ["query_id"], ["run_id", "page_number"], 10
    )
    assert sum(pair_counts) <= len(query_matrices) * len(matrices) / 4


def test_shortlisted_matrices_are_scored_without_shuffle(spark, tmp_path, monkeypatch):
    def spy_score_pairs(*args):
        scored = tokens.score_pairs(*args)
        node_names.extend(node.nodeName() for node in plan_nodes(scored))
        return scored

    node_names = []
    matrices = (
        np.float32(generate_clustered_vectors(1200, seed=1))
        .reshape(-1, 4, 128)
        .tolist()
    )
    pages = [
        {"run_id": n, "page_number": 1, "embeddings": m} for n, m in enumerate(matrices)
    ]
    queries = make_query_rows(generate_clustered_vectors(5, seed=2))
    index = TokenIndex.build(make_df(spark, "page_matrices", pages), str(tmp_path))
    monkeypatch.setattr("foliovec.search.token_index.score_pairs", spy_score_pairs)
    check_late_hits(
        index.search(make_df(spark, "search_queries", queries)), pages, queries
    )
    assert node_names and "Exchange" not in node_names


def test_task_shuffles_only_top_k_hits_regardless_of_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    points = points_of(generate_clustered_vectors(400, seed=1))
    queries = make_query_rows(generate_clustered_vectors(5, 2))
    points_df = make_df(session, "points", points).coalesce(2)
    hits = cosine.nearest_pages(points_df, make_df(session, "search_queries", queries))
    check_cosine_hits([hit.asDict() for hit in hits.collect()], points, queries)
    assert max(shuffle_row_counts(hits)) <= 2 * len(queries) * 10


@pytest.mark.parametrize(
    "job", [jobs.cosine_topk, jobs.search_documents, reports.match_payload]
)
def test_collection_filter_is_pushed_down_to_scan(spark, sample_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "9999")
    plan = physical_plan(job(session, sample_dir))
    scans = [line for line in plan.splitlines() if "/points." in line]
    assert scans and all("In(collection_name" in scan for scan in scans)


def test_text_search_matches_rare_filename_term(spark, tmp_path):
    points = points_of(np.random.default_rng(0).normal(size=(200, 128)))
    for i, point in enumerate(points):
        point["filename"] = "Öl-Preis.pdf" if i == 77 else f"report_{i // 2}.pdf"
    append_table_file(tmp_path, "points", points)
    append_table_file(tmp_path, "page_matrices", [])
    hits = jobs.search_by_text(
        spark, str(tmp_path), ["Wo steht der ÖL preis?", "unknown", ""]
    )
    assert values(hits.filter("hit_rank = 1"), "query_id", "document_id") == [(0, "77")]
