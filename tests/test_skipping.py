"""Data skipping for small updates and indexed searches, verified with scan metrics."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foliovec.operators import changes
from foliovec.scaling.joins import build_scan_filter
from foliovec.search import bounds, cosine
from foliovec.search.residuals import ResidualCodes
from foliovec.search.token_index import TokenIndex
from foliovec.search.vector_index import VectorIndex
from foliovec.sources.tables import read_table
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from tests.helpers import assert_same_rows, at, make_df, scanned, values
from tests.test_search import points_of, make_query_rows, generate_clustered_vectors

ROW_GROUP_SIZE = 500


def create_populated_store(spark, folder, num_rows):
    """Create a store with two collections that share the same non-sequential point IDs.

    A third of the points in each collection belong to a single document.
    """
    session = spark.newSession()
    session.conf.set("parquet.block.row.count.limit", ROW_GROUP_SIZE)
    store = CollectionStore(session, str(folder))
    store.create(
        make_df(
            session, "vector_collections", [("main", 1, "DOT"), ("other", 1, "DOT")]
        )
    )
    points = session.range(num_rows, numPartitions=2).selectExpr(
        "explode(array('main', 'other')) AS collection_name",
        "reverse(string(id)) AS point_id",
        "array(float(id)) AS vector",
        "if(id % 3 = 0, 'inbox', md5(string(id DIV 10))) AS document_id",
    )
    return store, store.upsert(points, scale=False)


@pytest.fixture
def lookups(monkeypatch):
    """Capture the DataFrames returned by `CollectionStore.points_near`."""

    def spy_points_near(store, keys):
        captured_dfs.append(original_points_near(store, keys))
        return captured_dfs[-1]

    captured_dfs = []
    original_points_near = CollectionStore.points_near
    monkeypatch.setattr(CollectionStore, "points_near", spy_points_near)
    return captured_dfs


def test_small_upsert_skips_other_collections_and_most_row_groups(
    spark, tmp_path, lookups
):
    store, _ = create_populated_store(spark, tmp_path, 50_000)
    upsert_rows = [
        ("main", str(n)[::-1], [1.0], "new") for n in range(1, 100_000, 10_000)
    ]
    commit = store.upsert(make_df(store.spark, "points", upsert_rows))
    assert (commit.added().count(), commit.removed().count()) == (10, 5)
    (metrics,) = map(scanned, lookups)
    assert metrics["numFiles"] == 2 and metrics["numOutputRows"] <= 5 * ROW_GROUP_SIZE


def test_scan_filter_is_exact_for_thousands_of_sparse_keys(spark):
    df = spark.range(100_000).selectExpr("id", r"concat(id, '\'\\${x}é') AS name")
    keys_df = df.filter("id % 41 = 0")
    assert (
        df.filter(build_scan_filter(keys_df, "id", "name")).count()
        == keys_df.count()
        > 2000
    )


def test_index_reads_only_probed_partitions_and_row_groups(spark, tmp_path):
    index = VectorIndex.build(make_df(spark, "points", []), str(tmp_path), size=1)
    num_cells, cell_size = 4096, index.tree.cell_size
    entries = spark.range(num_cells * cell_size).selectExpr(
        "'main' AS collection_name",
        "string(id) AS point_id",
        f"id DIV {cell_size} AS cell",
    )
    index.entries.commit(add=entries)
    probed = (
        np.random.default_rng(0).choice(num_cells * 3 // 4, 600, replace=False).tolist()
    )
    probes_df = make_df(
        spark, "cell bigint, collection_name string", [(n, "main") for n in probed]
    )
    metrics = scanned(index.entries_of(probes_df))
    assert metrics["numOutputRows"] == 600 * cell_size
    # A quarter of the groups are never probed, but a few share a partition with a probed group.
    assert metrics["numFiles"] < 0.8 * len(index.entries.read().inputFiles())


@pytest.mark.parametrize("shelves", ["0", "id % 2"])
def test_append_only_commit_writes_sorted_files(spark, tmp_path, shelves):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], F.expr(shelves), sort_by=["id"]
    )
    table.commit(add=spark.range(1000, 0, -1, 2))
    files = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, files)) == 1000 and all(ids == sorted(ids) for ids in files)


def test_index_cell_spans_few_row_groups(spark, tmp_path):
    points = make_df(
        spark, "points", points_of(generate_clustered_vectors(3000, seed=1))
    )
    index = VectorIndex.build(points, str(tmp_path))
    entries = index.entries_of(
        make_df(spark, "cell bigint, collection_name string", [(5, "main")])
    )
    assert (
        0
        < scanned(entries)["numOutputRows"]
        < entries.count() + 2 * index.tree.cell_size
    )


def test_lookup_tables_match_dot_products_with_decoded_residuals():
    rng = np.random.default_rng(0)
    residuals, queries = (np.float32(rng.normal(size=(n, 40))) for n in (2000, 7))
    quantizer = ResidualCodes.fit(residuals)
    codes = quantizer.encode(residuals)
    decoded = np.hstack(
        [codebook[n] for codebook, n in zip(quantizer.codebooks, codes.T)]
    )[:, :40]
    assert np.allclose(
        quantizer.products(queries, codes), queries @ decoded.T, atol=1e-4
    )
    assert np.square(residuals - decoded).mean() < 0.1


def test_postings_use_at_most_an_eighth_of_matrix_storage(spark, sample_dir, tmp_path):
    def stored_bytes(name):
        return sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))

    pages = read_table(spark, str(Path(sample_dir).with_name("sf0.1")), "page_matrices")
    index = TokenIndex.build(pages, str(tmp_path))
    (token_bytes,) = index.matrices.agg(F.sum(F.length("embeddings"))).first()
    assert index.postings.count() == token_bytes / 512
    assert 8 * stored_bytes("postings") <= stored_bytes("pages")


def test_bound_pruning_is_exact_and_scores_under_a_quarter_of_pairs(spark, monkeypatch):
    def counting_scorer(size):
        def prepare(candidates):
            def score(query_batch):
                pair_count.add(len(query_batch) * len(candidates))
                return scorer(candidates)(query_batch)

            return score

        scorer = original_scorer(size)
        return prepare

    vectors = generate_clustered_vectors(8000, seed=1)
    vectors[::97] = vectors[0]
    point_rows = points_of(vectors[:5000]) + points_of(vectors[5000:], "other")
    outliers = np.random.default_rng(5).normal(size=(3, 128))
    query_rows = make_query_rows(
        np.vstack([generate_clustered_vectors(96, seed=2), vectors[:1], outliers])
    )
    points = make_df(spark, "points", point_rows)
    queries = make_df(spark, "search_queries", query_rows)
    expected = cosine.nearest_pages(points, queries)

    pair_count = spark.sparkContext.accumulator(0)
    original_scorer = cosine.cosine_scorer
    monkeypatch.setattr(cosine, "cosine_scorer", counting_scorer)
    assert_same_rows(bounds.within_bounds(points, queries), expected)
    assert 0 < pair_count.value < len(point_rows) * len(query_rows) / 4
