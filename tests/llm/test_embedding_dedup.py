from math import inf, nan

import numpy as np
import pytest

from foliovec.functions.arrays import normalize_rows
from foliovec.llm import lattice, queries
from foliovec.llm.embedding_dedup import SINGLE_CELL_HASHING, find_near_duplicates
from tests.llm.texts import components, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors_at_cosine(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, seed: int = 0) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, 64)))


def expected(adjacency: np.ndarray) -> list[tuple[int, int, int]]:
    np.fill_diagonal(adjacency, False)
    component_ids = components(range(len(adjacency)), lambda a, b: adjacency[a, b])
    return [
        (vec_id, row.sum(), component_ids[vec_id])
        for vec_id, row in enumerate(adjacency)
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = lattice.nearest_points(points)
    roots = lattice._e8_roots()
    assert roots.shape == (8, 240) and (np.square(roots).sum(0) == 2).all()
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ roots <= 1 + 1e-9).all()


def test_sample_vectors_with_injected_duplicates_match_brute_force(
    spark, sample_dir, tmp_path
):
    rows = table(sample_dir, "embeddings")
    base = normalize_rows(np.array([row["embedding"] for row in rows]))
    similar = vectors_at_cosine(base[:60], 0.985, 1)
    vectors = np.float32(
        np.vstack([base, similar, vectors_at_cosine(similar, 0.985, 2), base[:60]])
    )
    labels = np.array([row["label"] for row in rows + rows[:60] * 2] + [-1] * 60)
    input_rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    spark.createDataFrame(input_rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    unit_vectors = normalize_rows(vectors)
    expected_rows = expected(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    )
    actual = queries.embedding_duplicates(spark, str(tmp_path)).collect()
    assert sorted(actual) == [(*row, row[0] == row[2]) for row in expected_rows]
    assert sum(not row.kept for row in actual) == 120


@pytest.mark.parametrize(("blocks", "recall"), [(4, 0.97), (5, 0.97), (None, 1)])
def test_finer_cells_and_exact_mode_find_pairs_at_threshold(spark, blocks, recall):
    base = random_unit_vectors(300)
    vectors = np.vstack([base, vectors_at_cosine(base, 0.9301, 1)]).tolist()
    hashing = (
        lattice.LatticeHash.for_threshold(0.93, blocks=blocks)
        if blocks
        else SINGLE_CELL_HASHING
    )
    vectors_df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    link_counts = [
        row.n_links
        for row in find_near_duplicates(vectors_df, 0.93, hashing, 100).collect()
    ]
    assert np.mean(link_counts) >= recall and max(link_counts) == 1


def test_high_recall_above_threshold_and_no_links_below(spark):
    base = random_unit_vectors(500)
    vectors = np.vstack(
        [base, vectors_at_cosine(base, 0.9301, 1), vectors_at_cosine(base, 0.9299, 2)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = find_near_duplicates(spark.createDataFrame(rows, VECTORS_SCHEMA)).collect()
    link_counts = [row.n_links for row in sorted(actual)]
    assert (
        np.mean(link_counts[:1000]) >= 0.97
        and max(link_counts) == 1
        and not any(link_counts[1000:])
    )


def test_larger_corpora_use_finer_cells_at_same_recall():
    base = random_unit_vectors(1000)
    block_counts = []
    collision_counts = []
    for corpus_size in (10**3, 10**6, 10**9):
        hashing = lattice.LatticeHash.for_corpus(0.93, corpus_size)
        cells, neighbor_cells = hashing.cells(base), hashing.cells(
            vectors_at_cosine(base, 0.93, 1)
        )
        assert (
            np.mean(
                [
                    np.isin(*pair).any()
                    for pair in zip(cells, neighbor_cells, strict=True)
                ]
            )
            >= 0.97
        )
        block_counts.append(hashing.blocks)
        collision_counts.append(cells.size - np.unique(cells).size)
    assert block_counts == [3, 4, 5] and collision_counts[0] > 10 * max(
        collision_counts[2], 1
    )


@pytest.mark.parametrize("block_rows", [30, 1024])
def test_counts_each_link_once_in_dense_cluster(spark, block_rows):
    center = random_unit_vectors(1).repeat(90, axis=0)
    cluster = [
        vectors_at_cosine(center, 0.999, 1),
        vectors_at_cosine(center, 0.96, 2),
        center,
        2 * center[:3],
    ]
    vectors = np.vstack([*cluster, random_unit_vectors(30, 3)]).astype(np.float32)
    rows = [(vec_id, vector, 7) for vec_id, vector in enumerate(vectors.tolist())]
    actual = find_near_duplicates(
        spark.createDataFrame(rows, VECTORS_SCHEMA), block_rows=block_rows
    ).collect()

    unit_vectors = normalize_rows(vectors)
    cells = list(
        map(set, lattice.LatticeHash.for_threshold(0.93).cells(unit_vectors).tolist())
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    shares_cell = np.array(
        [[not left.isdisjoint(right) for right in cells] for left in cells]
    )
    assert (is_similar & shares_cell).sum() >= 0.98 * is_similar.sum()
    assert sorted(actual) == expected(is_similar & shares_cell)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [(1, [1.0, 0.0], 1), *[(2, [3e38, 1e37], 1)] * 2, (None, [1e-40, 0.0], 1)]
    rows += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "node", "content", "n_links"
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (3, 4, 5, 6, *range(100, 114))]
    actual = find_near_duplicates(vectors_df).orderBy("vec_id").collect()
    assert actual == [(None, 3, 1), (1, 3, 1), (2, 3, 1), (2, 3, 1), *singletons]


def test_empty_table(spark):
    assert (
        find_near_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )
