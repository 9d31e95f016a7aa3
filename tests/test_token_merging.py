"""Tests for token merging against a reference greedy clustering implementation."""

from itertools import combinations

import numpy as np
import pytest

from foliovec.operators.token_merging import merge_tokens, compute_ward_clusters
from foliovec.search import tokens
from tests.helpers import make_df, load, values


def squared_error(matrix, groups):
    return sum(
        np.square(matrix[group] - matrix[group].mean(axis=0)).sum() for group in groups
    )


def compute_greedy_groups(matrix, num_groups):
    def compute_merge_cost(pair):
        a, b = (matrix[groups[idx]] for idx in pair)
        return (
            len(a) * len(b) / (len(a) + len(b)) * np.square(a.mean(0) - b.mean(0)).sum()
        )

    groups = [[token] for token in range(len(matrix))]
    while len(groups) > num_groups:
        target_idx, source_idx = min(
            combinations(range(len(groups)), 2), key=compute_merge_cost
        )
        groups[target_idx] = sorted(groups[target_idx] + groups.pop(source_idx))
    return groups


def get_group_indices(labels):
    return [
        np.flatnonzero(np.equal(labels, group)).tolist()
        for group in range(max(labels) + 1)
    ]


@pytest.mark.parametrize(
    ("count", "groups"), [(1, 1), (2, 1), (7, 3), (24, 8), (24, 1)]
)
def test_batched_ward_clustering_matches_greedy_reference(count, groups):
    matrices = np.random.default_rng(count).normal(size=(6, count, 3))
    for matrix, labels in zip(
        matrices, compute_ward_clusters(matrices, groups), strict=True
    ):
        assert get_group_indices(labels) == compute_greedy_groups(matrix, groups)


def test_full_page_of_duplicate_tokens_merges_losslessly():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 16))[rng.integers(300, size=1024)]
    groups = get_group_indices(compute_ward_clusters(matrix[None], 342)[0])
    assert len(groups) == 342 and squared_error(matrix, groups) < 1e-20


def test_merged_pages_are_searchable_and_invalid_pages_are_reported(spark, tmp_path):
    matrices = [
        [[1.0, 0.0], [0.0, 1.0], [3.0, 0.0], [0.0, 1.0]] * 3,
        None,
        [[]],
        [[1.0], []],
    ]
    pages = [
        {"run_id": 1, "page_number": n, "embeddings": m} for n, m in enumerate(matrices)
    ]
    merged = merge_tokens(
        make_df(spark, "page_matrices", pages * 2), str(tmp_path / "merged")
    )
    assert values(merged.unsound, "fault") == ["missing", "missing", "ragged"]
    query_df = make_df(
        spark, "search_queries", [{"query_id": 1, "embeddings": [[1.0, 0.0]]}]
    )
    assert values(tokens.find_top_pages(merged.pages, query_df, size=2), "score") == [3]
