import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foliovec.llm import hard_negatives, queries, strassen
from foliovec.llm.corpus import read_corpus
from foliovec.llm.hard_negatives import TopKHeap
from tests.helpers import make_df, sorted_tuples
from tests.llm.texts import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_triples(rows, anchor_interval):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            scaled = [256 * float(np.float32(x)) for x in vector]
            if all(abs(x) < 2**63 for x in scaled):
                row = label, list(map(math.floor, scaled))
                valid_rows[vec_id] = max(valid_rows.get(vec_id, row), row)
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_interval == 0):
        label, vector = valid_rows[anchor]
        scores = {
            i: sum(map(int.__mul__, vector, other))
            for i, (_, other) in valid_rows.items()
        }
        non_overflowing_ids = (i for i in valid_rows if -(2**63) <= scores[i] < 2**63)
        ranked = sorted(non_overflowing_ids, key=lambda i: (-scores[i], i))
        for positive in [
            i for i in ranked if i != anchor and valid_rows[i][0] == label
        ][:5]:
            positive_score = scores[positive]
            candidates = [
                i
                for i in ranked
                if 30 * positive_score <= 100 * scores[i] <= 90 * positive_score
            ]
            for rank, i in enumerate(
                [i for i in candidates if valid_rows[i][0] != label][:10], 1
            ):
                triples.append((anchor, positive, rank, i, positive_score, scores[i]))
    return sorted(triples)


def edge_case_rows():
    rng = np.random.default_rng(3)
    rows = [(n, rng.normal(0, 0.2, 37).tolist(), n % 4) for n in range(-20, 200)]
    rows += [(200 + n, rows[0][1], n % 3) for n in range(90)]
    vector = rows[1][1]
    rows += [
        (300, None, 1),
        (310, vector, None),
        (None, vector, 1),
        (320, [0.0] * 37, 2),
    ]
    rows += [
        (330 + n, [invalid, *vector[1:]], 1)
        for n, invalid in enumerate([None, np.nan, np.inf, 1e30])
    ]
    rows += [
        (340, vector[:9], 1),
        (350, vector * 2, 0),
        (360, [], 3),
        (370, vector, 77),
    ]
    rows += [(380, [1e9] * 37, 1), (381, [1e9] * 37, 1), (390, vector, 9)]
    return rows + [(391, [-x for x in vector], 9), rows[20], (10, vector, 3)]


@settings(deadline=None, max_examples=60)
@given(
    st.tuples(*[st.integers(0, 21)] * 3),
    st.sampled_from([100, 1 << 62]),
    st.integers(2, 6),
)
def test_strassen_matches_numpy_matmul(shape, max_value, leaf_size):
    rng = np.random.default_rng(shape)
    left, right = (
        rng.integers(-max_value, max_value, dims) for dims in (shape[:2], shape[1:])
    )
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    leaf_shapes, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_shapes.append(args[1].shape) or einsum(*args)
    )
    strassen.multiply(np.ones((11, 64), np.int64), np.ones((64, 99), np.int64))
    assert leaf_shapes == [(3, 16)] * 49


@given(st.lists(st.integers(-3, 3), max_size=40), st.integers(0, 40))
def test_merged_heaps_retain_global_top_k(scores, split_id):
    scores, ids = np.array(scores, np.int64), np.arange(len(scores))[::-1]
    merged, other = TopKHeap(5), TopKHeap(5)
    merged.offer(scores, ids, ids < split_id)
    for tile in np.array_split(np.arange(len(ids)), 3):
        other.offer(scores[tile], ids[tile], ids[tile] >= split_id)
    for entry in other.entries():
        merged.push(*entry)
    assert merged.entries() == sorted(zip(scores, ids), key=lambda e: (-e[0], e[1]))[:5]


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_rows_match_reference_triples(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = edge_case_rows()
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "vector", "is_anchor", "score", "place"
    )
    actual = sorted_tuples(
        hard_negatives.mine_hard_negatives(vectors_df, F.col("vec_id") % 10 == 0)
    )
    assert actual == reference_triples(rows, 10)
    anchors = {row[0] for row in actual}
    assert anchors >= {320, 340, 350, 360, 380} and not anchors & {
        300,
        310,
        330,
        370,
        390,
    }


def test_blocks_larger_than_tile_size(spark):
    rng = np.random.default_rng(4)
    rows = [(n, rng.normal(0, 0.05, 3).tolist(), int(n % 13 == 0)) for n in range(4700)]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).coalesce(1)
    actual = sorted_tuples(
        hard_negatives.mine_hard_negatives(vectors_df, F.col("vec_id") % 31 == 0)
    )
    assert actual == reference_triples(rows, 31)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [1.0], 1)]])
@pytest.mark.parametrize("is_large", [False, True])
def test_tables_without_anchors_or_positives(spark, request, rows, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    assert (
        queries.training_triples(make_df(spark, VECTORS_SCHEMA, rows)).collect() == []
    )


def test_production_settings_match_reference_on_sample(spark, sample_dir):
    rows = [tuple(row.values()) for row in table(sample_dir, "embeddings")]
    actual = sorted_tuples(
        queries.training_triples(read_corpus(spark, sample_dir, "embeddings"))
    )
    assert actual == reference_triples(rows, 100) != []
