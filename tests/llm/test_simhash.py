from itertools import combinations

import numpy as np
import pytest

from foliovec.llm import golay, queries
from foliovec.llm.simhash import (
    _find_duplicate_pairs,
    _build_sized_entries,
    near_duplicates,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    apply_random_edits,
    random_text,
    simhash,
    table,
    with_conflicting_columns,
)


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    component_ids = components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return {doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts}


def test_fingerprints_within_hamming_distance_four_share_a_bucket_key():
    bits = [1 << bit for bit in range(64)]
    error_masks = [
        sum(subset) for count in range(5) for subset in combinations(bits, count)
    ]
    for masks in np.array_split(np.array(error_masks, np.uint64).view(np.int64), 16):
        fingerprints = np.random.default_rng(len(masks)).integers(
            -(2**63), 2**63, len(masks)
        )
        keyed_rows = map(golay.bucket_keys, (fingerprints, fingerprints ^ masks))
        packed_keys = [rows << 32 | keys for rows, keys in keyed_rows]
        merged = np.sort(np.concatenate(packed_keys))
        assert np.bincount(
            merged[1:][merged[1:] == merged[:-1]] >> 32, minlength=len(masks)
        ).all()
        assert np.diff(np.sort(packed_keys[0])).all()


def test_unrelated_fingerprints_have_low_bucket_collision_rate():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    bucket_sizes = np.unique_counts(golay.bucket_keys(fingerprints)[1]).counts
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 3e-4 * len(fingerprints) ** 2


def test_sample_documents_match_brute_force(spark, sample_dir):
    reference = expected(
        {doc["doc_id"]: doc["text"] for doc in table(sample_dir, "documents")}
    )
    actual = queries.simhash_duplicates(spark, sample_dir).collect()
    expected_rows = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, (bits, component_id) in reference.items()
    ]
    assert sorted(actual) == sorted(expected_rows)


def test_oversized_buckets_and_edge_case_rows(spark):
    variants = [
        apply_random_edits(random_text(1, 150), seed, edits=1 + seed % 3)
        for seed in range(150)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *variants,
                *[random_text(2, 40)] * 60,
                random_text(3, 70_000),
            ],
            -4,
        )
    )
    rows = [
        *texts.items(),
        (10, texts[10]),
        (None, texts[-1]),
        (None, "a text without any id"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "node", "fingerprint", "component_id"
    )
    actual = near_duplicates(docs, block_rows=8).collect()
    actual_by_id = {
        i: (bits % 2**64, component_id)
        for i, bits, component_id in actual
        if i is not None
    }
    assert len(actual) == len(rows) and actual_by_id == expected(texts)
    assert {row.component_id for row in actual if row.doc_id is None} == {-1, None}


def test_bucket_of_unrelated_fingerprints_is_split_without_losing_pairs(spark):
    # All fingerprints share their lowest segment, and each has one neighbor at Hamming distance 1-5.
    rng = np.random.default_rng(0)
    distances = np.arange(1500) % 5 + 1
    fingerprints = rng.integers(-(2**63), 2**63, len(distances)) << 22
    masks = [
        (1 << 22 + rng.choice(42, distance, replace=False)).sum()
        for distance in distances
    ]
    fingerprints = np.unique(np.append(fingerprints, fingerprints ^ masks))
    nodes = spark.createDataFrame(fingerprints[:, None].tolist(), "node long")

    bucket_sizes = (
        _build_sized_entries(nodes, 4, block_rows=64).groupBy("bucket").count()
    )
    assert bucket_sizes.filter("count > 64").isEmpty()
    is_match = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    expected_pairs = fingerprints[np.argwhere(np.triu(is_match, 1))].tolist()
    assert len(expected_pairs) == 1200
    actual_pairs = _find_duplicate_pairs(nodes, 4, block_rows=64).collect()
    assert set(map(frozenset, actual_pairs)) == set(map(frozenset, expected_pairs))


def test_splitting_does_not_replicate_bucket_of_near_duplicates(spark):
    fingerprints = 0x123456789ABCDEF ^ 1 << np.arange(64)
    nodes = spark.createDataFrame(fingerprints[:, None].tolist(), "node long")
    assert _build_sized_entries(nodes, 4, block_rows=4).count() == len(
        golay.bucket_keys(fingerprints)[1]
    )


def test_empty_table_and_unsupported_distance(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert near_duplicates(docs).collect() == []
    with pytest.raises(ValueError, match="0 to 4"):
        near_duplicates(docs, max_distance=5)
