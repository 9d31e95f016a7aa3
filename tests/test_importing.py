"""Tests for importing collections from an external vector store."""

from bisect import bisect_right

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliovec.sources.cursors import IdRange
from foliovec.sources.tables import read_table
from foliovec.sources.vector_store import SnapshotStore, import_collections
from tests.helpers import assert_same_rows, index_by_key, make_df, load, values


def listed_points(data_dir):
    collections = index_by_key(load(data_dir, "vector_collections"), "collection_name")
    points = []
    for point in load(data_dir, "points"):
        if point["collection_name"] in collections:
            points.append(point | collections[point["collection_name"]])
    return points


def test_interrupted_import_resumes_from_cursors(spark, store, awkward_dir, tmp_path):
    def commit_and_interrupt(**kwargs):
        type(store).commit(store, **kwargs)
        raise InterruptedError

    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("vector_collections", "points")
    )
    external_store = SnapshotStore.build(*tables, str(tmp_path / "outside"))
    settings = {"batch_size": 7, "batches_per_commit": 12, "readers": 1}
    store.commit = commit_and_interrupt
    with pytest.raises(InterruptedError):
        import_collections(store, external_store.connect, **settings)
    del store.commit
    assert 0 < store.points().count() < len(listed_points(awkward_dir))
    for _ in range(2):
        import_collections(store, external_store.connect, **settings)
    imported_df = store.points().join(store.collections(), "collection_name")
    assert_same_rows(imported_df, listed_points(awkward_dir))
    assert_same_rows(store.collections(), load(awkward_dir, "vector_collections"))


def partition_ids(ids, pieces, full_range=IdRange()):
    def next_id(cursor):
        remaining_ids = ids[0 if cursor is None else bisect_right(ids, cursor) :]
        return remaining_ids[0] if remaining_ids else None

    return sorted(
        ids_in_range(ids, id_range) for id_range in full_range.split(next_id, pieces)
    )


def ids_in_range(ids, id_range):
    after_start = (
        id_ for id_ in ids if id_range.after_id is None or id_ > id_range.after_id
    )
    return [
        id_
        for id_ in after_start
        if id_range.until_id is None or id_ <= id_range.until_id
    ]


EDGE_CASE_IDS = st.text("\0ab\ud7ff\ue000🙂\U0010ffff", max_size=4)


@given(
    st.sets(EDGE_CASE_IDS, max_size=30),
    st.integers(1, 9),
    st.none() | EDGE_CASE_IDS,
    st.none() | EDGE_CASE_IDS,
)
def test_partitions_are_non_empty_and_cover_each_id_once(
    ids, pieces, after_id, until_id
):
    ids = sorted(ids)
    full_range = IdRange(after_id, until_id)
    partitions = partition_ids(ids, pieces, full_range)
    expected = ids_in_range(ids, full_range)
    assert (
        sum(partitions, []) == expected
        and all(partitions)
        and len(partitions) == min(pieces, len(expected))
    )


@pytest.mark.parametrize("pattern", ["page-{:06d}", "{:x}", "資料/" * 30 + "{:b}.pdf"])
def test_ids_with_common_prefix_are_split_across_partitions(pattern):
    ids = sorted(map(pattern.format, range(4096)))
    assert max(map(len, partition_ids(ids, 16))) <= len(ids) / 4


def test_sequential_ids_are_read_in_parallel_by_splitting_ranges(
    spark, store, tmp_path
):
    points_df = make_df(
        spark, "points", [("main", f"page-{n:06d}", [1.0]) for n in range(3000)]
    )
    collections_df = make_df(spark, "vector_collections", [("main", 1, "DOT")])
    external_store = SnapshotStore.build(
        collections_df, points_df, str(tmp_path / "outside")
    )
    import_collections(
        store, external_store.connect, batch_size=50, batches_per_commit=2, readers=8
    )
    assert values(store.points(), "point_id") == values(points_df, "point_id")
    range_sizes = values(store.points().groupBy("source_id").count(), "count")
    assert (
        len(range_sizes) > 16
        and max(range_sizes) <= 100
        and len(store.points().inputFiles()) > 8
    )


def test_connection_error_is_raised_after_three_attempts(store):
    def failing_connect():
        attempts.append(1)
        raise ConnectionError("no answer")

    attempts = []
    with pytest.raises(ConnectionError):
        import_collections(store, failing_connect, pause=0)
    assert len(attempts) == 3
