"""Tests for syncing the source tables to an external vector store."""

import uuid

import pytest

from foliovec.scaling.joins import full_join
from foliovec.schemas import POINT_KEY
from foliovec.sinks.mirror import Mirror
from foliovec.sinks.vector_store import FolderStore, publish_points
from foliovec.sources.vector_store import SnapshotStore
from foliovec.storage.files import Folder
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    shuffle_row_counts,
    values,
)

NAN = float("nan")


@pytest.fixture
def outside(spark, tmp_path):
    return FolderStore(Folder.at(spark, str(tmp_path / "outside")))


@pytest.fixture
def mirror(spark, tmp_path, outside):
    return Mirror(spark, str(tmp_path / "ledger"), outside.connect, batch_size=2)


@pytest.fixture
def sync(spark, mirror, outside):
    """Sync points, assert that the external store matches them exactly, and return the actions."""

    def run_sync(*rows):
        collections_df = make_df(
            spark, "vector_collections", [("a", 2, "DOT"), ("empty", 9, "COSINE")]
        )
        points_df = make_df(spark, "points", rows)
        actions_df = mirror.sync(collections_df, points_df)
        assert_same_rows(
            outside.points(spark), points_df.filter("collection_name = 'a'")
        )
        return values(actions_df, "point_id", "action")

    return run_sync


@pytest.fixture
def reconcile(spark, tmp_path, mirror, outside):
    """Reconcile against a snapshot of the external store and return the drift by point id."""

    def run_reconcile():
        collections_df = make_df(spark, "vector_collections", outside.collections())
        snapshot_dir = str(tmp_path / uuid.uuid4().hex)
        snapshot = SnapshotStore.build(
            collections_df, outside.points(spark), snapshot_dir
        )
        return dict(values(mirror.reconcile(snapshot.connect), "point_id", "drift"))

    return run_reconcile


def test_sync_sends_only_changes_and_creates_collections_once(spark, outside, sync):
    outside.create_collection("a", 7, "EUCLID")
    unchanged = ("a", "same", [0.0, NAN], None, "x")
    unlisted = ("unlisted", "p", [1.0])
    sync(
        unchanged,
        unlisted,
        ("a", "gone", [1.0]),
        ("a", "moved", [1.0], None, "x"),
        ("a", "v", [1.0]),
    )
    changed = [
        ("a", "new", [1.0]),
        ("a", "moved", [1.0], "x", None),
        ("a", "v", [None, 1.0]),
    ]
    actions = sync(("a", "same", [-0.0, NAN], None, "x"), unlisted, *changed)
    expected = {
        "gone": "removed",
        "moved": "replaced",
        "new": "inserted",
        "v": "replaced",
    }
    assert dict(actions) == expected
    assert sync(unchanged, *changed) == []
    assert values(outside.requests(spark), "request") == ["delete"] + ["upsert"] * 7
    assert sorted(outside.collections()) == [("a", 7, "EUCLID"), ("empty", 9, "COSINE")]


def test_interrupted_sync_is_rolled_back_when_source_reverts(mirror, sync, monkeypatch):
    initial_points = ("a", "1", [1.0]), ("a", "2", [2.0])
    sync(*initial_points)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(mirror.ledger, "commit", lambda **kwargs: 1 / 0)
        sync(("a", "1", [5.0]), ("a", "3", [3.0]))
    assert [point_id for point_id, _ in sync(*initial_points)] == ["1", "2", "3"]


def test_sync_restores_deleted_document_still_present_in_source(
    spark, outside, mirror, sync
):
    points = ("a", "1", [1.0], "x"), ("a", "2", [2.0], "x"), ("a", "3", [3.0], "y")
    sync(*points)
    for collection, document_id in (("a", "x"), ("a", "unknown"), ("empty", "y")):
        mirror.delete_document(collection, document_id)
    assert values(outside.points(spark), "point_id") == ["3"]
    assert len(sync(*points)) == 2


def test_external_drift_is_detected_and_repaired(spark, outside, sync, reconcile):
    points = [
        ("a", point_id, [1.0, NAN], "x")
        for point_id in ("same", "vector", "payload", "missing")
    ]
    sync(*points)
    external_writes = [
        ("a", "vector", [2.0], "x"),
        ("a", "payload", [1.0, NAN]),
        ("a", "stray", [1.0]),
    ]
    publish_points(
        make_df(spark, "points", [*external_writes, points[0]]), outside.connect
    )
    outside.delete("a", ["missing"])
    expected_drift = {
        "vector": "altered",
        "payload": "altered",
        "stray": "foreign",
        "missing": "lost",
    }
    assert reconcile() == expected_drift
    assert dict(sync(*points)).keys() == expected_drift.keys()


def test_reconciling_populated_store_avoids_resending_points(
    spark, outside, sync, reconcile
):
    points = [("a", str(n), [float(n)]) for n in range(5)]
    outside.create_collection("a", 2, "DOT")
    publish_points(make_df(spark, "points", points[:4]), outside.connect)
    assert set(reconcile().values()) == {"foreign"}
    assert sync(*points[1:]) == [("0", "removed"), ("4", "inserted")]
    assert values(outside.requests(spark), "request") == ["delete"] + ["upsert"] * 5


def test_points_written_once_are_read_and_joined_without_shuffle(
    spark, mirror, outside
):
    def make_points_df(ids, value):
        rows = [
            {"collection_name": "a", "point_id": str(n), "vector": [value, 0.0]}
            for n in ids
        ]
        return make_df(spark, "points", rows)

    mirror.sync(
        make_df(spark, "vector_collections", [("a", 2, "DOT")]),
        make_points_df(range(60), 1.0),
    )
    assert mirror.ledger.read().filter("digest IS NOT NULL").count() == 60
    assert "Join" not in physical_plan(mirror.ledger.read())

    publish_points(make_points_df([7], 2.0), outside.connect)
    notes = [("a", "8", "held"), ("a", "absent", "lost")]
    notes_df = make_df(
        spark, "collection_name string, point_id string, note string", notes
    )
    joined_df = full_join(outside.points(spark), notes_df, POINT_KEY)
    expected = {str(n): ([2.0 if n == 7 else 1.0, 0.0], None) for n in range(60)}
    expected |= {"8": ([1.0, 0.0], "held"), "absent": (None, "lost")}
    actual = sorted(
        (row.point_id, (row.vector, row.note)) for row in joined_df.collect()
    )
    assert actual == sorted(expected.items())
    assert max(shuffle_row_counts(joined_df)) <= 2
