"""Tests that the streaming listing uses only keyed state and handles out-of-order events."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from foliovec.sources.tables import stream_table
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from foliovec.streaming import listing, membership
from tests.helpers import at, append_table_file, make_df, values


@pytest.fixture
def store(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path / "store"))
    store.create(make_df(spark, "vector_collections", [("main", 1, "DOT")]))
    return store


@pytest.fixture
def send(tmp_path):
    """Append writes (id, hour, point, document) and deletes (hour, document) to the sources."""

    def append_events(writes=(), deletes=(), collection="main"):
        write_rows = [
            (
                write_id,
                at(hour),
                collection,
                point_id,
                [float(write_id)],
                document_id,
                f"{write_id}.pdf",
            )
            for write_id, hour, point_id, document_id in writes
        ]
        append_table_file(tmp_path, "point_writes", write_rows)
        append_table_file(
            tmp_path, "delete_requests", [(0, at(h), collection, d) for h, d in deletes]
        )

    append_events()
    return append_events


@pytest.fixture
def start(spark, store, tmp_path, send):
    def start_streams(checkpoint="state", **options):
        streams = (stream_table(session, str(tmp_path), name) for name in tables)
        return listing.start_listing(
            store, *streams, str(tmp_path / checkpoint), **options
        )

    session = spark.newSession()
    tables = ("point_writes", "delete_requests")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return start_streams


def listed(store):
    return values(
        listing.document_listing(store).read(), "document_id", "point_count", "filename"
    )


def test_points_table_is_not_read_after_first_batch(
    spark, store, send, start, monkeypatch
):
    def read_spy(table, *args):
        read_paths.add(table.folder)
        return original_read(table, *args)

    initial_points = [
        ("main", point_id, [0.0], point_id[0], point_id)
        for point_id in ("a1", "a2", "b1", "c1")
    ]
    store.upsert(make_df(spark, "points", initial_points))
    start().awaitTermination()
    send([(1, 5, "a1", "c"), (2, 1, "b2", "b"), (3, 3, "b3", "b")], [(2, "b")])
    read_paths, original_read = set(), KeyedTable.read
    monkeypatch.setattr(KeyedTable, "read", read_spy)
    start().awaitTermination()
    assert read_paths and f"{store.root}/points" not in read_paths
    assert listed(store) == [("a", 1, "a2"), ("b", 1, "3.pdf"), ("c", 2, "1.pdf")]
    expected_vectors = {"a1": [1.0], "a2": [0.0], "b3": [3.0], "c1": [0.0]}
    assert values(store.points(), "point_id", "vector") == list(
        expected_vectors.items()
    )


def test_running_streams_detect_new_collections_and_all_stop_on_failure(
    spark, store, send, start, monkeypatch
):
    monkeypatch.setattr(listing, "_BATCHES_PER_COMPACTION", 2)
    send([(1, 1, "p", "first")])
    pipeline = start(interval="200 milliseconds")
    try:
        pipeline.processAllAvailable()
        store.create(make_df(spark, "vector_collections", [("later", 1, "DOT")]))
        send([(2, 1, "p", "second")], collection="later")
        pipeline.processAllAvailable()
        assert listed(store) == [("first", 1, "1.pdf"), ("second", 1, "2.pdf")]

        monkeypatch.setattr(listing, "latest_points", lambda writes: 1 / 0)
        send([(3, 1, "q", "third")])
        with pytest.raises(StreamingQueryException, match="division by zero"):
            pipeline.awaitTermination()
        assert not any(query.isActive for query in pipeline.queries)
    finally:
        pipeline.stop()


def test_new_checkpoint_picks_up_external_changes(store, send, start, tmp_path):
    initial_points = [("main", "p", [0.0], "gone"), ("main", "q", [0.0], 'a "b"\\\n')]
    listing.apply_commit_to_listing(
        store, store.upsert(make_df(store.spark, "points", initial_points))
    )
    store.delete_document("main", "gone")
    send([(1, 1, "r", "")])
    start("new state").awaitTermination()
    assert listed(store) == [("", 1, "1.pdf"), ('a "b"\\\n', 1, None)]


@pytest.mark.parametrize("seed", range(25))
def test_state_updates_match_replay_in_event_time_order(seed):
    def make_change(event, point_id, event_time, sequence):
        return membership._Move(
            event, "main", point_id, event_time, sequence, rng.choice("xyz"), "{}", ""
        )

    rng = random.Random(seed)
    initial_points = [
        make_change(membership.STORED, point_id, -1, -1) for point_id in "abcd"
    ]
    changes = [
        make_change(membership.WRITTEN, rng.choice("cdefgh"), n % 9, n)
        for n in range(14)
    ]
    changes += [
        make_change(membership.DELETED, "", rng.randrange(9), 99) for _ in range(3)
    ]
    expected = {point.point_id: point.place for point in initial_points}
    actual = dict(expected)
    for change in sorted(changes, key=lambda change: (change.moment, change.serial)):
        if change.event == membership.WRITTEN:
            expected[change.point_id] = change.place
        else:
            expected = {
                point_id: doc_key
                for point_id, doc_key in expected.items()
                if doc_key != change.place
            }

    point_state, section_state, counts, deletes = [], [], {}, []
    shuffled_changes = rng.sample(changes * 2, 2 * len(changes))
    for batch in (
        initial_points + shuffled_changes[:3],
        *(shuffled_changes[3 + n :: 6] for n in range(6)),
    ):
        new_deletes = [change for change in batch if change.event == membership.DELETED]
        deletes += new_deletes
        writes = [
            (
                change._replace(event=membership.VOID)
                if change.event == membership.WRITTEN
                and any(
                    d.place == change.place and d.moment >= change.moment
                    for d in deletes
                )
                else change
            )
            for change in batch
            if change.event != membership.DELETED
        ]
        point_state, membership_changes = membership._update_point_state(
            point_state, writes
        )
        section_state, outcomes = membership._update_section_state(
            section_state, membership_changes + new_deletes
        )
        for row in sorted(outcomes, key=lambda row: row.outcome != membership.REMOVED):
            if row.outcome == membership.REMOVED:
                assert actual.pop(row.point_id) == row.place
            elif row.outcome == membership.ADDED:
                assert row.point_id not in actual
                actual[row.point_id] = row.place
            else:
                counts[row.place] = row.point_count
    assert actual == expected
    assert sorted(
        doc_key for doc_key in counts for _ in range(counts[doc_key])
    ) == sorted(actual.values())
