"""Tests for batched tables, the collection store and the shared workspace."""

import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliovec.operators import changes, editions, reencoding, runs, writes
from foliovec.sources.tables import read_table
from foliovec.storage import hadoop
from foliovec.storage.collections import CollectionStore
from foliovec.storage.models import load_arrays, save_arrays
from foliovec.storage.tables import AppendTable, KeyedTable
from foliovec.storage.workspace import materialize, temporary_tables
from tests.helpers import (
    assert_same_rows,
    at,
    append_table_file,
    make_df,
    physical_plan,
    collect_rows,
    values,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def filled(store, awkward_dir):
    store.adopt(
        f"{awkward_dir}/vector_collections.parquet", f"{awkward_dir}/points.parquet"
    )
    return store


def test_keyed_table_upserts_deletes_and_reinserts_rows(table, pairs):
    assert table.read().isEmpty()
    table.put(pairs((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.put(pairs((2, None), (3, "c")))
    table.commit(remove=pairs((1,), (9,)))
    assert values(table.read(), "key", "value") == [(2, None), (3, "c")]
    table.commit(add=pairs((1, "again")))
    assert values(table.read(), "key") == [1, 2, 3]
    assert values(snapshot_df, "key", "value") == [(1, "a"), (2, "b")]


def test_failure_before_commit_marker_leaves_table_unchanged(table, pairs, monkeypatch):
    table.put(pairs((1, "a")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(hadoop, "write_bytes", lambda *args: 1 / 0)
        table.commit(add=pairs((2, "b")), remove=pairs((1,)), label="change")
    assert values(table.read(), "key") == [1]
    table.commit(add=pairs((2, "b")), remove=pairs((1,)), label="change")
    assert values(table.read(), "key") == [2]


def test_append_is_idempotent_per_label(spark, tmp_path, pairs):
    log = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for label, key in (("first", 1), ("first", 2), ("second", 3)):
        log.append(pairs((key,)), label)
    assert values(log.read(), "key") == [1, 3]
    with pytest.raises(ValueError):
        log.append(pairs(), "../elsewhere")


def test_compaction_preserves_rows_in_self_contained_snapshot(table, pairs):
    table.put(pairs((1, "a"), (2, "b")))
    table.put(pairs((1, "c")))
    superseded = table.compact()
    assert values(table.read(), "key", "value") == [(1, "c"), (2, "b")]
    assert len(superseded) == 2 and all(
        Path(f.removeprefix("file:")).exists() for f in superseded
    )
    assert all("snapshot" in file for file in table.read().inputFiles())
    assert "Join" not in physical_plan(table.read())


def test_adopted_source_files_are_not_modified(spark, store, tmp_path):
    source_dir = tmp_path / "given"
    append_table_file(source_dir, "vector_collections", [("main", 2, "COSINE")])
    append_table_file(
        source_dir,
        "points",
        [("main", "1", [3.0, 4.0], "a"), ("main", "2", [6.0, 8.0], "b")],
    )
    original_contents = {file: file.read_bytes() for file in source_dir.rglob("part-*")}
    store.adopt(
        f"{source_dir}/vector_collections.parquet", f"{source_dir}/points.parquet"
    )
    store.delete_documents(make_df(spark, "delete_requests", [(1, at(0), "main", "a")]))
    store.compact()
    assert values(CollectionStore(spark, store.root).points(), "vector") == [[6, 8]]
    assert {
        file: file.read_bytes() for file in source_dir.rglob("part-*")
    } == original_contents
    with pytest.raises(ValueError):
        store.adopt(f"{source_dir}/vector_collections.parquet")


def test_ensure_is_idempotent_and_preserves_existing_settings(spark, store):
    store.create(make_df(spark, "vector_collections", [("old", 64, "DOT")]))
    names_df = make_df(spark, "collection_name string", [("old",), ("Old",), ("Old",)])
    assert values(store.ensure(names_df), "collection_name") == ["Old"]
    assert store.ensure(names_df).isEmpty()
    assert sorted(store.collections().collect()) == [
        ("Old", 128, "COSINE"),
        ("old", 64, "DOT"),
    ]
    assert store.points("Old").isEmpty()
    with pytest.raises(ValueError, match="expected dim: 64, got 128"):
        store.require("old")


def test_upsert_is_idempotent_and_records_rejected_writes(spark, filled, awkward_dir):
    writes_df = spark.read.parquet(f"{awkward_dir}/point_writes.parquet")
    writes.upsert_writes(filled, writes_df)
    first_result = collect_rows(filled.points())
    writes.upsert_writes(filled, writes_df)
    assert_same_rows(filled.points(), first_result)
    rejected_df = writes.validate_writes(writes_df, filled.collections()).filter(
        "reason IS NOT NULL"
    )
    expected_df = rejected_df.select("write_id", "reason", "vector").dropDuplicates(
        ["write_id"]
    )
    assert_same_rows(writes.refused_writes(filled).read(), expected_df)


def test_change_log_replay_is_idempotent(spark, filled, awkward_dir):
    change_log = [
        read_table(spark, awkward_dir, name)
        for name in ("point_writes", "delete_requests")
    ]
    changes.apply_changes(filled, *change_log)
    first_result = collect_rows(filled.points())
    changes.apply_changes(filled, *change_log)
    assert_same_rows(filled.points(), first_result)


def test_recreated_collection_keeps_latest_valid_write_per_id(spark, store):
    store.create(make_df(spark, "vector_collections", [("old", 3, "DOT")]))
    store.upsert(make_df(spark, "points", [("old", "gone", [1.0, 2.0, 3.0])]))
    write_rows = [
        (1, at(2), "old", "p", [0.0, 2.0]),
        (2, at(1), "old", "p", [2.0, 0.0]),
    ]
    write_rows.append((3, at(3), "old", "p", [1.0, 1.0, 1.0]))
    for _ in range(2):
        writes.recreate_mismatched(
            store, make_df(spark, "point_writes", write_rows), size=2
        )
        assert store.collections().collect() == [("old", 2, "COSINE")]
        assert values(store.points(), "point_id", "vector") == [("p", [0, 1])]


def test_merge_is_idempotent_and_preserves_source(filled):
    source_rows = collect_rows(filled.points("pages_trial"))
    writes.merge_collection(filled, "pages_trial", "pages_main")
    first_result = collect_rows(filled.points())
    writes.merge_collection(filled, "pages_trial", "pages_main")
    assert_same_rows(filled.points(), first_result)
    assert_same_rows(filled.points("pages_trial"), source_rows)


def test_point_deduplication_is_idempotent(filled):
    deduped_df = editions.deduplicate_points(filled.points())
    assert (
        deduped_df.agg(F.sum("copies_removed") + F.count("*")).first()[0]
        == filled.points().count()
    )
    assert set(
        values(
            editions.deduplicate_points(deduped_df.drop("copies_removed")),
            "copies_removed",
        )
    ) == {0}


def test_quarantines_all_pages_of_failed_runs(spark, awkward_dir, tmp_path):
    pages_df = spark.read.parquet(f"{awkward_dir}/page_matrices.parquet")
    result = runs.quarantine_runs(pages_df, str(tmp_path))
    is_failed = F.col("run_id").isin(values(result.failed_runs, "run_id"))
    deduped_df = pages_df.dropDuplicates(["run_id", "page_number"])
    assert_same_rows(result.quarantined, deduped_df.filter(is_failed))
    assert_same_rows(result.clean, deduped_df.filter(~is_failed))


def test_store_runs_is_idempotent(spark, store, awkward_dir):
    pages_df = spark.read.parquet(f"{awkward_dir}/page_matrices.parquet")
    first_result = collect_rows(runs.store_runs(store, "main", pages_df).added())
    runs.store_runs(store, "main", pages_df)
    assert_same_rows(store.points(), first_result)
    assert_same_rows(
        runs.refused_runs(store).read(), runs.failed_runs(runs.validate_pages(pages_df))
    )


def test_temporary_tables_cleans_up_only_its_own_scope(spark, pairs):
    def get_input_paths(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    outer_files = get_input_paths(materialize(pairs((1,)), "outer"))
    with temporary_tables(spark):
        inner_files = get_input_paths(materialize(pairs((2,)), "inner"))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in outer_files + inner_files
    )
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in inner_files
    )


@pytest.fixture
def until_it_holds(monkeypatch):
    """Retry an action until it succeeds, failing its first commit, then its second, and so on."""

    def run_with_retries(action):
        original_write = hadoop.write_bytes
        for max_commits in itertools.count():
            remaining = iter(range(max_commits))
            with monkeypatch.context() as patch:
                patch.setattr(
                    hadoop,
                    "write_bytes",
                    lambda *args, remaining=remaining: (
                        next(remaining),
                        original_write(*args),
                    ),
                )
                try:
                    return action()
                except StopIteration:
                    continue

    return run_with_retries


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path / "store[1] {a,b}*?"))
    store.upsert(
        make_df(spark, "points", [("main", "1", [1.0], "a"), ("main", "2", [2.0], "b")])
    )
    store.delete_document("main", "a")
    assert values(store.points(), "point_id") == ["2"]


def test_delete_document_reads_and_rewrites_one_bucket(spark, tmp_path):
    CollectionStore(spark, str(tmp_path), buckets=8)
    store = CollectionStore(spark, str(tmp_path))
    store.upsert(
        make_df(
            spark, "points", [("main", f"{n}", [1.0], f"d{n // 2}") for n in range(80)]
        )
    )
    files = set(store.points().inputFiles())
    assert len(files) == 8
    assert "PartitionFilters: [isnotnull(shelf" in physical_plan(
        store.document("main", "d3")
    )
    store.delete_document("main", "d3")
    superseded = store.compact()
    assert len({folder.rpartition("/")[2] for folder in superseded}) == 1
    assert len(files - set(store.points().inputFiles())) == 1
    assert "Join" not in physical_plan(store.points())
    store.upsert(make_df(spark, "points", [("main", "0", [1.0], "d3")]))
    store.delete_documents(
        make_df(spark, "delete_requests", [(1, at(0), "main", "d0")])
    )
    store.compact()
    assert {int(n) for n in values(store.points("main"), "point_id")} == set(
        range(80)
    ) - {1, 6, 7}
    assert store.points().count() == 77


def test_late_write_does_not_override_newer_point_or_compacted_delete(
    spark, store, monkeypatch
):
    def apply_batch(write_rows=(), delete_rows=()):
        tables = make_df(spark, "point_writes", write_rows), make_df(
            spark, "delete_requests", delete_rows
        )
        changes.apply_changes(store, *tables)

    monkeypatch.setattr(changes, "_JOURNAL_BATCHES", 0)
    store.require("main", 1)
    writes.upsert_writes(
        store, make_df(spark, "point_writes", [(1, at(9), "main", "p", [1.0], "a")])
    )
    apply_batch([(2, at(1), "main", "p", [1.0], "a")], [(1, at(5), "main", "b")])
    apply_batch(
        [(3, at(4), "main", "q", [1.0], "b"), (4, at(6), "main", "r", [1.0], "b")]
    )
    assert values(store.points(), "point_id", "source_id") == [("p", 1), ("r", 4)]


def test_migration_moves_each_file_once_despite_repeated_failures(
    spark, store, until_it_holds
):
    def make_run_rows(run_id, filename, encoder, page_numbers, total_pages):
        common_fields = ("doc", filename, "pdf", encoder, "cpu", at(0), [[1.0, 2.0]])
        return [
            (run_id, page_number, total_pages, *common_fields)
            for page_number in page_numbers
        ]

    pages = (
        make_run_rows(1, "a", "old", [1, 2], 2)
        + make_run_rows(2, "b", "old", [1], 1)
        + make_run_rows(3, "a", "new", [1], 1)
    )
    pages += make_run_rows(4, "b", "new", [2], 2) + make_run_rows(5, "c", "new", [1], 1)
    complete_runs = reencoding.get_latest_complete_runs(
        make_df(spark, "page_matrices", pages), size=2
    )
    reencoding.replace_files(store, "before", "old", complete_runs, size=2)
    until_it_holds(
        lambda: reencoding.migrate(
            store, "before", "after", "new", complete_runs, size=2
        )
    )
    stored = values(store.points(), "collection_name", "source_id")
    assert stored == [("after", 3), ("after", 5), ("before", 2)]
    assert values(reencoding.moved_files(store).read(), "filename") == ["a"]
    assert values(reencoding.pending_files(store).read(), "filename") == ["b"]
    assert values(store.settings(), "encoder") == ["new", "old"]


def test_reports_runs_with_mismatched_encoder(spark, store):
    store.require("main", 1, encoder="own")
    run_encoders = enumerate(["own", "Own"])
    pages = [
        (run_id, 1, 1, "d", "f", "pdf", encoder, "cpu", at(0), [[1.0]])
        for run_id, encoder in run_encoders
    ]
    runs.store_runs(store, "main", make_df(spark, "page_matrices", pages), size=1)
    assert values(store.points(), "source_id") == [0]
    assert runs.foreign_runs(store).read().collect() == [("main", 1, "own", "Own")]


def test_model_path_is_not_expanded_as_glob(spark, tmp_path):
    save_arrays(spark, str(tmp_path / "model1"), weights=np.zeros((2, 2)))
    save_arrays(spark, str(tmp_path / "model[1]"), weights=np.eye(2))
    assert np.array_equal(
        load_arrays(spark, str(tmp_path / "model[1]"))["weights"], np.eye(2)
    )
