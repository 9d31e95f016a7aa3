"""Tests that streams reach the same state regardless of batching, restarts and replays."""

import itertools
import os
import random
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from foliovec.media.encoders import PatchEncoder
from foliovec.media.toolkit import Toolkit
from foliovec.operators.extraction import Extractor
from foliovec.operators.ingest import get_responses_table
from foliovec.plans import sql, streams
from foliovec.schemas import TABLE_SCHEMAS
from foliovec.sources.folders import stream_folder
from foliovec.sources.tables import read_table, stream_table
from foliovec.storage import hadoop
from foliovec.streaming import alerts, folders, runs, uploads
from foliovec.streaming.batches import deduplicate_stream, for_each_batch, for_new_files
from tests.brute_force import uploads_with_status
from tests.files import pdf, random_image
from tests.helpers import (
    assert_same_rows,
    at,
    append_table_file,
    load,
    physical_plan,
    run_sql,
    values,
)


@pytest.fixture
def arriving(spark, tmp_path):
    return lambda name: stream_table(spark, str(tmp_path / "arrivals"), name)


@pytest.fixture
def in_waves(awkward_dir, tmp_path, monkeypatch):
    """Deliver tables in three randomly ordered batches, restarting the stream for each.

    In the second batch, every table write fails once before it is committed.
    """

    def run_batches(start_query, *table_names):
        rows_by_table = {name: load(awkward_dir, name) for name in table_names}
        for rows in rows_by_table.values():
            random.Random(0).shuffle(rows)
        attempts = itertools.count()
        failure_count = 0
        original_write = hadoop.write_bytes

        def flaky_write(*args):
            if next(attempts) % 2 == 0:
                raise OSError("storage hiccup")
            original_write(*args)

        for batch_index in range(3):
            for name, rows in rows_by_table.items():
                append_table_file(tmp_path / "arrivals", name, rows[batch_index::3])
            monkeypatch.setattr(
                hadoop,
                "write_bytes",
                flaky_write if batch_index == 1 else original_write,
            )
            while True:
                try:
                    start_query(str(tmp_path / "checkpoint")).awaitTermination()
                    break
                except StreamingQueryException as error:
                    failure_count += 1
                    assert "storage hiccup" in str(error) and failure_count < 10
        assert failure_count

    return run_batches


def test_ingest(spark, store, awkward_dir, tmp_path, in_waves):
    uploads_path = str(tmp_path / "arrivals" / "uploads.parquet")
    store.adopt(f"{awkward_dir}/vector_collections.parquet")
    in_waves(
        lambda checkpoint: uploads.start_ingest(
            store, uploads_path, checkpoint, always_scale=True
        ),
        "uploads",
    )
    stored_df = store.points().withColumnRenamed("source_id", "upload_id")
    assert_same_rows(stored_df, streams.ingest_stream(spark, awkward_dir))
    responses = values(get_responses_table(store).read(), "upload_id", "status_code")
    assert responses == values(
        uploads_with_status(awkward_dir), "upload_id", "status_code"
    )


def test_traffic_counts(spark, tmp_path, awkward_dir, arriving, in_waves):
    name = "uploads"
    table = uploads.traffic_table(spark, str(tmp_path / "traffic"))
    in_waves(
        lambda checkpoint: uploads.start_traffic_counts(
            arriving(name), table, checkpoint
        ),
        name,
    )
    assert_same_rows(
        table.read(), run_sql(awkward_dir, sql.get_job_sql("stream_upload_traffic"))
    )


def test_alerts(spark, tmp_path, awkward_dir, arriving, in_waves):
    def start_query(checkpoint):
        return alerts.start_alerts(
            arriving("point_writes"), queries_df, table, checkpoint
        )

    table = alerts.alert_table(spark, str(tmp_path / "alerts"))
    queries_df = read_table(spark, awkward_dir, "search_queries")
    in_waves(start_query, "point_writes")
    assert_same_rows(
        table.read(), run_sql(awkward_dir, sql.get_job_sql("stream_saved_searches"))
    )


def test_run_assembly(store, awkward_dir, arriving, in_waves):
    name = "page_matrices"
    in_waves(
        lambda checkpoint: runs.start_assembly(
            store, "main", arriving(name), checkpoint
        ),
        name,
    )
    expected = run_sql(awkward_dir, sql.get_job_sql("stream_assemble_runs"))
    expected_source_ids = sorted(
        run["run_id"] for run in expected for _ in range(run.pop("stored_points"))
    )
    assert_same_rows(runs.run_status(store).read(), expected)
    assert values(store.points(), "source_id") == expected_source_ids


def test_late_invalid_page_retracts_stored_run(store, tmp_path, arriving):
    valid_matrix = [[1.0] * 128]
    steps = [
        (2, valid_matrix, "waiting", 0),
        (1, valid_matrix, "complete", 2),
        (3, None, "failed", 0),
    ]
    for page_number, matrix, expected_status, expected_count in steps:
        page = (7, page_number, 2, "doc", "a.pdf", "pdf", "enc-a", "cpu", at(0), matrix)
        append_table_file(tmp_path / "arrivals", "page_matrices", [page])
        pages_df = arriving("page_matrices")
        runs.start_assembly(
            store, "main", pages_df, str(tmp_path / "state")
        ).awaitTermination()
        assert values(runs.run_status(store).read(), "status") == [expected_status]
        assert store.points().count() == expected_count


def test_redelivered_rows_are_deduplicated_before_shuffle(spark, tmp_path, arriving):
    append_table_file(
        tmp_path / "arrivals",
        "uploads",
        [(min(n, 4), at(0), "a", "pdf") for n in range(500)],
    )
    table = uploads.traffic_table(spark, str(tmp_path / "traffic"))
    query = uploads.start_traffic_counts(
        arriving("uploads"), table, str(tmp_path / "state")
    )
    query.awaitTermination()
    (dedupe_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] == 0
    assert values(table.read(), "upload_count") == [5]


def test_new_files_are_reread_by_path_for_column_pruning(spark, tmp_path):
    def record_batch(batch_df, label):
        batches.append(
            (values(batch_df, "upload_id"), physical_plan(batch_df.select("upload_id")))
        )

    batches, input_dir = [], tmp_path / "a b%20[1]+"
    for upload_id in (1, 2):
        append_table_file(input_dir, "uploads", [(upload_id, at(0), "a", "pdf")])
        uploads_path = str(input_dir / "uploads.parquet")
        checkpoint = str(tmp_path / "state")
        for_new_files(
            spark, uploads_path, TABLE_SCHEMAS["uploads"], record_batch, checkpoint
        ).awaitTermination()
    assert [ids for ids, _ in batches] == [[1], [2]]
    assert all(
        "content#" not in plan and "InMemoryRelation" not in plan for _, plan in batches
    )


def test_stateful_stream_batches_use_adaptive_query_execution(tmp_path, arriving):
    def record_plan(batch_df, label):
        plans.append(physical_plan(batch_df.groupBy("route").count()))

    plans = []
    append_table_file(tmp_path / "arrivals", "uploads", [(1, at(0), "a", "pdf")])
    deduped_df = deduplicate_stream(arriving("uploads"), ["upload_id"])
    for_each_batch(deduped_df, record_plan, str(tmp_path / "state")).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_folder_stream_skips_processed_files(spark, tmp_path, monkeypatch):
    def run_extraction():
        files_df = stream_folder(spark, str(input_dir))
        folders.start_extraction(
            extractor, files_df, str(tmp_path / "state")
        ).awaitTermination()
        return {path.name: path.stat().st_mtime_ns for path in output_dir.iterdir()}

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    extractor = Extractor(spark, str(output_dir), str(tmp_path / "logs"))
    input_dir.mkdir()
    (input_dir / "a b%20.pdf").write_bytes(pdf([random_image(1)]))
    initial_mtimes = run_extraction()
    assert set(initial_mtimes) == {"a b%20_page_1.npy", "a b%20_metadata.json"}
    assert run_extraction() == initial_mtimes

    (input_dir / "empty.pdf").write_bytes(b"")
    (input_dir / ".old.pdf").write_bytes(pdf([random_image(2)]))
    os.utime(input_dir / ".old.pdf", (1e9, 1e9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(extractor.manifest_log, "append", lambda *args: 1 / 0)
        run_extraction()
    (input_dir / "_meanwhile.pdf").write_bytes(pdf([random_image(3)]))
    final_mtimes = run_extraction()
    assert initial_mtimes.items() < final_mtimes.items() and len(final_mtimes) == 6
    extracted_paths = values(extractor.manifest_log.read(), "path")
    assert extracted_paths == [".old.pdf", "_meanwhile.pdf", "a b%20.pdf"]
    assert set(values(extractor.error_log.read(), "path")) == {"empty.pdf"}


@dataclass(frozen=True)
class BrokenEncoder(PatchEncoder):
    def encode(self, inputs):
        raise RuntimeError("the device is gone")


def test_encoder_failure_stops_stream_without_data_loss(store, tmp_path, arriving):
    def run_ingest(encoder):
        checkpoint = str(tmp_path / "state")
        toolkit = Toolkit(encoder=encoder)
        uploads.start_ingest(
            store, arriving("uploads"), checkpoint, toolkit
        ).awaitTermination()

    upload_rows = [
        (n, at(0), "main", "pdf", "a.pdf", None, None, pdf([random_image(n)] * 2))
        for n in range(3)
    ]
    append_table_file(tmp_path / "arrivals", "uploads", upload_rows)
    with pytest.raises(StreamingQueryException, match="the device is gone"):
        run_ingest(BrokenEncoder())
    assert get_responses_table(store).read().isEmpty()
    append_table_file(tmp_path / "arrivals", "uploads", upload_rows[:1])
    run_ingest(PatchEncoder())
    stored = values(store.points(), "source_id", "page_number")
    assert stored == list(itertools.product(range(3), (1, 2)))


def test_stream_table_defaults_to_rocksdb_state_and_small_batches(spark, awkward_dir):
    state_provider_key = "spark.sql.streaming.stateStore.providerClass"
    batch_rows_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    session.conf.unset(state_provider_key)
    session.conf.unset(batch_rows_key)
    session.conf.set(batch_bytes_key, "1m")
    stream_table(session, awkward_dir, "uploads")
    assert "RocksDB" in session.conf.get(state_provider_key)
    assert (session.conf.get(batch_rows_key), session.conf.get(batch_bytes_key)) == (
        "256",
        "1m",
    )
