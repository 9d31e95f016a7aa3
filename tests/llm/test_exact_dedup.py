from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foliovec.llm import queries, sql
from foliovec.llm.exact_dedup import ExactDeduplicator, exact_duplicates
from foliovec.storage.tables import AppendTable
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)


def write_docs_file(directory, name, rows):
    directory.mkdir(exist_ok=True)
    ids, texts = zip(*rows, strict=True)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), directory / f"{name}.parquet"
    )


def length_digest(text):
    return F.length(text).cast("string").cast("binary")


def test_sample_documents_match_reference_sql(spark, sample_dir):
    actual = queries.exact_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == run_reference_sql(sql.EXACT_DUPLICATES, sample_dir)


def test_recovers_state_after_restart_and_resolves_digest_collisions(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "new docs [1]"

    def run_to_completion():
        job = ExactDeduplicator(
            spark, str(source_dir), str(tmp_path / "job"), digest=length_digest
        )
        (query := job.start()).awaitTermination()
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
        return job

    def append_and_fail(table, *args):
        original_append(table, *args)
        raise OSError("the process is lost before the batch is confirmed")

    write_docs_file(source_dir, "b", [(5, "cat"), (6, "dog"), (7, "horse")])
    run_to_completion()
    write_docs_file(
        source_dir, "a", [(1, "cat"), (9, "dog"), (2, "dog"), (3, "Cat"), (4, "mouse")]
    )
    original_append = AppendTable.append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_and_fail)
        run_to_completion()
    assert sorted(run_to_completion().groups().drop("digest").collect()) == [
        (1, 5, 2, False),
        (2, 9, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 9, 3, False),
        (7, 7, 1, True),
        (9, 9, 3, True),
    ]


def test_digest_match_raises_when_original_text_is_missing(spark, tmp_path):
    source_dir = tmp_path / "docs"
    job = ExactDeduplicator(
        spark, str(source_dir), str(tmp_path / "job"), digest=length_digest
    )
    write_docs_file(source_dir, "a", [(1, "horse"), (2, "cat")])
    job.start().awaitTermination()
    write_docs_file(source_dir, "a", [(1, "horse")])
    write_docs_file(source_dir, "b", [(3, "dog")])
    with pytest.raises(StreamingQueryException, match="no longer holds"):
        job.start().awaitTermination()
    assert sorted(job.groups().select("doc_id", "kept").collect()) == [
        (1, True),
        (2, True),
    ]


def test_edge_case_rows_and_hot_key(spark, as_if_large):
    long_text = random_text(1, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text + " ", *["hot"] * 100]
    rows = [
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (None, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "digest", "locator", "_metadata"
    )
    actual = exact_duplicates(docs_df).collect()

    def get_expected_group(text):
        ids = [doc_id for doc_id, other in rows if (other or "") == (text or "")]
        return max((doc_id for doc_id in ids if doc_id is not None), default=None), len(
            ids
        )

    assert Counter(row[:3] for row in actual) == Counter(
        (i, *get_expected_group(text)) for i, text in rows
    )
    deduplicated_rows = [row for row in actual if row.kept]
    assert len(deduplicated_rows) == len({text or "" for _, text in rows})
    assert all(row.doc_id == row.keep_id for row in deduplicated_rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
