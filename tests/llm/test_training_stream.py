import pytest
from pyspark.errors import SparkRuntimeException

from foliovec.llm import mixing, queries
from foliovec.storage.workspace import materialize
from tests.llm.texts import random_text, with_conflicting_columns


def documents(spark):
    sources = ["hot", "hot", "hot", None, "", "small"]
    rows = [
        (n, sources[n % 6] if n < 300 else f"s{n}", random_text(n, 1 + n % 9))
        for n in range(320)
    ]
    rows += [
        rows[7],
        (None, None, random_text(400, 5)),
        (500, "hot", None),
        (501, "hot", ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return materialize(
        with_conflicting_columns(docs, "row", "origin", "range", "cell", "step"), "docs"
    )


def stream_in_order(docs, curriculum, seed=0):
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    steps = mixing.training_order(curriculum).orderBy("step").collect()
    stream = mixing.training_stream(docs, curriculum, seed)
    assert len(steps) > len(docs_by_id)
    assert stream.collect() == [
        (*docs_by_id[step.doc_id][:-1], step.step) for step in steps
    ]
    return stream


def test_stream_orders_full_rows_with_one_shuffle(spark):
    docs = documents(spark)
    curriculum = queries.build_curriculum(docs)
    plan = (
        stream_in_order(docs, curriculum)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("Initial Plan")[0].count(" Exchange ") == 1

    assert mixing.training_stream(docs, curriculum.limit(0)).collect() == []
    with pytest.raises(SparkRuntimeException, match="missing"):
        mixing.training_stream(docs.filter("source != 'hot'"), curriculum).collect()


def test_order_is_preserved_without_broadcast_and_across_seeds(spark, as_if_large):
    docs = documents(spark)
    curriculum = queries.build_curriculum(docs)
    stream_in_order(docs, curriculum)
    stream_in_order(docs, curriculum, seed=1)


def test_step_column_is_restored_from_file_order(spark, tmp_path, as_if_large):
    df = spark.range(0, 500, 1, 7).selectExpr(
        "id", "repeat(sha(string(id)), id % 50) AS text"
    )
    df = with_conflicting_columns(
        df, "_metadata", "file", "index", "row", "start", "step"
    )
    df.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "stream"))
    restored = mixing.restore_step_column(spark.read.parquet(str(tmp_path / "stream")))
    assert restored.columns == df.columns
    assert sorted(restored.collect()) == [(*row[:-1], row.id) for row in df.collect()]


def test_step_is_null_for_rows_not_read_from_files(spark):
    assert mixing.restore_step_column(spark.range(2)).collect() == [
        (0, None),
        (1, None),
    ]
    assert (
        mixing.restore_step_column(materialize(spark.range(0), "nothing")).collect()
        == []
    )
