"""Check that operator results are unchanged when every task that reads text crashes on its first attempt."""

import os

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from foliovec.llm.simhash import near_duplicates
from foliovec.llm.substring_dedup import remove_repeats
from tests.llm.texts import DOCS_SCHEMA, apply_random_edits, random_text


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    @F.arrow_udf("string")
    def crash_on_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            os._exit(1)
        return texts

    rows = [
        (doc_id, apply_random_edits(random_text(doc_id % 5, 200), doc_id))
        for doc_id in range(30)
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(2)
    actual = operator(
        docs_df.withColumn("text", crash_on_first_attempt("text"))
    ).collect()
    assert (tmp_path / "died").exists()
    assert sorted(actual) == sorted(operator(docs_df).collect())
