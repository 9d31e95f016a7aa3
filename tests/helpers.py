"""Helpers for building small DataFrames and tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from foliovec.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def parametrize_jobs(*jobs, on=("sample", "awkward", "awkward_as_if_large")):
    """Parametrize a test by job and dataset, for use with the `result` and `data_dir` fixtures."""
    return pytest.mark.parametrize(
        ("job", "tables"), [(job, t) for job in jobs for t in on]
    )


def at(hours):
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. `schema` is a table name or a DDL string."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def append_table_file(data_dir, name, rows):
    """Append `rows` to the table `name` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key):
    rows = collect_rows(result)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def values(result, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row[name] for name in columns) for row in collect_rows(result)]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def sorted_tuples(result):
    return sorted(tuple(row.values()) for row in collect_rows(result))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def is_close(actual, expected):
    if isinstance(expected, np.ndarray):
        expected = expected.tolist()
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=3e-7, abs_tol=1e-9)
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(expected, dict) and isinstance(actual, dict):
        return all(is_close(actual[name], value) for name, value in expected.items())
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert rows match on the columns of `expected`, to float32 precision and ignoring order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    inexact_types = (float, list, dict, np.ndarray)
    columns = expected[0] if expected else {}
    sort_columns = [
        c
        for c in columns
        if not any(isinstance(row[c], inexact_types) for row in expected)
    ]

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns]
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not is_close(actual_row[c], expected_row[c])
        }
        assert (
            not mismatches
        ), f"{[expected_row[c] for c in sort_columns]}: {mismatches}"


def _sort_key(value):
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def plan_nodes(result):
    """Yield the operators of a DataFrame's physical plan, from the root to the leaves."""
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def shuffle_row_counts(collected_df):
    """Return the row count written by each shuffle of a collected DataFrame, last shuffle first."""
    shuffles = (
        node for node in plan_nodes(collected_df) if node.nodeName() == "Exchange"
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def scanned(result):
    """Execute a DataFrame and return the file and row counts of its points scans after pruning."""
    result._jdf.queryExecution().toRdd().count()
    scans = [
        node
        for node in plan_nodes(result)
        if node.nodeName().startswith("Scan parquet")
    ]
    metrics = [scan.metrics() for scan in scans if "point_id" in scan.schema().toDDL()]
    return {
        n: sum(m.apply(n).value() for m in metrics)
        for n in ("numFiles", "numOutputRows")
    }
