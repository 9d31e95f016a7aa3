import random
import re
from collections import defaultdict

import numpy as np
import pytest

from foliovec.llm import queries, sql
from foliovec.llm.line_dedup import LineIndex, drop_shared_lines
from foliovec.llm.perfect_hash import PerfectHash
from tests.helpers import physical_plan, sorted_tuples
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter today"


def reference_line_dedup(rows, min_docs=3):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                -np.inf if doc_id is None else doc_id
            )

    def should_keep(doc_id, key):
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < min_docs
            or doc_id == max(doc_ids_by_line[key])
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(result_df, rows, min_docs=3):
    actual = result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        reference_line_dedup(rows, min_docs), key=repr
    )


def edge_case_rows():
    rng = random.Random(1)
    lines = [random_text(seed, 6) for seed in range(300)] + [
        "é" * 19,
        "é" * 20,
        "🙂" * 19,
        "x" * 20,
        "",
    ]
    rows = [(i, "\n".join(rng.choices(lines, k=8))) for i in range(100)]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [(200 + i, "\n".join(lines[-5:])) for i in range(3)]
    rows += [
        (300, f" \t{FOOTER.upper()}\r\nown"),
        (301, f"{FOOTER}\n{FOOTER}\n"),
        (None, FOOTER),
    ]
    rows += [(302, f" {FOOTER}"), (303, "É" * 20), (-5, "\n".join(lines * 200))]
    return (
        rows
        + [(400, random_text(999, 9))] * 3
        + [(401, random_text(999, 9)), rows[0], (0, rows[1][1])]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 63, 5000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (2 * size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys[:size])
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert (perfect_hash.slots(keys[size:]) < size).all()
    assert 64 * len(perfect_hash.words) <= 3.6 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([[1, 2], [3, 4], [1, 2]], np.uint64))


@pytest.mark.parametrize("is_large", [False, True])
def test_index_is_reusable_across_thresholds(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = edge_case_rows()
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    index = LineIndex.of(docs_df, shard_lines=40)
    assert index.shards.count() == index.shard_count > 5
    for min_docs in (2, 3, 5):
        assert_matches_reference(index.clean(docs_df, min_docs), rows, min_docs)


def test_index_removes_shared_lines_from_unseen_documents(spark):
    index = LineIndex.of(
        spark.createDataFrame([(n, FOOTER) for n in range(3)], DOCS_SCHEMA)
    )
    unique_text = "\n".join(random_text(seed, 6) for seed in range(500))
    (row,) = index.clean(
        spark.createDataFrame([(9, f"{unique_text}\n{FOOTER}")], DOCS_SCHEMA)
    ).collect()
    assert (row.text, row.n_dropped) == (unique_text, 1)


def test_small_index_avoids_shuffle_and_join(spark):
    plan = physical_plan(
        drop_shared_lines(spark.createDataFrame(edge_case_rows(), DOCS_SCHEMA))
    )
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_preserves_extra_columns(spark):
    rows = [(doc_id, f"{FOOTER}\nline {doc_id}") for doc_id in range(4)]
    extra_columns = "row", "cleaned", "text_hash", "shard", "n_lines"
    result_df = drop_shared_lines(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCS_SCHEMA), *extra_columns
        )
    )
    assert result_df.columns == ["doc_id", "text", *extra_columns, "n_dropped"]
    assert set(map(tuple, result_df.select(*extra_columns[:-1]).collect())) == {
        ("clash",) * 4
    }
    assert_matches_reference(result_df, rows)


@pytest.mark.parametrize("rows", [[], [(1, FOOTER), (2, None)]])
@pytest.mark.parametrize("is_large", [False, True])
def test_tables_without_shared_lines(spark, request, rows, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    assert_matches_reference(
        drop_shared_lines(spark.createDataFrame(rows, DOCS_SCHEMA)), rows
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = sorted_tuples(queries.remove_shared_lines(spark, sample_dir))
    assert actual == run_reference_sql(sql.SHARED_LINES, sample_dir) and any(
        row[2] for row in actual
    )
