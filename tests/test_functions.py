"""Test column expressions against manually verified results."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from foliovec.functions import matrices, names, vectors
from foliovec.operators.runs import describe_pages
from tests.helpers import make_df, is_close, values


@pytest.fixture
def check(spark):
    def assert_expression_results(data_type, expression, *cases):
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value, _ in cases]
        )
        actual = [result for (result,) in input_df.select(expression).collect()]
        assert is_close(actual, [expected for _, expected in cases]), actual

    return assert_expression_results


def test_l2_normalize_leaves_zero_and_invalid_vectors_unchanged(check):
    degenerate_vectors = [[0.0, 0.0], [nan, 2.0], [inf, 2.0], [None, 2.0], [], None]
    overflow_case = [3e38, 0.0], [1.0, 0.0]
    cases = (
        ([3.0, 4.0], [0.6, 0.8]),
        overflow_case,
        *((vector, vector) for vector in degenerate_vectors),
    )
    check("array<float>", vectors.l2_normalize("value"), *cases)


def test_cosine_is_null_for_zero_vector(check):
    cosine = vectors.cosine("value", F.lit([1.0, 0.0]))
    check("array<float>", cosine, ([3.0, 4.0], 0.6), ([0.0, 0.0], None))


def test_mean_pool(check):
    cases = ([[1.0, 2.0], [3.0, 6.0]], [2.0, 4.0]), (
        [[1.0, 0.0], [-1.0, 0.0]],
        [0.0, 0.0],
    )
    check("array<array<float>>", matrices.mean_pool("value"), *cases)


def test_matrix_validation_returns_first_error(check):
    check(
        "array<array<float>>",
        matrices.matrix_validation_error("value", 2),
        (None, "missing"),
        ([], "missing"),
        ([None], "ragged"),
        ([[nan, 1.0], [1.0]], "ragged"),
        ([[None]], "not_finite"),
        ([[]], "wrong_dimension"),
        ([[0.0, 0.0]], None),
    )


def test_matrix_stats_use_population_stddev_with_duplicate_rows(spark):
    schema = "run_id bigint, page_number int, embeddings array<array<float>>"
    pages = make_df(spark, schema, [(1, 1, [[1.0, 2.0], [3.0, 6.0]])] * 3)
    (stats,) = values(describe_pages(pages), "stats")
    assert stats == pytest.approx({"min": 1, "max": 6, "mean": 3, "std": 1.870829})


def test_stems_and_suffixes(check):
    cases = {
        "a.b.PDF": ("a.b", ".pdf"),
        "v1.2/plain": ("plain", ""),
        ".pdf": (".pdf", ""),
        "..pdf": (".", ".pdf"),
        "a.": ("a.", ""),
        "a.pdf\n": ("a", ".pdf\n"),
        "😀.Ä": ("😀", ".Ä"),
    }
    check(
        "string", F.struct(names.stem("value"), names.suffix("value")), *cases.items()
    )


def test_page_file_names_split_at_the_last_delimiter(check):
    parts = F.struct(names.page_file_stem("value"), names.page_file_number("value"))
    invalid_cases = (
        (name, (None, None))
        for name in ("a_page_0.npy", "a_page_01.npy", "a_page_1.npy\n")
    )
    check("string", parts, ("a_page_2_page_10.npy", ("a_page_2", 10)), *invalid_cases)
