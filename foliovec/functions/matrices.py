"""Column expressions for token matrices, stored as arrays of equal-length token vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliovec.functions.vectors import ColumnOrName, is_finite

STAT_NAMES = ("min", "max", "mean", "std")
STATS_SCHEMA = "struct<min:double,max:double,mean:double,std:double>"


def token_count(matrix: ColumnOrName) -> Column:
    """Return the number of tokens in the matrix."""
    return F.array_size(matrix)


def token_size(matrix: ColumnOrName) -> Column:
    """Return the dimension of the first token, or null if there is none."""
    return F.array_size(F.get(matrix, 0))


def _all_tokens_have_size(matrix: ColumnOrName, size: Column | int) -> Column:
    return F.forall(matrix, lambda token: F.array_size(token) == size).eqNullSafe(True)


def is_matrix(matrix: ColumnOrName, size: int | None = None) -> Column:
    """Check that the matrix is non-empty, rectangular and finite, with width `size` if given."""
    first_size = token_size(matrix)
    sizes_match = _all_tokens_have_size(matrix, first_size if size is None else size)
    return (
        (first_size > 0).eqNullSafe(True) & sizes_match & is_finite(F.flatten(matrix))
    )


def matrix_validation_error(matrix: ColumnOrName, size: Column | int) -> Column:
    """Return the first validation error, or null for a valid matrix of `size`-wide tokens."""
    first_size = token_size(matrix)
    return (
        F.when(F.coalesce(token_count(matrix), F.lit(0)) == 0, "missing")
        .when(~_all_tokens_have_size(matrix, first_size), "ragged")
        .when(~is_finite(F.flatten(matrix)), "not_finite")
        .when(first_size != size, "wrong_dimension")
    )


def mean_pool(matrix: ColumnOrName, values: int | None = None) -> Column:
    """Average the tokens in double precision, optionally only the first `values` dimensions."""
    count = token_count(matrix).cast("double")
    first_token = F.get(matrix, 0)

    def mean_at(_: Column, index: Column) -> Column:
        return (
            F.aggregate(matrix, F.lit(0.0), lambda acc, token: acc + token[index])
            / count
        )

    return F.transform(
        first_token if values is None else F.slice(first_token, 1, values), mean_at
    )


def stats_columns(stats: str) -> list[Column]:
    """Flatten a `STATS_SCHEMA` struct into `min_value`, `max_value`, `mean_value`, `std_value`."""
    return [F.col(f"{stats}.{name}").alias(f"{name}_value") for name in STAT_NAMES]


def corner(matrix: ColumnOrName, tokens: int, values: int) -> Column:
    """Slice the matrix to its first `tokens` tokens and `values` dimensions, without padding."""
    return F.transform(
        F.slice(matrix, 1, tokens), lambda token: F.slice(token, 1, values)
    )
