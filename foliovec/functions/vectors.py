"""Column expressions for vectors. Sums are computed in double precision."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_NON_FINITE_VALUES_SQL = "array(float('nan'), float('inf'), float('-inf'))"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, like Spark's built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func`, evaluating it once per row instead of per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def is_finite(vector: ColumnOrName) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinity. Never null."""
    return F.arrays_overlap(vector, F.expr(_NON_FINITE_VALUES_SQL)).eqNullSafe(False)


def is_vector(vector: ColumnOrName, size: Column | int) -> Column:
    """Check that the vector consists of exactly `size` finite values. Never null."""
    return F.array_size(vector).eqNullSafe(size) & is_finite(vector)


def largest_magnitude(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value in the vector."""
    return F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector))).cast(
        "double"
    )


def is_nonzero(vector: ColumnOrName) -> Column:
    """Check that a finite vector is non-zero. Usually short-circuits on the first element."""
    return (F.get(vector, 0) != 0) | (largest_magnitude(vector) > 0)


def is_nonzero_vector(vector: ColumnOrName, size: int) -> Column:
    """Check for exactly `size` finite values, not all zero, so cosine similarity is defined."""
    return is_vector(vector, size) & is_nonzero(vector)


def norm(vector: ColumnOrName) -> Column:
    """Return the L2 norm of the vector."""
    values = as_column(vector).cast("array<double>")
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors of the same dimension."""
    products = F.zip_with(
        as_column(left).cast("array<double>"), right, lambda x, y: x * y
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity of two vectors, or null if either is zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def divide_by_norm(vector: ColumnOrName, vector_norm: Column) -> Column:
    """Return the vector as float32, divided by `vector_norm` only if it is positive and finite."""

    def divide(divisor: Column) -> Column:
        is_valid = (divisor > 0) & (divisor < float("inf"))
        scaled = F.transform(vector, lambda x: x / divisor)
        return F.when(is_valid, scaled).otherwise(as_column(vector))

    return bind(vector_norm, divide).cast("array<float>")


def l2_normalize(vector: ColumnOrName) -> Column:
    """L2-normalize the vector as float32, leaving zero or non-finite vectors unchanged."""
    return divide_by_norm(vector, norm(vector))


def fingerprint(vector: ColumnOrName) -> Column:
    """Return a 128-bit hash for grouping equal vectors without shuffling their values.

    Null equals null, NaN equals NaN and -0.0 equals 0.0. `xxhash64` skips nulls,
    so their positions are hashed separately.
    """
    # When the value is not found, `array_contains` returns null if and only if an element is null.
    may_contain_null = ~F.array_contains(vector, F.expr("float('nan')")).eqNullSafe(
        False
    )
    null_mask = F.when(may_contain_null, F.transform(vector, F.isnull))
    hashes = (
        F.xxhash64(F.lit(salt), vector, null_mask).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes)


def sum_vectors(vector: str, size: int) -> Column:
    """Sum a group's vectors element-wise, with partial aggregation before the shuffle."""
    return F.expr(
        "array(" + ", ".join(f"sum(`{vector}`[{i}])" for i in range(size)) + ")"
    )
