"""Window functions for groups too large for one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into equally
sized slices of one global order, so a large group spans many tasks, and only a summary of each
slice is passed on to the next. `order_by` must uniquely order the rows of each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliovec.storage.workspace import materialize

Order = Sequence[Column | str]

_TOP_K_SALT_BUCKETS = 256


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add `_slice` and a sequential `_position` within it, materialized to keep both stable."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "slices")


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based `row_number` and `group_size` for each group with non-null keys."""
    sliced = _assign_slices(df, group_by, order_by)
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    slice_offsets = (
        sliced.groupBy("_slice", *group_by)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(
            "_slice",
            *group_by,
            (preceding_rows - F.col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        sliced.join(slice_offsets, ["_slice", *group_by])
        .withColumn("row_number", F.col("_position") + F.col("_offset"))
        .drop("_slice", "_position", "_offset")
    )


def add_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the exclusive prefix sum of `value_col` per group with non-null keys."""

    def sum_preceding(window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value_col).over(preceding), F.lit(0))

    sliced = _assign_slices(df, group_by, order_by)
    slice_totals = sliced.groupBy("_slice", *group_by).agg(
        F.sum(value_col).alias(value_col)
    )
    offset = sum_preceding(Window.partitionBy(*group_by).orderBy("_slice")).alias(
        "_offset"
    )
    sum_in_slice = sum_preceding(
        Window.partitionBy("_slice", *group_by).orderBy("_position")
    )
    return (
        sliced.join(
            slice_totals.select("_slice", *group_by, offset), ["_slice", *group_by]
        )
        .withColumn(output_col, sum_in_slice + F.col("_offset"))
        .drop("_slice", "_position", "_offset")
    )


def carry_forward(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the last non-null `value` among the preceding rows of the same group.

    This acts as `lag` if `value` is never null, and as an as-of join over a union of two tables.
    """
    sliced = _assign_slices(df.withColumn("_value", value), group_by, order_by)
    group_key = F.struct(*group_by).alias("_group")

    def last_preceding_value(window: WindowSpec) -> Column:
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Only a slice's first group can start in an earlier slice, and only its last value can carry
    # over to a later one. This needs two rows per shuffle partition, regardless of input size.
    non_null_position = F.when(F.col("_value").isNotNull(), F.col("_position"))
    slice_start = F.min_by(
        F.struct(group_key, F.lit(None).alias("_value")), "_position"
    )
    slice_end = F.max_by(F.struct(group_key, "_value"), non_null_position)
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice", "_is_closing")
    carried_values = (
        sliced.groupBy("_slice")
        .agg(F.array(slice_start, slice_end).alias("_ends"))
        .selectExpr("_slice", "posexplode(_ends) AS (_is_closing, _end)")
        .select("_slice", "_is_closing", "_end.*")
        .withColumn("_handed", last_preceding_value(cross_slice_window))
        .filter("_is_closing = 0")
        .select("_slice", "_group", "_handed")
    )
    last_in_slice = last_preceding_value(
        Window.partitionBy("_slice", *group_by).orderBy("_position")
    )
    return (
        sliced.withColumn(output_col, last_in_slice)
        .join(F.broadcast(carried_values), "_slice")
        .withColumn(
            output_col,
            F.coalesce(
                output_col, F.when(F.col("_group") == group_key, F.col("_handed"))
            ),
        )
        .drop("_slice", "_position", "_value", "_group", "_handed")
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Keep the first `k` (at most 1,000) rows of each group, with a 1-based rank in `place`.

    Spark applies such a limit in every task before the shuffle, so skewed groups shrink first.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_k_distinct_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    item_keys: Sequence[str],
    order_by: Order,
    k: Column,
) -> DataFrame:
    """Keep the best row for each of a group's top `k` distinct items, ranked in `place`.

    A partial top-k runs per salt bucket first, so the work stays parallel even with few groups.
    """

    def rank_within(*partition_cols: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    is_top_k = F.col("place") <= k
    return (
        df.withColumn(
            "_salt", F.pmod(F.xxhash64(*item_keys), F.lit(_TOP_K_SALT_BUCKETS))
        )
        .repartition(*group_by, "_salt")
        .withColumn("place", rank_within(*group_by, "_salt", *item_keys))
        .filter("place = 1")
        .withColumn("place", rank_within(*group_by, "_salt"))
        .filter(is_top_k)
        .withColumn("place", rank_within(*group_by))
        .filter(is_top_k)
        .drop("_salt")
    )
