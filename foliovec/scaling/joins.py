"""Join, filter and deduplicate large tables with wide rows or skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.sizes import estimate_size_bytes, fits_broadcast_join, limit
from foliovec.storage.workspace import materialize

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key that fills one task.
_SAMPLES_PER_TASK = 100
_MAX_IN_LIST_HASHES = 512
_FEWEST_LISTED_KEYS = 1000
_MOST_LISTED_KEYS = 20_000
# One key in a scan's IN list costs about as much as reading the keys of this many table bytes.
_BYTES_PER_IN_LIST_KEY = 64 << 10
_MAX_COVERING_RANGES = 32
_HASH_BYTES = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `rows` to `lookup`, which has few rows per key; `how` is inner or any left join.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise the rows of each hot key
    are salted by their `spread_by` columns across as many tasks as needed, and only that key's
    lookup rows are replicated. Rows with a null key never match and can go to any partition.
    """
    keys = list(keys)
    if not fits_broadcast_join(lookup):
        # Spark estimates a filter or aggregate at its input size; materialize for the actual size.
        lookup = materialize(lookup, "lookup")
    if fits_broadcast_join(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run the salted shuffle join that `lookup_join` falls back to.

    Call this directly when `lookup` is too wide to materialize just to measure its size.
    """
    keys = list(keys)
    hot_keys = F.broadcast(_estimate_hot_keys(rows, keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    salt_hash = F.xxhash64(*spread_by)
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_salts))
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate which keys overflow one task, and materialize them so both join sides agree."""
    rows_per_task = limit(rows.sparkSession, "rowsPerTask")
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_salts")
    salts_per_key = (
        rows.select(keys).sample(fraction, seed=0).groupBy(keys).agg(num_salts)
    )
    hot_keys = (
        salts_per_key.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return materialize(hot_keys, "hot-keys")


def flag_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `may_repeat`, which is false only for rows with a unique key, without shuffling `rows`.

    Duplicates are detected from the narrow key columns alone. If there are too many to broadcast,
    every row is flagged.
    """
    counts = _hash_keys(rows, keys).groupBy("_digest").count()
    return _flag_by_hashes(rows, keys, counts.filter("count > 1"), "may_repeat")


def flag_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only for keys absent from `lookup`, without shuffling `rows`.

    The key columns must have the same types on both sides. If there are too many lookup keys to
    broadcast, every row is flagged.
    """
    return _flag_by_hashes(rows, keys, _hash_keys(lookup, keys).distinct(), flag_col)


def deduplicate_rows(
    rows: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys` and `also`, shuffling only rows whose `keys` may be duplicated."""
    flagged = flag_possible_duplicates(rows, keys)
    deduplicated = flagged.filter("may_repeat").dropDuplicates([*keys, *also])
    return flagged.filter("NOT may_repeat").unionByName(deduplicated).drop("may_repeat")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop wide rows that cannot match `lookup` on `keys`, so a later join does not shuffle them.

    The constraints of `flag_keys` apply; above its broadcast limit all rows are kept.
    """
    return flag_keys(rows, lookup, keys, "_wanted").filter("_wanted").drop("_wanted")


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join wide rows, shuffling only those whose key hash occurs in `excluded`.

    The constraints of `flag_keys` apply; above its broadcast limit this is a plain anti-join.
    """
    flagged = flag_keys(rows, excluded, keys, "_suspect")
    unmatched = flagged.filter("_suspect").join(excluded, list(keys), "left_anti")
    return flagged.filter("NOT _suspect").unionByName(unmatched).drop("_suspect")


def full_join(rows: DataFrame, small_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join wide rows, shuffling only those whose key hash occurs in `small_df`.

    The constraints of `flag_keys` apply; above its broadcast limit this is a plain full join.
    """
    flagged = flag_keys(rows, small_df, keys, "_suspect")
    joined = flagged.filter("_suspect").join(small_df, list(keys), "full")
    unmatched = flagged.filter("NOT _suspect")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("_suspect")


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _coalesce_if_small(rows.select(F.xxhash64(*keys).alias("_digest")))


def _coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce broadcast-sized input, since grouping it in one task is faster than a shuffle."""
    return rows.coalesce(1) if fits_broadcast_join(rows) else rows


def _flag_by_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key hash is in `hashes`, using an IN list or a broadcast join.

    If there are too many hashes for either, every row is flagged.
    """
    if (
        len(hash_rows := hashes.select("_digest").take(_MAX_IN_LIST_HASHES + 1))
        <= _MAX_IN_LIST_HASHES
    ):
        return rows.withColumn(
            flag_col, F.xxhash64(*keys).isin([value for (value,) in hash_rows])
        )
    hashes = materialize(hashes.select("_digest"), "digests")
    if hashes.count() * _HASH_BYTES > limit(rows.sparkSession, "broadcastBytes"):
        return rows.withColumn(flag_col, F.lit(True))
    joined = rows.join(
        F.broadcast(hashes), F.xxhash64(*keys) == hashes["_digest"], "left"
    )
    return joined.withColumn(flag_col, F.isnotnull("_digest")).drop("_digest")


def build_scan_filter(lookup: DataFrame, *columns: str) -> Column:
    """Build a pushdown predicate that skips Parquet row groups with no match in `lookup`.

    This only reduces I/O ahead of a join. Each column's integer or string values become an IN
    list, which Parquet checks against statistics, dictionaries and Bloom filters. Above 20,000
    keys, range predicates are used instead. Columns with nulls in `lookup` are not filtered.
    """
    if (
        key_table := _collect_keys_if_few(lookup.select(*columns), _MOST_LISTED_KEYS)
    ) is not None:
        return _build_in_filter(key_table)
    return reduce(and_, (_build_range_filter(lookup, name) for name in columns))


def apply_scan_filter(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Prefilter `df` with IN lists of scattered `lookup` keys, if few enough for its size."""
    key_table = (
        _collect_keys_if_few(lookup, _get_in_list_limit(df))
        if estimate_size_bytes(df)
        else None
    )
    return df if key_table is None else df.filter(_build_in_filter(key_table))


def plan_partition_pruning(
    df: DataFrame, lookup: DataFrame, partition_expr: Column
) -> tuple[list[int], Column]:
    """Return the partition values for `lookup` and a key filter as in `apply_scan_filter`.

    `partition_expr` must evaluate to an integer in a bounded range.
    """
    with_partition = lookup.withColumn("_partition", partition_expr)
    key_table = _collect_keys_if_few(with_partition, _MOST_LISTED_KEYS)
    key_filter = F.lit(True)
    if key_table is None:
        key_table = with_partition.select("_partition").distinct().toArrow()
    elif len(key_table) <= _get_in_list_limit(df):
        key_filter = _build_in_filter(key_table.drop_columns("_partition"))
    return key_table["_partition"].unique().to_pylist(), key_filter


def is_in_list(expression: str, values: Sequence[int | str]) -> Column:
    """Build an `isin` for long lists, sent to Spark as one SQL string instead of value by value."""

    def to_sql_literal(value: int | str) -> str:
        return (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}"
        )

    literals = ", ".join(map(to_sql_literal, values))
    return F.expr(f"{expression} IN ({literals})") if values else F.lit(False)


def _get_in_list_limit(df: DataFrame) -> int:
    size_based_limit = (
        _FEWEST_LISTED_KEYS + estimate_size_bytes(df) // _BYTES_PER_IN_LIST_KEY
    )
    return min(size_based_limit, _MOST_LISTED_KEYS)


def _collect_keys_if_few(keys: DataFrame, max_keys: int) -> pa.Table | None:
    key_table = _coalesce_if_small(keys).distinct().limit(max_keys + 1).toArrow()
    return key_table if len(key_table) <= max_keys else None


def _build_in_filter(key_table: pa.Table) -> Column:
    non_null_cols = (
        name for name in key_table.column_names if not key_table[name].null_count
    )
    predicates = (
        is_in_list(f"`{name}`", key_table[name].unique().to_pylist())
        for name in non_null_cols
    )
    return reduce(and_, predicates, F.lit(True))


def _build_range_filter(lookup: DataFrame, column: str) -> Column:
    partitioned = (
        lookup.select(column)
        .distinct()
        .repartitionByRange(_MAX_COVERING_RANGES, column)
    )
    range_aggs = F.min(column), F.max(column), F.bool_or(F.isnull(column))
    ranges = partitioned.groupBy(F.spark_partition_id()).agg(*range_aggs).collect()
    predicates = [
        F.col(column).between(low, high) | has_null for _, low, high, has_null in ranges
    ]
    return reduce(or_, predicates)
