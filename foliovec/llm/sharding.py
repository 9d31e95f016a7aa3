"""Partition a corpus into equal-sized shards with a k-d tree, using only built-in expressions.

Each node is split at its weighted median along its widest dimension, so each shard covers a
compact bounding box of the metadata that readers can use for data skipping. All nodes at a level
are split together. Exact medians are found by iteratively refining histograms that are aggregated
map-side: the rows are not shuffled, and only the tree itself, one row per node, is collected.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foliovec.scaling.joins import flag_possible_duplicates, lookup_join
from foliovec.scaling.ordering import number_rows
from foliovec.storage.workspace import materialize, write_parquet

# A row's sort key on an axis packs its coordinate, group hash and id hash, in that order. A split
# can therefore separate tied coordinates, and only divides a group if it falls within that group.
_COORDINATE_BITS, _HASH_BITS = 18, 22
_NUM_BINS = 4096
# Groups no larger than this fraction of a shard, or than the largest row, are never split.
_SMALL_GROUP_FRACTION = 0.005


class _Search(NamedTuple):
    """The key range containing a node's split point, and how many of its bytes belong below it."""

    axis: int
    low: int
    high: int
    wanted: int
    bin_width: int

    @classmethod
    def between(cls, axis: int, low: int, high: int, target_size: int) -> "_Search":
        """Create a search with bins aligned to group boundaries, unless only one group remains."""
        unit = 1 if _is_same_group(low, high) else 1 << _HASH_BITS
        low -= low % unit
        return cls(
            axis, low, high, target_size, ((high - low) // unit // _NUM_BINS + 1) * unit
        )


class _Split(NamedTuple):
    """A node split that routes rows with a key >= `key` on `axis` to the child node `upper`."""

    axis: int
    key: int
    upper: int


_SEARCH_SCHEMA = (
    "struct<axis: int, low: bigint, high: bigint, wanted: bigint, bin_width: bigint>"
)
_SPLIT_SCHEMA = "struct<axis: int, key: bigint, upper: int>"


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | str | None = None,
) -> DataFrame:
    """Add `shard` and a consecutive per-shard `slot` to metadata `df` with `doc_id` and `size`.

    Pass either the number of `shards`, or `target_bytes` to derive it. Shard sizes deviate from
    the mean by at most about the largest row size, or half a percent. A `group` no larger than
    that always stays in one shard; a larger one is divided only if a split point falls within it.
    Numeric dimensions are min-max scaled, other types are hashed, and slots are ordered by id.

    Null and non-finite coordinates are treated as the minimum, null or negative sizes as 0, and
    null groups as ungrouped. Duplicate rows share a shard but get distinct slots. Existing `shard`
    and `slot` columns are replaced, and other columns are preserved. Empty input returns no rows,
    and very small input can leave shards empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give a positive number of either shards or target_bytes")
    points = _points(df.drop("shard", "slot"), dimensions, group)
    total_size, max_size = (
        size or 0 for size in points.agg(F.sum("size"), F.max("size")).first()
    )
    shards = shards or max(1, math.ceil(total_size / target_bytes))
    small_group_bytes = max(max_size, _SMALL_GROUP_FRACTION * total_size / shards)

    # A node's id is its first shard id; `spans` maps each node to the number of shards it covers.
    levels, spans = [], {0: shards}
    while spans := {node: span for node, span in spans.items() if span > 1}:
        assigned = points.withColumn("shard", _traverse_splits(levels))
        searches = _init_split_searches(assigned, spans, len(dimensions))
        upper = {node: node + span // 2 for node, span in spans.items()}
        splits = _weighted_medians(assigned, searches, small_group_bytes).items()
        levels.append(
            {
                node: _Split(searches[node].axis, key, upper[node])
                for node, key in splits
            }
        )
        spans = {node: span // 2 for node, span in spans.items()} | {
            upper[node]: span - span // 2 for node, span in spans.items()
        }

    assigned = points.select(
        "row", "row.doc_id", "size", _traverse_splits(levels).alias("shard")
    )
    numbered = number_rows(assigned, ["shard"], ["doc_id", "size"])
    return numbered.select("row.*", "shard", (F.col("row_number") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    join_keys: Sequence[str] = ("doc_id",),
) -> None:
    """Write `docs` to new `shard=<n>` partitions, ordered by their slots in `assignments`.

    Large shards are written by multiple tasks as multiple files. Rows are matched to assignments
    by a null-safe join on `join_keys`. Rows with the same key each get one of its assignments in
    arbitrary order, so include any columns needed to distinguish them. Unmatched rows are dropped,
    existing `shard` and `slot` columns are replaced, and empty input produces a directory with no
    partitions.
    """
    key_struct = F.struct(*join_keys).alias("key")
    rows = docs.drop("shard", "slot").select(key_struct, F.struct("*").alias("row"))
    slots = assignments.select(key_struct, "shard", "slot")
    assigned = _number_duplicates(rows).join(_number_duplicates(slots), ["key", "copy"])
    ordered = assigned.select("row.*", "shard", "slot").orderBy("shard", "slot")
    write_parquet(ordered, output_dir, ["shard"])


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add `copy`, a 1-based row number per `key`. Only possible duplicates are shuffled."""
    flagged = flag_possible_duplicates(df, ["key"])
    candidates = flagged.filter("may_repeat").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered = number_rows(materialize(candidates, "repeated"), ["key"], ["serial"])
    unique_rows = flagged.filter("NOT may_repeat").select(
        *df.columns, F.lit(1).alias("copy")
    )
    return unique_rows.union(numbered.select(*df.columns, "row_number"))


def _points(
    df: DataFrame, dimensions: Sequence[Column | str], group: Column | str | None
) -> DataFrame:
    """Return each `row` with its `size` and packed sort `keys`, one per dimension."""
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    coords = df.select(F.struct("*"), "doc_id" if group is None else group, *dimensions)
    coords = coords.toDF("row", "group", *axes)

    def to_coordinate(axis: str) -> Column:
        if not isinstance(coords.schema[axis].dataType, NumericType):
            return F.when(F.isnotnull(axis), F.xxhash64(axis).cast("double"))
        return F.when(
            F.abs(F.col(axis).cast("double")) < math.inf, F.col(axis).cast("double")
        )

    group_hash = F.nvl2(
        "group", F.xxhash64("group"), F.xxhash64(F.lit("alone"), "row.doc_id")
    )
    coords = coords.withColumns(
        {"group": group_hash} | {axis: to_coordinate(axis) for axis in axes}
    )
    coords = materialize(coords, "coordinates")
    ranges = coords.agg(*(F.array(F.min(axis), F.max(axis)) for axis in axes)).first()
    # All rows in a group use the group's minimum coordinate on each axis.
    min_coords = F.array(*(F.min(axis) for axis in axes)).alias("corner")
    group_mins = (
        coords.groupBy("group")
        .agg(min_coords, F.count("*").alias("rows"))
        .filter("rows > 1")
    )

    def build_sort_key(index: int, low: float | None, high: float | None) -> Column:
        value = F.coalesce(F.col("corner")[index], axes[index])
        scaled = F.try_divide(
            value - F.lit(low), F.lit(high).cast("double") - F.lit(low)
        )
        packed = F.floor(F.coalesce(scaled, F.lit(0.0)) * ((1 << _COORDINATE_BITS) - 1))
        for tie_breaker in (F.col("group"), F.xxhash64("row.doc_id")):
            packed = F.shiftleft(packed, _HASH_BITS) + F.pmod(
                tie_breaker, F.lit(1 << _HASH_BITS)
            )
        return packed

    keys = F.array(
        *(build_sort_key(index, *bounds) for index, bounds in enumerate(ranges))
    )
    size = F.greatest(F.col("row.size").cast("long"), F.lit(0))
    joined = lookup_join(
        coords, group_mins, ["group"], "left", spread_by=["row.doc_id"]
    )
    return materialize(
        joined.select("row", size.alias("size"), keys.alias("keys")), "points"
    )


def _init_split_searches(
    points: DataFrame, spans: Mapping[int, int], num_axes: int
) -> dict[int, _Search]:
    """Initialize the split point search for each non-empty node in `spans`."""
    keys = [F.col("keys")[axis] for axis in range(num_axes)]
    bounding_box = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    searches = {}
    for node, size, bounds in (
        points.groupBy("shard").agg(F.sum("size"), bounding_box).collect()
    ):
        if span := spans.get(node):
            widths = [high - low for low, high in bounds]
            axis = widths.index(max(widths))
            searches[node] = _Search.between(
                axis, *bounds[axis], size * (span // 2) // span
            )
    return searches


def _weighted_medians(
    points: DataFrame, searches: Mapping[int, _Search], small_group_bytes: float
) -> dict[int, int]:
    """Return the first key of each node's upper child. Each pass narrows searches to one bin."""
    in_range = "keys[search.axis] BETWEEN search.low AND search.high"
    bin_number = F.expr("(key - search.low) DIV search.bin_width AS bin")
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("bin"))
    split_keys = {}
    while searches:
        median_bins = (
            points.withColumn(
                "search",
                F.get(
                    _array_literal(_index_by_node(searches), _SEARCH_SCHEMA), "shard"
                ),
            )
            .withColumn("key", F.expr(f"if({in_range}, keys[search.axis], NULL)"))
            .groupBy("shard", "search.wanted", bin_number)
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("size"),
            )
            .filter("low IS NOT NULL")
            .withColumn("rest", F.col("wanted") - cumulative_size + F.col("size"))
            .filter("rest <= size")
            .groupBy("shard")
            .agg(F.min(F.struct("low", "high", "rest", "size")))
        )
        next_searches = {}
        for node, (low, high, remaining, size) in median_bins.collect():
            if low == high or (_is_same_group(low, high) and size <= small_group_bytes):
                split_keys[node] = low if 2 * remaining < size else high + 1
            else:
                next_searches[node] = _Search.between(
                    searches[node].axis, low, high, remaining
                )
        searches = next_searches
    return split_keys


def _is_same_group(key: int, other_key: int) -> bool:
    return key >> _HASH_BITS == other_key >> _HASH_BITS


def _traverse_splits(levels: Sequence[Mapping[int, _Split]]) -> Column:
    """Return a column with the leaf node reached by routing a row's `keys` through `levels`."""

    def descend(node: Column, splits: Column) -> Column:
        split = F.get(splits, node)
        return F.when(
            F.col("keys")[split["axis"]] >= split["key"], split["upper"]
        ).otherwise(node)

    return F.aggregate(
        _array_literal(list(map(_index_by_node, levels)), f"array<{_SPLIT_SCHEMA}>"),
        F.lit(0),
        descend,
    )


def _index_by_node(records: Mapping[int, NamedTuple]) -> list[dict | None]:
    nodes = range(max(records, default=0) + 1)
    return [records[node]._asdict() if node in records else None for node in nodes]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
