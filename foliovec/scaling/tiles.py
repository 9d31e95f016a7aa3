"""Block nested-loop join of two DataFrames using NumPy, without materializing row pairs.

Pairwise vector scoring is a matrix product of which only a few results are kept. A kernel
receives one block of rows and one block of the side table with the same join key (`on`), and
returns only the results it needs. Each matching pair of rows is processed exactly once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliovec.functions.arrays import group_row_indices
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import limit, estimate_row_bytes
from foliovec.storage.workspace import materialize

_SMALL_TABLE_ROWS = 256
_FIRST_FOLD_BYTES = 4 << 20
_MOST_HELD_BYTES = 64 << 20
_AXES = ("_across", "_down")
# Size of a streamed tile as multiples of `tileBytes`, for the rows and the side table.
_STREAMED_SCALE_FACTORS = (4, 16)


@dataclass(frozen=True)
class BlockJoin:
    """A join that applies a kernel to each pair of blocks with the same join key.

    `row_id` and `side_id` are the columns hashed to split a large group into blocks. Without
    a `side_id`, each row is passed to the kernel once with all side rows for its key, even if
    there are none; the caller must then bound the side rows per key. `combine`, if given, is a
    map-side combiner that reduces a task's results before they are emitted.
    """

    kernel: Callable[[pa.Table, pa.Table], pa.Table]
    schema: StructType
    on: Sequence[str]
    row_id: Sequence[str]
    side_id: Sequence[str] = ()
    combine: Callable[[pa.Table], pa.Table] | None = None

    def run(
        self, rows: DataFrame, side: DataFrame, has_copies: bool = False
    ) -> DataFrame:
        """Broadcast `side` if it is small, to avoid shuffling `rows`; otherwise join in tiles.

        Duplicate rows would skew one tile, so `has_copies` deduplicates them before tiling.
        """
        if (broadcast_result := self.run_if_small(rows, side)) is not None:
            return broadcast_result
        distinct_rows = (
            rows.dropDuplicates([*self.on, *self.row_id]) if has_copies else rows
        )
        return self.run_in_tiles(distinct_rows, side)

    def run_if_small(self, rows: DataFrame, side: DataFrame) -> DataFrame | None:
        """Run as a broadcast join, or return None if `side` exceeds the broadcast limit."""
        side_table = _collect_if_small(side)
        return None if side_table is None else self._against(rows, side_table)

    def run_in_tiles(self, rows: DataFrame, side: DataFrame) -> DataFrame:
        """Shuffle both tables into tiles of bounded size; a hot key becomes a grid of tiles."""
        row_columns = rows.columns
        side_columns = side.columns
        tile_key = [*self.on, *_AXES]

        def process_tile(row_tile: pa.Table, side_tile: pa.Table) -> pa.Table:
            return self._apply(
                row_tile.select(row_columns), side_tile.select(side_columns)
            )

        row_tiles, side_tiles = (
            df.groupBy(tile_key) for df in self._tiled(rows, side, (1, 1))
        )
        return row_tiles.cogroup(side_tiles).applyInArrow(process_tile, self.schema)

    def run_streamed(
        self, rows: DataFrame, side: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Like `run_in_tiles`, but buffer a tile's rows, sorted by `order_by`, and stream its side.

        Tiles can thus be several times larger, and fewer rows are replicated across a grid.
        """
        row_columns = rows.columns
        side_columns = side.columns
        tile_key = [*self.on, *_AXES]
        side_aliases = [f"_side_{name}" for name in side_columns]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key, buffer = None, []
            for batch in batches:
                for (*key, is_side), group in iter_groups(
                    pa.table(batch), [*tile_key, "_is_side"]
                ):
                    if key != current_key:
                        current_key, buffer = key, []
                    if not is_side:
                        buffer.append(group.select(row_columns))
                    elif buffer:
                        side_block = group.select(side_aliases).rename_columns(
                            side_columns
                        )
                        yield from self._apply(
                            pa.concat_tables(buffer), side_block
                        ).to_batches()

        row_tiles, side_tiles = self._tiled(rows, side, _STREAMED_SCALE_FACTORS)
        aliased_columns = (F.col(name).alias(f"_side_{name}") for name in side_columns)
        side_tiles = side_tiles.select(
            *tile_key, *aliased_columns, F.lit(True).alias("_is_side")
        )
        row_tiles = row_tiles.withColumn("_is_side", F.lit(False))
        tiles = row_tiles.unionByName(side_tiles, allowMissingColumns=True).repartition(
            *tile_key
        )
        return tiles.sortWithinPartitions(*tile_key, "_is_side", *order_by).mapInArrow(
            process_partition, self.schema
        )

    def _tiled(
        self, rows: DataFrame, side: DataFrame, scale_factors: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return both tables with each row replicated to every tile it belongs to."""
        grids = self._grids(rows, side, scale_factors)

        def assign_tiles(
            df: DataFrame, id_columns: Sequence[str], hash_axis: str, replica_axis: str
        ) -> DataFrame:
            if self.on:
                with_grid = lookup_join(
                    df, grids, self.on, "inner", spread_by=id_columns
                )
            else:
                row_blocks, side_blocks = grids.first() or (1, 1)
                with_grid = df.withColumns(
                    {"_across": F.lit(row_blocks), "_down": F.lit(side_blocks)}
                )
            # Re-alias the columns to avoid ambiguous references in a self-join.
            return with_grid.select(
                *(F.col(name).alias(name) for name in df.columns),
                F.pmod(F.xxhash64(*id_columns), F.col(hash_axis)).alias(hash_axis),
                F.expr(f"explode(sequence(0L, {replica_axis} - 1))").alias(
                    replica_axis
                ),
            )

        row_tiles = assign_tiles(rows, self.row_id, "_across", "_down")
        return row_tiles, assign_tiles(
            side, self.side_id or self.on, "_down", "_across"
        )

    def _grids(
        self, rows: DataFrame, side: DataFrame, scale_factors: Sequence[int]
    ) -> DataFrame:
        """Compute the number of row blocks (`_across`) and side blocks (`_down`) per join key."""
        tile_bytes = limit(rows.sparkSession, "tileBytes")
        row_sizes = rows.select(
            *self.on, estimate_row_bytes(rows).alias("_across")
        ).unionByName(
            side.select(*self.on, estimate_row_bytes(side).alias("_down")),
            allowMissingColumns=True,
        )
        block_counts = (
            F.ceil(F.sum(axis) / (factor * tile_bytes)).alias(axis)
            for axis, factor in zip(_AXES, scale_factors, strict=True)
        )
        grids = row_sizes.groupBy(*self.on).agg(*block_counts)
        if not self.side_id:
            grids = grids.withColumn("_down", F.lit(1))
        return materialize(grids.dropna(), "grids")

    def _against(self, rows: DataFrame, side: pa.Table) -> DataFrame:
        side_broadcast = rows.sparkSession.sparkContext.broadcast(side.combine_chunks())

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            side_by_key = dict(_group_by_key(side_broadcast.value, self.on))
            empty_side = side_broadcast.value.schema.empty_table()
            results = (
                self._apply(block, side_by_key.get(key, empty_side))
                for batch in batches
                for key, block in _group_by_key(pa.Table.from_batches([batch]), self.on)
            )
            for result in (
                combine_incrementally(results, self.combine)
                if self.combine
                else results
            ):
                yield from result.to_batches()

        return rows.mapInArrow(process_partition, self.schema)

    def _apply(self, rows: pa.Table, side: pa.Table) -> pa.Table:
        schema = to_arrow_schema(self.schema.toNullable())
        if not rows.num_rows or (self.side_id and not side.num_rows):
            return schema.empty_table()
        result = self.kernel(rows, side)
        return (
            result.select(schema.names).cast(schema)
            if len(result)
            else schema.empty_table()
        )


def iter_groups(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each key and its rows in order of first appearance. Contiguous groups are zero-copy."""
    groups = (
        indices.values.to_numpy()
        for indices in group_row_indices(table, keys)["row_list"]
    )
    for indices in sorted(groups, key=np.min):
        start, count = indices.min(), len(indices)
        group = (
            table.slice(start, count)
            if indices.max() < start + count
            else table.take(indices)
        )
        yield tuple(group[key][0].as_py() for key in keys), group


def combine_incrementally(
    results: Iterator[pa.Table], combine: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.Table]:
    """Combine buffered results whenever the buffer doubles, and flush it if it stays too large."""
    buffer, buffered_bytes, combine_threshold = [], 0, _FIRST_FOLD_BYTES
    for result in filter(len, results):
        buffer.append(result)
        if (buffered_bytes := buffered_bytes + result.nbytes) > combine_threshold:
            buffer = [combine(pa.concat_tables(buffer))]
            if buffer[0].nbytes > _MOST_HELD_BYTES:
                yield buffer.pop()
            buffered_bytes = sum(table.nbytes for table in buffer)
            combine_threshold = max(_FIRST_FOLD_BYTES, 2 * buffered_bytes)
    if buffer:
        yield buffer[0] if len(buffer) == 1 else combine(pa.concat_tables(buffer))


def _collect_if_small(side: DataFrame) -> pa.Table | None:
    """Collect `side` if it fits the broadcast limit. Short tables are measured on the driver."""
    max_bytes = limit(side.sparkSession, "broadcastBytes")
    head = side.limit(_SMALL_TABLE_ROWS + 1).toArrow()
    if head.num_rows <= _SMALL_TABLE_ROWS:
        return head if head.nbytes <= max_bytes else None
    return (
        side.toArrow()
        if side.agg(F.sum(estimate_row_bytes(side))).first()[0] <= max_bytes
        else None
    )


def _group_by_key(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    if not keys:
        yield (), table
        return
    groups = group_row_indices(table, keys)
    group_keys = zip(*(groups[key].to_pylist() for key in keys), strict=True)
    for group_key, indices in zip(group_keys, groups["row_list"], strict=True):
        yield group_key, table.take(indices.values)
