"""Cluster each collection into cells of similar vectors using a hierarchical k-means tree.

Cells stay about the same size however large a collection grows: the tree gains a level instead.
One level supports half a million vectors, two a quarter of a billion, three over a hundred billion.
Each node is initialized in its own task from a bounded sample of its vectors. A pass over all
vectors then updates each centroid to the mean direction of the vectors assigned to it.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import from_rows, to_rows, normalize_rows
from foliovec.learning import lloyd
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.tiles import BlockJoin, iter_groups
from foliovec.schemas import POINT_KEY
from foliovec.storage import hadoop
from foliovec.storage.workspace import ZSTD_OPTIONS, materialize, write_table

CELL_KEY = ["cell", "collection_name"]
MAX_CHILDREN = 512

_NODES_SCHEMA = "cell bigint, collection_name string, children int, centroids binary"
_ROUTE_SCHEMA = "cells array<bigint>, remoteness array<float>"
_SMALLEST_CELL, _LARGEST_CELL = 64, 1024
_SAMPLES_PER_CHILD = 48
_TRAINING_STEPS = 8
_ROWS_PER_BATCH = 512
_WALKED_AT_ONCE, _OFFERS_AT_ONCE = 4096, 1 << 19
_MAX_PARTITIONS = 4096
_CELLS_PER_REGION = 128

# Maps a level and a cell to the cell IDs and centroids of that node's children.
_ChildLookup = Callable[[int, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CellLayout:
    """Parquet layout for a table clustered by cell, so that a search can skip most other cells.

    `cells_per_group` consecutive cells share a file, and the groups are hashed into a bounded
    number of partitions. A search reads only the partitions and row groups containing its cells.
    """

    cells_per_group: int
    rows_per_row_group: int

    def shelf(self) -> Column:
        """Return an expression for the partition ID of a row's `cell`."""
        return F.pmod(self._group(), F.lit(_MAX_PARTITIONS)).cast("int")

    def gathered(self, df: DataFrame) -> DataFrame:
        """Co-locate each cell group's rows; rebalancing splits groups too large for one task."""
        return (
            df.withColumn("_group", self._group())
            .hint("rebalance", "_group")
            .drop("_group")
        )

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Parquet writer."""
        return {"parquet.block.row.count.limit": str(self.rows_per_row_group)}

    def _group(self) -> Column:
        return F.xxhash64("collection_name", F.expr(f"cell DIV {self.cells_per_group}"))


@dataclass(frozen=True)
class CellTree:
    """A k-means tree with one node table per level. Child i of cell c is c * `MAX_CHILDREN` + i.

    A cell holds about `cell_size` vectors, and the largest collection has about `most_cells` cells.
    """

    levels: Sequence[DataFrame]
    size: int
    most_cells: int
    cell_size: int = _LARGEST_CELL

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CellTree":
        """Load a tree saved by `train`."""
        if (metadata_json := hadoop.read_bytes(spark, f"{folder}/tree.json")) is None:
            raise FileNotFoundError(f"{folder} holds no finished tree")
        metadata = json.loads(metadata_json)
        reader = spark.read.schema(_NODES_SCHEMA)
        paths = (f"{folder}/level-{level}" for level in range(metadata.pop("depth")))
        return cls(
            [reader.parquet(hadoop.escape_glob(path)) for path in paths], **metadata
        )

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        folder: str,
        size: int,
        fanout: int = MAX_CHILDREN,
        thinning: int = 1,
    ) -> "CellTree":
        """Fit a tree to the non-zero `vectors` of any number of collections, and save it.

        `vectors` may be a 1-in-`thinning` sample of the data that the tree will index.
        """
        spark = vectors.sparkSession
        counts = vectors.groupBy("collection_name").agg(
            (F.count("*") * thinning).alias("count")
        )
        (max_count,) = counts.select("count").orderBy(F.desc("count")).first() or (1,)
        cell_size = min(max(2 * math.sqrt(max_count), _SMALLEST_CELL), _LARGEST_CELL)
        depth = max(1, math.ceil(math.log(max_count / cell_size, fanout)))

        levels = []
        assignments = vectors.select(
            *POINT_KEY, "vector", F.lit(0).cast("bigint").alias("cell")
        )
        for level in range(depth):
            if levels:
                routed = _route_to_children(assignments, levels[-1], POINT_KEY, 1, size)
                child_assignments = routed.selectExpr(
                    *POINT_KEY, "vector", "cells[0] AS cell"
                )
                assignments = materialize(child_assignments, "placed", ZSTD_OPTIONS)
            balanced_fanout = F.ceil(
                F.pow(F.col("count") * thinning / cell_size, 1 / (depth - level))
            )
            node_sizes = assignments.groupBy(CELL_KEY).count()
            splits = node_sizes.withColumn(
                "children", F.least(balanced_fanout, F.lit(fanout))
            )
            initial_nodes = materialize(_fit_nodes(assignments, splits, size), "seeded")
            levels.append(
                write_table(
                    _refine_centroids(assignments, initial_nodes, size),
                    f"{folder}/level-{level}",
                )
            )
        max_cells = math.ceil(max_count / cell_size)
        metadata = {
            "size": size,
            "most_cells": max_cells,
            "cell_size": math.ceil(cell_size),
        }
        metadata_json = json.dumps(metadata | {"depth": depth}).encode()
        hadoop.write_bytes(spark, f"{folder}/tree.json", metadata_json)
        return cls(levels, **metadata)

    @property
    def cells_per_region(self) -> int:
        """Number of consecutive cells to search per task; in a multi-level tree they are nearby."""
        return _CELLS_PER_REGION if len(self.levels) > 1 else 1

    def centroids(self) -> DataFrame:
        """Return the packed `centroid` of every leaf cell."""
        centroid_bytes = 4 * self.size
        children = self.levels[-1].withColumn(
            "child", F.expr("explode(sequence(0, children - 1))")
        )
        return children.selectExpr(
            f"cell * {MAX_CHILDREN} + child AS cell",
            "collection_name",
            f"substr(centroids, child * {centroid_bytes} + 1, {centroid_bytes}) AS centroid",
        )

    def describe(
        self,
        df: DataFrame,
        key: Sequence[str],
        columns_ddl: str,
        encode: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
    ) -> DataFrame:
        """Replace each `vector` with its `cell` and the output of `encode(vectors, centroids)`.

        `columns_ddl` is the schema of that output. Encoding runs in the last routing step, to
        avoid moving the vectors out of its tasks.
        """
        size = self.size
        depth = len(self.levels)
        passthrough_schema = df.drop("vector").schema
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(f"cell bigint, {columns_ddl}")]
        )

        def assign_and_encode(
            block: pa.Table, cells: np.ndarray, centroids: np.ndarray
        ) -> pa.Table:
            vectors = to_rows(block["vector"], size)
            children = _nearest_centroids(vectors, centroids, 1)[0].ravel()
            new_columns = [
                pa.array(cells[children]),
                *encode(vectors, centroids[children]),
            ]
            return pa.table(
                block.select(passthrough_schema.names).columns + new_columns,
                schema.names,
            )

        def encode_from_parent(block: pa.Table, node: pa.Table) -> pa.Table:
            return assign_and_encode(block, *_get_children(node, size))

        def encode_from_root(block: pa.Table, nodes: pa.Table) -> pa.Table:
            child_lookup = _make_child_lookup(nodes, size)
            parents, _ = _beam_search(
                to_rows(block["vector"], size), child_lookup, [1] * (depth - 1)
            )
            groups = iter_groups(
                block.append_column("cell", parents.flatten()), ["cell"]
            )
            return pa.concat_tables(
                assign_and_encode(group, *child_lookup(depth - 1, *parent_key))
                for parent_key, group in groups
            )

        if (
            encoded := self._in_one_step(df, key, encode_from_root, schema)
        ) is not None:
            return encoded
        assignments = df.withColumn("cell", F.lit(0).cast("bigint"))
        for level in self.levels[:-1]:
            routed = _route_to_children(assignments, level, key, 1, size)
            assignments = routed.select(*df.columns, F.col("cells")[0].alias("cell"))
        return BlockJoin(encode_from_parent, schema, CELL_KEY, key, ["cell"]).run(
            assignments, self.levels[-1]
        )

    def nearest_cells(
        self, df: DataFrame, key: Sequence[str], probes: int, beam: int | None = None
    ) -> DataFrame:
        """Add the `probes` nearest `cells` of each `vector`, nearest first, and their `remoteness`.

        `remoteness` is the negative cosine similarity to the centroid. A beam search keeps the
        best `beam` nodes (default: `probes`) at each level. A collection not seen in training is
        treated as a single cell. Rows are shuffled only if the tree is too large to broadcast.
        """
        levels, size = self.levels, self.size
        widths = [beam or probes] * (len(levels) - 1) + [probes]

        def route(block: pa.Table, nodes: pa.Table) -> pa.Table:
            vectors = to_rows(block["vector"], size)
            cells, distances = _beam_search(
                vectors, _make_child_lookup(nodes, size), widths
            )
            return block.append_column("cells", cells).append_column(
                "remoteness", distances
            )

        schema = StructType([*df.schema, *StructType.fromDDL(_ROUTE_SCHEMA)])
        if (routed := self._in_one_step(df, key, route, schema)) is not None:
            return routed
        routed = _route_to_children(df, levels[0], key, widths[0], self.size)
        for level, width in zip(levels[1:], widths[1:], strict=True):
            branches = routed.withColumn("cell", F.explode("cells")).drop(
                "cells", "remoteness"
            )
            routed = _route_to_children(
                branches, level, key, width, self.size, keep_vector=widths[0] == 1
            )
            if widths[0] > 1:
                candidates = F.flatten(
                    F.collect_list(F.arrays_zip("remoteness", "cells"))
                )
                best = F.slice(F.sort_array(candidates), 1, width).alias("best")
                top_cells = (
                    routed.groupBy(*key)
                    .agg(best)
                    .select(*key, "best.cells", "best.remoteness")
                )
                routed = df.join(top_cells, list(key))
        return routed

    def _in_one_step(
        self,
        df: DataFrame,
        key: Sequence[str],
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame | None:
        """Broadcast all levels to `kernel`; return None if the tree has one level or is too large.

        Routing level by level needs a Python worker per level, and a shuffle to merge a beam.
        """
        if len(self.levels) == 1:
            return None
        level_nodes = (
            nodes.withColumn("level", F.lit(n)) for n, nodes in enumerate(self.levels)
        )
        join = BlockJoin(kernel, schema, ["collection_name"], key)
        return join.run_if_small(df, reduce(DataFrame.union, level_nodes))


def _fit_nodes(assignments: DataFrame, splits: DataFrame, size: int) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        points = normalize_rows(to_rows(sample["vector"], size)).astype(np.float32)
        seeds = lloyd.init_random_centres(points, sample["children"][0].as_py())
        centroids = normalize_rows(
            lloyd.refine_centres(points, seeds, _TRAINING_STEPS)
        ).astype("<f4")
        node = sample.select(CELL_KEY).slice(0, 1)
        node = node.append_column("children", pa.array([len(centroids)], pa.int32()))
        return node.append_column("centroids", pa.array([centroids.tobytes()]))

    with_splits = lookup_join(
        assignments, splits, CELL_KEY, "inner", spread_by=["point_id"]
    )
    hash_bucket = F.pmod(F.xxhash64("point_id", "cell"), F.col("count"))
    sample = with_splits.filter(hash_bucket < F.col("children") * _SAMPLES_PER_CHILD)
    return sample.groupBy(CELL_KEY).applyInArrow(fit, _NODES_SCHEMA)


def _refine_centroids(assignments: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Run one Lloyd iteration over all vectors, shuffling only sums per centroid component."""

    def compute_partial_sums(block: pa.Table, node: pa.Table) -> pa.Table:
        centroids = to_rows(node["centroids"], size)
        vectors = normalize_rows(to_rows(block["vector"], size)).astype(np.float32)
        children = lloyd.nearest_centres(vectors, centroids)
        sums = lloyd.sums_by_centre(vectors, children, len(centroids)).ravel()
        slots = np.flatnonzero(sums)
        keys = block.select(CELL_KEY).take(np.zeros_like(slots))
        return keys.append_column("slot", [slots]).append_column("total", [sums[slots]])

    def update_centroids(node: pa.Table, totals: pa.Table) -> pa.Table:
        centroids = to_rows(node["centroids"], size)
        sums = np.zeros(centroids.shape)
        sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        updated = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        ).astype("<f4")
        return node.drop_columns("centroids").append_column(
            "centroids", [[updated.tobytes()]]
        )

    schema = StructType.fromDDL(
        "cell bigint, collection_name string, slot int, total double"
    )
    partial_sums = BlockJoin(
        compute_partial_sums, schema, CELL_KEY, ["point_id"], ["cell"]
    ).run(assignments, nodes)
    totals = partial_sums.groupBy(*CELL_KEY, "slot").agg(F.sum("total").alias("total"))
    return (
        nodes.groupBy(CELL_KEY)
        .cogroup(totals.groupBy(CELL_KEY))
        .applyInArrow(update_centroids, _NODES_SCHEMA)
    )


def _route_to_children(
    df: DataFrame,
    nodes: DataFrame,
    key: Sequence[str],
    probes: int,
    size: int,
    keep_vector: bool = True,
) -> DataFrame:
    """Find each row's nearest children of its matching `nodes`, as `cells` and `remoteness`.

    A row matches the node of its `cell` if it has that column, else all nodes of its collection.
    """

    def route(block: pa.Table, parents: pa.Table) -> pa.Table:
        cells, centroids = _get_children(parents, size)
        nearest, distances = _nearest_centroids(
            to_rows(block["vector"], size), centroids, probes
        )
        routed = block.append_column("cells", from_rows(cells[nearest]))
        return routed.append_column("remoteness", from_rows(distances))

    passthrough = df.drop("cell") if keep_vector else df.select(*key)
    route_fields = StructType.fromDDL(_ROUTE_SCHEMA)
    join_keys = [name for name in CELL_KEY if name in df.columns]
    return BlockJoin(
        route, StructType([*passthrough.schema, *route_fields]), join_keys, key
    ).run(df, nodes)


def _get_children(parents: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the child cell IDs and centroids of `parents`, or one default cell if it is empty."""
    if not parents.num_rows:
        return np.zeros(1, np.int64), np.zeros((1, size), np.float32)
    child_counts = zip(
        parents["cell"].to_numpy(), parents["children"].to_numpy(), strict=True
    )
    cells = np.concatenate(
        [cell * MAX_CHILDREN + np.arange(n) for cell, n in child_counts]
    )
    return cells, to_rows(parents["centroids"], size)


def _make_child_lookup(nodes: pa.Table, size: int) -> _ChildLookup:
    nodes_by_key = dict(iter_groups(nodes, ["level", "cell"]))
    return cache(lambda *key: _get_children(nodes_by_key.get(key, nodes[:0]), size))


def _beam_search(
    vectors: np.ndarray, child_lookup: _ChildLookup, widths: Sequence[int]
) -> list[pa.ListArray]:
    """Return each vector's nearest cells and negative cosines, using per-level beam `widths`."""
    width_pairs = zip([1, *widths], widths, strict=False)
    max_candidates = max(beam * min(width, MAX_CHILDREN) for beam, width in width_pairs)
    batch_size = min(max(1, _OFFERS_AT_ONCE // max_candidates), _WALKED_AT_ONCE)
    results = []
    for start in range(0, len(vectors), batch_size):
        unit_vectors = normalize_rows(vectors[start : start + batch_size]).astype(
            np.float32
        )
        cells = np.zeros((len(unit_vectors), 1), np.int64)
        for level, width in enumerate(widths):
            cells, distances = _nearest_children(
                unit_vectors, cells, child_lookup, level, width
            )
        is_valid = cells >= 0
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        results.append(
            [pa.ListArray.from_arrays(offsets, x[is_valid]) for x in (cells, distances)]
        )
    return [pa.concat_arrays(arrays) for arrays in zip(*results, strict=True)]


def _nearest_children(
    unit_vectors: np.ndarray,
    parents: np.ndarray,
    child_lookup: _ChildLookup,
    level: int,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest children of `parents` and negative cosines, padded with cell -1."""
    children_by_parent = {
        parent: child_lookup(level, parent)
        for parent in np.unique(parents[parents >= 0])
    }
    shape = (
        *parents.shape,
        min(width, max(len(children) for children, _ in children_by_parent.values())),
    )
    cells = np.full(shape, -1, np.int64)
    distances = np.full(shape, np.inf, np.float32)
    for parent, (children, centroids) in children_by_parent.items():
        rows, branches = np.nonzero(parents == parent)
        nearest, child_distances = _smallest_k(unit_vectors[rows] @ -centroids.T, width)
        cells[rows, branches, : nearest.shape[1]] = children[nearest]
        distances[rows, branches, : nearest.shape[1]] = child_distances
    top_indices, distances = _smallest_k(distances.reshape(len(parents), -1), width)
    cells = np.take_along_axis(cells.reshape(len(parents), -1), top_indices, axis=1)
    return np.take_along_axis(cells, np.lexsort((cells, distances)), axis=1), distances


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and negative cosines of each vector's `k` nearest centroids."""
    unit_vectors = normalize_rows(vectors).astype(np.float32)
    batches = np.split(
        unit_vectors, range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH)
    )
    results = [_smallest_k(batch @ -centroids.T, k) for batch in batches]
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's `k` smallest entries, smallest first."""
    k = min(k, values.shape[1])
    if k == 1:
        return values.argmin(axis=1, keepdims=True), values.min(axis=1, keepdims=True)
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(values, indices, axis=1).argsort(axis=1)
    indices = np.take_along_axis(indices, order, axis=1)
    return indices, np.take_along_axis(values, indices, axis=1)
