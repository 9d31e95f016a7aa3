"""Inverted file (IVF) index over pooled vectors; a search scans only the cells near its query."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliovec.functions.arrays import packed
from foliovec.scaling.joins import (
    is_in_list,
    lookup_join,
    apply_scan_filter,
    plan_partition_pruning,
)
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import DOCUMENT_KEY, POINT_KEY, VECTOR_SIZE
from foliovec.search import balls, cosine
from foliovec.search.cells import CELL_KEY, MAX_CHILDREN, CellLayout, CellTree
from foliovec.search.cosine import DEFAULT_DEPTH, FILTERED_FIELDS, FILTERS
from foliovec.search.probing import CellRanking
from foliovec.storage.tables import KeyedTable
from foliovec.storage.workspace import (
    bloom_filter_options,
    materialize,
    new_folder,
    temporary_tables,
    write_table,
)

_PAYLOAD_COLUMNS = (*FILTERED_FIELDS, "page_number")
_ENTRIES_SCHEMA = (
    "collection_name string, point_id string, cell bigint, vector binary, "
    "file_type string, document_id string, page_number int, closeness float"
)
_OUTPUT_COLUMNS = ("document_id", "page_number", "cell")
_CELLS_PER_GROUP = 32
_MIN_PROBES = 8
_STRAGGLER_FRACTION = 0.05


class VectorIndex:
    """A persisted cell tree and a table of point vectors and payloads, clustered by cell."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tree = CellTree.open(spark, f"{folder}/cells")
        self.size = self.tree.size
        self._layout = CellLayout(_CELLS_PER_GROUP, self.tree.cell_size)
        self.entries = KeyedTable(
            spark,
            f"{folder}/entries",
            _ENTRIES_SCHEMA,
            POINT_KEY,
            self._layout.shelf(),
            sort_by=["collection_name", "cell"],
            options=self._layout.options()
            | bloom_filter_options(
                "point_id", "document_id", values=self.tree.cell_size
            ),
        )
        self._balls_by_version: dict[str, DataFrame] = {}

    @classmethod
    def build(
        cls,
        points: DataFrame,
        folder: str,
        size: int = VECTOR_SIZE,
        fanout: int = MAX_CHILDREN,
    ) -> "VectorIndex":
        """Build an index over all collections in `points`, in a new folder."""
        with temporary_tables(points.sparkSession):
            vectors = materialize(
                pack_searchable_points(
                    repartition_scan(points), *_PAYLOAD_COLUMNS, size=size
                ),
                "vectors",
            )
            CellTree.train(vectors, f"{folder}/cells", size, fanout)
            index = cls(points.sparkSession, folder)
            index.entries.commit(add=index._filed(vectors))
        return index

    def update(
        self, add: DataFrame, remove: DataFrame, label: str | None = None
    ) -> None:
        """Update the index: delete the keys in `remove`, then insert the points in `add`.

        The cell tree is not retrained. Bloom filters locate the entries for small deletes.
        """
        delete_keys = remove.select(POINT_KEY)
        candidates = apply_scan_filter(self.entries.read(), delete_keys)
        deletes = candidates.join(delete_keys, POINT_KEY, "left_semi").select(
            *POINT_KEY, "cell"
        )
        inserts = self._filed(
            pack_searchable_points(add, *_PAYLOAD_COLUMNS, size=self.size)
        )
        self.entries.commit(inserts, self._layout.gathered(deletes), label)

    def search(
        self, queries: DataFrame, depth: int = DEFAULT_DEPTH, probes: int | None = None
    ) -> DataFrame:
        """Return the approximate top `depth` points in each query's collection, with exact cosines.

        Each query scans its `probes` nearest cells, by default the square root of the cell count.
        The probe count grows, up to a full scan, for any query with too few hits, and for all
        queries if their more distant cells still contribute more than a small fraction of the hits.
        """
        null_filters = (F.lit(None).cast("string").alias(name) for name in FILTERS)
        query_vectors = self._asked(queries, F.lit(depth).alias("depth"), *null_filters)
        hits = self._search_until_sure(
            query_vectors, probes or default_probes(self.tree)
        )
        return _rank_hits(hits).drop("document_id", "page_number")

    def saved_searches(self, queries: DataFrame, exact: bool = False) -> DataFrame:
        """Like `search`, but return each query's `top_k` among the points matching its filters.

        A document's points can be in any cell, so a query with a document filter runs an exact
        search over that document. With `exact`, every query returns the same hits as a full scan,
        skipping only the cells that can be pruned by their bounding `balls`.
        """
        query_vectors = self._asked(
            queries, cosine.saved_search_depth(), *FILTERS
        ).filter("depth > 0")
        document_queries, other_queries = _split_by_document_filter(query_vectors)
        hits = self._rank(document_queries, DOCUMENT_KEY)
        if exact:
            cell_hits = balls.search_top_k(
                other_queries, self.tree, self.balls(), self._rank
            )
            return hits.unionByName(cell_hits).drop("cell")
        return _rank_hits(
            hits.unionByName(
                self._search_until_sure(other_queries, default_probes(self.tree))
            )
        )

    def matches(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return all points matching a query's filters with cosine similarity >= `threshold`.

        The search is exact. A higher threshold prunes more cells.
        """

        def find_matches(
            query_vectors: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            entries = self.entries_of(query_vectors.select(join_keys))
            hits = cosine.match_above_threshold(
                entries, query_vectors, threshold, ["point_id"], join_keys, self.size
            )
            return hits.select(
                "query_id", "point_id", "document_id", "page_number", "score"
            )

        query_vectors = self._asked(
            queries, F.lit(float(threshold)).alias("floor"), *FILTERS
        )
        document_queries, other_queries = _split_by_document_filter(query_vectors)
        cell_hits = balls.search_above_thresholds(
            other_queries, self.tree, self.balls(), find_matches
        )
        hits = find_matches(document_queries, DOCUMENT_KEY).union(cell_hits)
        return hits.dropDuplicates(["query_id", "point_id"])

    def balls(self) -> DataFrame:
        """Return each cell's centroid and radius, cached until the next update."""
        if (version := self.entries.version()) not in self._balls_by_version:
            bounding_balls = balls.compute_bounding_balls(
                self.entries.read(), self.tree
            )
            folder = new_folder(self.entries.spark, "balls")
            self._balls_by_version = {version: write_table(bounding_balls, folder)}
        return self._balls_by_version[version]

    def entries_of(self, keys: DataFrame) -> DataFrame:
        """Return the entries matching a row of `keys`, filtering out the rest at the scan."""
        if "cell" in keys.columns:
            partitions, scan_filter = plan_partition_pruning(
                self.entries.read(), keys, self._layout.shelf()
            )
            candidates = self.entries.read(is_in_list("shelf", partitions)).filter(
                scan_filter
            )
        else:
            candidates = apply_scan_filter(self.entries.read(), keys)
        return lookup_join(
            candidates, keys.distinct(), keys.columns, "left_semi", ["point_id"]
        )

    def _asked(self, queries: DataFrame, *columns: Column | str) -> DataFrame:
        return cosine.query_vectors(
            queries, "collection_name", *columns, size=self.size
        )

    def _rank(self, query_vectors: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        scorer = cosine.cosine_scorer(self.size, FILTERED_FIELDS)
        ranking = cosine.filtered_ranking(scorer, on=join_keys, carry=_OUTPUT_COLUMNS)
        return ranking.search(
            self.entries_of(query_vectors.select(join_keys)), query_vectors
        )

    def _probe(self, routed_queries: DataFrame) -> DataFrame:
        ranking = CellRanking(
            cosine.cosine_scorer(self.size, FILTERED_FIELDS),
            item=["point_id"],
            on=["collection_name"],
            carry=_OUTPUT_COLUMNS,
            cells_per_region=self.tree.cells_per_region,
        )
        cells = routed_queries.withColumn("cell", F.explode("cells")).select(CELL_KEY)
        return ranking.search(self.entries_of(cells), routed_queries.drop("remoteness"))

    def _search_until_sure(self, query_vectors: DataFrame, probes: int) -> DataFrame:
        routed_queries = materialize(
            self.tree.nearest_cells(query_vectors, ["query_id"], probes), "probes"
        )
        hits = materialize(self._probe(routed_queries), "hits")

        # Filters leave fewer candidates per cell, so evaluate filtered queries separately.
        partially_probed = routed_queries.filter(F.size("cells") == probes)
        query_stats = (
            partially_probed.join(hits, "query_id", "left")
            .groupBy("query_id", F.isnotnull("filter_file_type").alias("is_filtered"))
            .agg(
                F.expr("count(point_id) < max(depth) AS is_short"),
                F.expr(
                    f"count_if(array_position(cells, cell) > {probes / 2}) AS remote"
                ),
                F.count("point_id").alias("found"),
            )
        )
        has_many_distant_hits = F.sum("remote") > _STRAGGLER_FRACTION * F.sum("found")
        group_stats = (
            query_stats.groupBy("is_filtered")
            .agg(has_many_distant_hits, F.bool_or("is_short"))
            .collect()
        )
        if not any(
            needs_retry or too_few_hits for _, needs_retry, too_few_hits in group_stats
        ):
            return hits
        in_retry_group = F.col("is_filtered").isin(
            [is_filtered for is_filtered, needs_retry, _ in group_stats if needs_retry]
        )
        unconverged = query_stats.filter(in_retry_group | F.col("is_short"))
        retry_queries = routed_queries.select(query_vectors.columns).join(
            unconverged, "query_id", "left_semi"
        )
        converged_hits = hits.join(unconverged, "query_id", "left_anti")
        return converged_hits.unionByName(
            self._search_until_sure(retry_queries, 4 * probes)
        )

    def _filed(self, vectors: DataFrame) -> DataFrame:
        routed_vectors = self.tree.nearest_cells(vectors, POINT_KEY, probes=1)
        return self._layout.gathered(
            routed_vectors.withColumns(balls.build_cell_assignment_columns())
        )


def pack_searchable_points(
    points: DataFrame, *columns: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Select the searchable points and pack their vectors to reduce storage and shuffle cost."""
    searchable_points = cosine.select_searchable_points(points, *columns, size=size)
    return searchable_points.withColumn("vector", packed("vector", size))


def default_probes(tree: CellTree) -> int:
    """Return the initial number of cells to probe per query."""
    return max(_MIN_PROBES, math.isqrt(tree.most_cells))


def _split_by_document_filter(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split queries into those with a `document_id` filter and those without."""
    with_document_id = queries.withColumn("document_id", F.col("filter_document_id"))
    return with_document_id.dropna(subset="document_id"), queries.filter(
        "filter_document_id IS NULL"
    )


def _rank_hits(hits: DataFrame) -> DataFrame:
    """Rank each query's hits by raw score, breaking ties by `point_id`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "point_id")
    )
    return hits.withColumn("hit_rank", rank).drop("cell")
