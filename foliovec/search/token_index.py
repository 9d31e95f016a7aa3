"""An inverted file (IVF) index of page tokens for late-interaction search.

Tokens are assigned to cells like pooled vectors, so the number of centroids grows with the data. A
posting stores a norm and 16 bytes of `ResidualCodes` instead of a vector. Each query token reads the
postings in its nearest cells, scores them with lookup tables and keeps the top pages. As in XTR
(Lee et al., 2023), the score of a page that a token did not retrieve is imputed as that token's
lowest retrieved score. The sum over tokens estimates the late-interaction score, and full matrices
are read only for the top candidates.

Pages can be added and removed incrementally. New tokens are encoded with the existing cells and
codebooks, and a delete writes one tombstone per page that hides its postings in every cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliovec.functions.arrays import from_rows, packed, to_rows, normalize_rows
from foliovec.scaling.joins import (
    is_in_list,
    lookup_join,
    apply_scan_filter,
    plan_partition_pruning,
    deduplicate_rows,
)
from foliovec.scaling.ordering import top_k_distinct_per_group
from foliovec.scaling.sizes import leaves_cores_idle, repartition_scan
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.search.cells import CELL_KEY, CellLayout, CellTree
from foliovec.search.cosine import DEFAULT_DEPTH
from foliovec.search.probing import CellRanking
from foliovec.search.ranking import Ranking, Scorer, rank_by_score
from foliovec.search.residuals import SAMPLED_TOKENS, ResidualCodes, compute_residuals
from foliovec.search.tokens import late_scores, score_pairs, usable
from foliovec.search.vector_index import default_probes
from foliovec.storage.models import load_arrays, save_arrays
from foliovec.storage.tables import KeyedTable
from foliovec.storage.workspace import (
    bloom_filter_options,
    materialize,
    temporary_tables,
)

_PAGE_KEY_SCHEMA = "run_id bigint, page_number int"
_CODES_SCHEMA = "length float, codes binary"
_POSTINGS_SCHEMA = f"{_PAGE_KEY_SCHEMA}, token int, collection_name string, cell bigint, {_CODES_SCHEMA}"
_TOKEN_KEY = [*PAGE_KEY, "token"]
# Tombstones have no cell, so they go in a dedicated partition that every search reads.
_REMOVALS = -1
_LAYOUT = CellLayout(cells_per_group=512, rows_per_row_group=4096)
# Train the tree on all tokens up to this limit; beyond it, downsample by a factor of at most 16.
_FITTED_TOKENS, _MOST_THINNING = 1 << 20, 16
_QUERY_TOKEN_KEY = ["query_id", "query_token"]
_EVIDENCE_COLUMNS = ["shortlist_rank", "lead", "remote_lead"]
_CANDIDATES_PER_HIT = 8
_STRAGGLER_FRACTION = 0.1


class TokenIndex:
    """A persisted cell tree, quantized token `postings` by cell, and packed page `matrices`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tree = CellTree.open(spark, f"{folder}/cells")
        self.size = self.tree.size
        self.codes = ResidualCodes(
            np.float32(load_arrays(spark, f"{folder}/codes")["codebooks"])
        )
        self._pages = _page_table(spark, folder)
        self._postings = KeyedTable(
            spark,
            f"{folder}/postings",
            _POSTINGS_SCHEMA,
            PAGE_KEY,
            F.when(F.isnull("cell"), _REMOVALS).otherwise(_LAYOUT.shelf()),
            sort_by=["cell", *_TOKEN_KEY],
            options=_LAYOUT.options(),
        )

    @property
    def matrices(self) -> DataFrame:
        """The indexed pages, with their token count (`tokens`) and packed `embeddings`."""
        return self._pages.read()

    @property
    def postings(self) -> DataFrame:
        """One row per indexed token, with its `cell`, norm (`length`) and `codes`."""
        return self._postings.read()

    @classmethod
    def build(
        cls, pages: DataFrame, folder: str, size: int = VECTOR_SIZE
    ) -> "TokenIndex":
        """Build an index in a new folder from all tokens of the valid, deduplicated pages.

        The matrices are written once, and only the codes are shuffled by cell. The codebooks are
        fitted to about `SAMPLED_TOKENS` tokens.
        """
        spark = pages.sparkSession
        with temporary_tables(spark):
            matrices = (
                _page_table(spark, folder)
                .commit(add=_pack_matrices(pages, size))
                .added()
            )
            num_tokens = matrices.agg(F.sum("tokens")).first()[0] or 0

            downsample_factor = min(1 + num_tokens // _FITTED_TOKENS, _MOST_THINNING)
            training_tokens = _sample_tokens(matrices, size, downsample_factor)
            tree = CellTree.train(
                training_tokens, f"{folder}/cells", size, thinning=downsample_factor
            )
            quantizer = _fit_codes(
                tree, _sample_tokens(matrices, size, 1 + num_tokens // SAMPLED_TOKENS)
            )
            save_arrays(spark, f"{folder}/codes", codebooks=quantizer.codebooks)

            index = cls(spark, folder)
            index._postings.commit(add=index._posted(matrices))
        return index

    def update(
        self, add: DataFrame, remove: DataFrame, label: str | None = None
    ) -> None:
        """Delete the pages in `remove`, then upsert the pages in `add` by key.

        `remove` has a `run_id` and, unless deleting whole runs, a `page_number`; unknown keys are
        ignored. Existing postings and matrices are not read. Retry an interrupted update with the
        same `label`. Cells are not retrained, so rebuild once the index has grown severalfold.
        """
        indexed_keys = self.matrices.select(PAGE_KEY)

        def find_indexed_keys(keys: DataFrame) -> DataFrame:
            return apply_scan_filter(indexed_keys, keys.select("run_id")).join(
                keys, keys.columns, "left_semi"
            )

        with temporary_tables(add.sparkSession):
            remove_keys = remove.select(
                [name for name in PAGE_KEY if name in remove.columns]
            ).distinct()
            stale_keys = find_indexed_keys(remove_keys).unionByName(
                find_indexed_keys(add.select(PAGE_KEY).distinct())
            )
            change = self._pages.commit(
                _pack_matrices(add, self.size), stale_keys.distinct(), label
            )
            self._postings.commit(self._posted(change.added()), change.removed(), label)

    def search(
        self,
        queries: DataFrame,
        depth: int = DEFAULT_DEPTH,
        shortlist: int | None = None,
    ) -> DataFrame:
        """Return the approximate top `depth` pages per query, with exact late-interaction scores.

        `shortlist` pages per query are reranked exactly. Good pages were probably missed if a query
        has too few hits, over 10% of its hits come from the bottom half of its shortlist, or over
        10% of their estimated score comes from the farther half of the probed cells. Only those
        queries are retried with a wider search, falling back to a full scan if necessary.
        """
        valid_queries = usable(queries, "query_id", size=self.size)
        num_pages = self.matrices.count()
        shortlist = max(shortlist or _CANDIDATES_PER_HIT * depth, depth)
        return self._search_until_sure(
            valid_queries, depth, shortlist, default_probes(self.tree), num_pages
        )

    def shortlists(self, queries: DataFrame, limit: int, num_probes: int) -> DataFrame:
        """Return the top `limit` pages per valid query by estimated score, with `shortlist_rank`.

        The estimate, `lead`, is a page's score margin over a page that no token retrieved.
        `remote_lead` is the part contributed by the farther half of the probed cells.
        """
        tokens = queries.selectExpr(
            "query_id", "posexplode(embeddings) AS (query_token, vector)"
        )
        tokens = tokens.withColumns(
            {"collection_name": F.lit(""), "depth": F.lit(limit)}
        )
        routed = materialize(
            self.tree.nearest_cells(tokens, _QUERY_TOKEN_KEY, num_probes), "probes"
        )
        cells = routed.select(
            F.explode("cells").alias("cell"), "collection_name"
        ).distinct()
        partitions, scan_filter = plan_partition_pruning(
            postings := self.postings, cells, _LAYOUT.shelf()
        )
        pruned_postings = self._postings.read(
            is_in_list("shelf", [*partitions, _REMOVALS])
        ).filter(scan_filter)
        candidates = lookup_join(
            pruned_postings, cells, CELL_KEY, "left_semi", spread_by=_TOKEN_KEY
        )
        if leaves_cores_idle(postings):
            parallelism = queries.sparkSession.sparkContext.defaultParallelism
            candidates = candidates.repartition(parallelism, "cell")

        ranking = CellRanking(
            _lookup_scorer(self.codes, self.size),
            item=_TOKEN_KEY,
            query=_QUERY_TOKEN_KEY,
            one_per=PAGE_KEY,
            carry=["cell"],
            cells_per_region=self.tree.cells_per_region,
            per_cell=["remoteness"],
        )
        score_margin = F.col("score") - F.min("score").over(
            Window.partitionBy(_QUERY_TOKEN_KEY)
        )
        is_far_cell = F.expr(
            f"size(cells) = {num_probes} AND array_position(cells, cell) > {num_probes / 2}"
        )
        estimates = (
            ranking.search(candidates, routed)
            .withColumn("lead", score_margin)
            .join(routed.select(*_QUERY_TOKEN_KEY, "cells"), _QUERY_TOKEN_KEY)
            .withColumn(
                "remote_lead", F.when(is_far_cell, F.col("lead")).otherwise(0.0)
            )
            .groupBy("query_id", *PAGE_KEY)
            .agg(*(F.sum(name).alias(name) for name in ("lead", "remote_lead")))
        )
        order = [F.round("lead", 9).desc(), *PAGE_KEY]
        top_pages = top_k_distinct_per_group(
            estimates, ["query_id"], PAGE_KEY, order, F.lit(limit)
        )
        return top_pages.withColumnRenamed("place", "shortlist_rank")

    def _posted(self, matrices: DataFrame) -> DataFrame:
        tokens = _sample_tokens(matrices, self.size).drop("point_id")
        return _LAYOUT.gathered(_quantize_tokens(self.tree, self.codes, tokens))

    def _search_until_sure(
        self,
        queries: DataFrame,
        depth: int,
        shortlist: int,
        num_probes: int,
        num_pages: int,
    ) -> DataFrame:
        # Reading the postings of every cell would cost more than scoring every page.
        if shortlist >= num_pages or num_probes >= self.tree.most_cells:
            return rank_by_score(
                self._exact(queries, depth), ["query_id"], PAGE_KEY, depth
            )
        pairs = materialize(
            self.shortlists(queries, shortlist, num_probes), "shortlist"
        )
        pruned_matrices = apply_scan_filter(self.matrices, pairs.select("run_id"))
        has_duplicates = False
        scored = score_pairs(pairs, pruned_matrices, queries, self.size, has_duplicates)
        scored = scored.withColumnRenamed("late_score", "score")
        ranked = rank_by_score(
            scored, ["query_id"], [*PAGE_KEY, *_EVIDENCE_COLUMNS], depth
        )
        hits = materialize(ranked, "hits")

        num_tail_hits = F.count_if(F.col("shortlist_rank") > shortlist / 2)
        is_confident = (F.count("*") == depth) & (
            num_tail_hits <= _STRAGGLER_FRACTION * depth
        )
        is_confident &= F.sum("remote_lead") <= _STRAGGLER_FRACTION * F.sum("lead")
        confident_ids = (
            hits.groupBy("query_id")
            .agg(is_confident.alias("is_sure"))
            .filter("is_sure")
        )
        accepted_hits = hits.join(confident_ids, "query_id", "left_semi").drop(
            *_EVIDENCE_COLUMNS
        )
        if (
            retry_queries := materialize(
                queries.join(confident_ids, "query_id", "left_anti"), "doubtful"
            )
        ).isEmpty():
            return accepted_hits
        retry_hits = self._search_until_sure(
            retry_queries, depth, 4 * shortlist, 4 * num_probes, num_pages
        )
        return accepted_hits.unionByName(retry_hits)

    def _exact(self, queries: DataFrame, depth: int) -> DataFrame:
        size = self.size

        def prepare(pages: pa.Table):
            return lambda batch: late_scores(
                batch["embeddings"], pages["embeddings"], size
            )

        queries_with_depth = queries.withColumn("depth", F.lit(depth))
        return Ranking(prepare, PAGE_KEY).search(self.matrices, queries_with_depth)


def _page_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"{_PAGE_KEY_SCHEMA}, tokens int, embeddings binary"
    return KeyedTable(
        spark,
        f"{folder}/pages",
        schema,
        PAGE_KEY,
        options=bloom_filter_options("run_id"),
    )


def _pack_matrices(pages: DataFrame, size: int) -> DataFrame:
    deduplicated = repartition_scan(deduplicate_rows(pages, PAGE_KEY), like=pages)
    packed_columns = {
        "tokens": F.size("embeddings"),
        "embeddings": packed("embeddings", size),
    }
    return usable(deduplicated, *PAGE_KEY, size=size).withColumns(packed_columns)


def _sample_tokens(
    matrices: DataFrame, size: int, downsample_factor: int = 1
) -> DataFrame:
    """Sample one in `downsample_factor` tokens from packed `matrices` as points in one collection."""
    exploded = matrices.withColumn("token", F.expr("explode(sequence(0, tokens - 1))"))
    return exploded.filter(
        F.pmod(F.hash(*_TOKEN_KEY), F.lit(downsample_factor)) == 0
    ).select(
        *_TOKEN_KEY,
        F.lit("").alias("collection_name"),
        F.xxhash64(*_TOKEN_KEY).alias("point_id"),
        F.expr(f"substr(embeddings, token * {4 * size} + 1, {4 * size}) AS vector"),
    )


def _fit_codes(tree: CellTree, sample: DataFrame) -> ResidualCodes:
    def build_residuals(vectors: np.ndarray, centroids: np.ndarray) -> list[pa.Array]:
        return [from_rows(compute_residuals(vectors, centroids))]

    residuals = tree.describe(
        sample, _TOKEN_KEY, "residual array<float>", build_residuals
    )
    collected = residuals.limit(2 * SAMPLED_TOKENS).toArrow().sort_by("point_id")
    return ResidualCodes.fit(to_rows(collected["residual"], tree.size))


def _quantize_tokens(
    tree: CellTree, quantizer: ResidualCodes, tokens: DataFrame
) -> DataFrame:
    def encode_vectors(vectors: np.ndarray, centroids: np.ndarray) -> list[pa.Array]:
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        norms = np.minimum(norms, np.finfo(np.float32).max).astype(np.float32)
        codes = quantizer.encode(compute_residuals(vectors, centroids))
        arrow_type = pa.binary(codes.shape[1])
        buffers = [None, pa.py_buffer(codes.ravel())]
        packed_codes = pa.Array.from_buffers(arrow_type, len(codes), buffers).cast(
            pa.binary()
        )
        return [pa.array(norms), packed_codes]

    return tree.describe(tokens, _TOKEN_KEY, _CODES_SCHEMA, encode_vectors)


def _lookup_scorer(quantizer: ResidualCodes, size: int) -> Scorer:
    """Build a scorer that estimates dot products between a cell's postings and its query tokens."""

    def prepare(postings: pa.Table):
        packed_codes = b"".join(postings["codes"].to_pylist())
        codes = np.frombuffer(packed_codes, np.uint8).reshape(len(postings), -1)

        def score(query_tokens: pa.Table) -> np.ndarray:
            vectors = to_rows(query_tokens["vector"], size).astype(np.float64)
            residual_products = quantizer.products(
                normalize_rows(vectors).astype(np.float32), codes
            )
            norm_products = np.outer(
                np.linalg.norm(vectors, axis=1), postings["length"].to_numpy()
            )
            return norm_products * (
                residual_products - query_tokens["remoteness"].to_numpy()[:, None]
            )

        return score

    return prepare
