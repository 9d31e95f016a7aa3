"""K-means clustering and product quantisation of page vectors.

Both use k-means: clustering has one codebook, while product quantisation (Jégou, Douze and Schmid,
2011) has one per subspace, all trained in the same passes over the data. Centres are initialised
from a bounded sample so that the iterations over the full dataset converge quickly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions.arrays import from_rows, packed, to_rows, normalize_rows
from foliovec.learning import lloyd
from foliovec.scaling.ordering import top_k_distinct_per_group
from foliovec.scaling.sizes import collect_bounded_sample, repartition_scan
from foliovec.scaling.sums import sum_over_batches
from foliovec.schemas import POINT_KEY, VECTOR_SIZE
from foliovec.search.cosine import select_searchable_points
from foliovec.storage.models import load_arrays, save_arrays
from foliovec.storage.workspace import materialize, temporary_tables, write_table

_SAMPLE_SIZE = 6000
_MOST_PASSES = 200
# Squared distances to a centre up to this threshold are treated as rounding error.
_ERROR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Codebooks:
    """The `centres` used to assign unit vectors and the cluster `means`, by subspace and code."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        return cls(**load_arrays(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the codebooks to a new folder."""
        save_arrays(spark, folder, centres=self.centres, means=self.means)

    def encode(self, points: DataFrame) -> DataFrame:
        """Replace each non-zero `vector` with its `codes` and reconstruction `squared_error`."""
        subspaces = np.arange(len(self.centres))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                subvectors = _to_subvectors(batch["vector"], self.centres)
                codes = _assign_codes(subvectors, self.centres)
                errors = np.square(
                    subvectors - self.means[subspaces[:, None], codes]
                ).sum(axis=(0, 2))
                encoded = batch.append_column(
                    "codes", from_rows(codes.T.astype(np.int32))
                )
                yield encoded.append_column(
                    "squared_error", pa.array(errors)
                ).drop_columns("vector")

        metadata = points.drop("vector")
        template = metadata.selectExpr(
            "*", "array(int(NULL)) AS codes", "double(NULL) AS squared_error"
        )
        return points.mapInArrow(encode_batches, template.schema)


def cluster_pages(
    points: DataFrame, folder: str, clusters: int = 32, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return each point's `cluster_id` and its `squared_distance` to the cluster mean.

    Clustering stops when at most 2% of the points would still change clusters. The centres are
    saved to `folder/model` and the assignments to `folder/codes`.
    """

    def init_centres(sample: np.ndarray) -> np.ndarray:
        return lloyd.refine_centres(
            sample, lloyd.init_kmeans_plus_plus(sample, clusters), steps=20
        )

    encoded = _fit_and_encode(
        points, folder, (1, clusters, size), init_centres, unsettled=0.02
    )
    return encoded.selectExpr(
        "collection_name",
        "point_id",
        "codes[0] AS cluster_id",
        "squared_error AS squared_distance",
    )


def compress_pages(
    points: DataFrame,
    folder: str,
    num_subspaces: int = 16,
    num_codes: int = 256,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Quantise each point to one code per subspace, with its reconstruction `squared_error`.

    With many codes, boundary points keep being reassigned to little effect, so training stops when
    at most 10% of codes would change. Saves codebooks to `folder/model`, codes to `folder/codes`.
    """

    def init_centres(sample: np.ndarray) -> np.ndarray:
        return lloyd.refine_centres(
            sample, lloyd.init_random_centres(sample, num_codes), steps=4
        )

    return _fit_and_encode(
        points,
        folder,
        (num_subspaces, num_codes, size // num_subspaces),
        init_centres,
        unsettled=0.1,
    )


def _fit_and_encode(
    points: DataFrame,
    folder: str,
    shape: tuple[int, int, int],
    init_centres: Callable[[np.ndarray], np.ndarray],
    unsettled: float,
) -> DataFrame:
    size = shape[0] * shape[2]
    valid_points = repartition_scan(
        select_searchable_points(points, size=size)
    ).withColumn("vector", packed("vector", size))
    with temporary_tables(points.sparkSession):
        vectors = materialize(valid_points, "vectors")
        # Placeholder centres, far enough away that unit vectors are always nearer to a real one.
        centres = np.full(shape, 4.0)
        sample = collect_bounded_sample(
            vectors, POINT_KEY, _SAMPLE_SIZE, vectors.count()
        )
        for codebook, subvectors in zip(
            centres, _to_subvectors(sample["vector"], centres), strict=True
        ):
            seeds = init_centres(subvectors) if len(subvectors) else subvectors
            codebook[: len(seeds)] = seeds
        codebooks = _run_kmeans(vectors.select("vector"), centres, unsettled)
        codebooks.save(points.sparkSession, f"{folder}/model")
        return write_table(codebooks.encode(vectors), f"{folder}/codes")


def _run_kmeans(vectors: DataFrame, centres: np.ndarray, unsettled: float) -> Codebooks:
    """Run Lloyd's algorithm until the fraction of codes that would change is <= `unsettled`."""
    means, _, is_empty = _run_lloyd_iteration(vectors, centres, None)
    for _ in range(_MOST_PASSES):
        is_reseeded = is_empty.any() and _reseed_empty_clusters(
            vectors, means, is_empty
        )
        next_means, reassignment_rate, is_empty = _run_lloyd_iteration(
            vectors, means, centres
        )
        if reassignment_rate <= unsettled and not is_reseeded:
            return Codebooks(centres, means)
        centres, means = means, next_means
    raise ArithmeticError(f"The centres have not settled after {_MOST_PASSES} passes")


def _reseed_empty_clusters(
    vectors: DataFrame, centres: np.ndarray, is_empty: np.ndarray
) -> bool:
    """Reseed empty clusters in place from the highest-error subvectors; return True if any were."""
    empty_counts = is_empty.sum(axis=1)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors = _to_subvectors(batch["vector"], centres)
            for subspace in np.flatnonzero(empty_counts):
                distinct = np.unique(subvectors[subspace], axis=0)
                nearest = centres[subspace][
                    lloyd.nearest_centres(distinct, centres[subspace])
                ]
                errors = np.square(distinct - nearest).sum(axis=1)
                farthest = np.argsort(-errors)[: empty_counts[subspace]]
                columns = [
                    np.full(len(farthest), subspace),
                    errors[farthest],
                    from_rows(distinct[farthest]),
                ]
                yield pa.record_batch(columns, names=["book", "error", "part"])

    candidates = vectors.mapInArrow(
        find_candidates, "book bigint, error double, part array<double>"
    )
    candidates = candidates.filter(F.col("error") > _ERROR_TOLERANCE).dropDuplicates(
        ["book", "part"]
    )
    limit = F.lit(empty_counts.tolist())[F.col("book").cast("int")]
    seeds = top_k_distinct_per_group(
        candidates, ["book"], ["part"], [F.desc("error"), "part"], limit
    ).collect()
    for seed in seeds:
        centres[seed.book, np.flatnonzero(is_empty[seed.book])[seed.place - 1]] = (
            seed.part
        )
    return bool(seeds)


def _run_lloyd_iteration(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the cluster means, reassignment rate since `prev_centres` and empty-cluster mask."""
    num_subspaces, num_codes, subspace_dim = centres.shape

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        subvectors = _to_subvectors(batch["vector"], centres)
        codes = _assign_codes(subvectors, centres)
        is_reassigned = codes != (
            codes if prev_centres is None else _assign_codes(subvectors, prev_centres)
        )
        stats = np.dstack([subvectors, np.ones_like(codes), is_reassigned])
        return np.stack(
            [
                lloyd.sums_by_centre(stats[s], codes[s], num_codes)
                for s in range(num_subspaces)
            ]
        )

    totals = sum_over_batches(
        vectors, summarize, (num_subspaces, num_codes, subspace_dim + 2)
    )
    sums, counts, reassignments = np.split(
        totals, [subspace_dim, subspace_dim + 1], axis=2
    )
    means = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return means, reassignments.sum() / max(counts.sum(), 1), counts[:, :, 0] == 0


def _to_subvectors(column: pa.Array, centres: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and split them into shape (num_subspaces, n, subspace_dim)."""
    num_subspaces, _, subspace_dim = centres.shape
    return (
        normalize_rows(to_rows(column, num_subspaces * subspace_dim))
        .reshape(-1, num_subspaces, subspace_dim)
        .swapaxes(0, 1)
    )


def _assign_codes(subvectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack(
        [lloyd.nearest_centres(*pair) for pair in zip(subvectors, centres, strict=True)]
    )
