"""Linear maps of unit vectors: PCA dimensionality reduction and embedding space alignment.

Each is fitted from a sum of outer products computed in a single pass over the data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.functions.arrays import from_rows, to_rows, normalize_rows
from foliovec.scaling.sums import sum_over_batches
from foliovec.schemas import VECTOR_SIZE
from foliovec.storage.models import load_arrays, save_arrays

# Upper bound on the variance that floating-point error produces for identical unit vectors.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearMap:
    """A transform that maps a vector x to `(x / |x| - origin) @ weights`."""

    origin: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearMap":
        """Load a map written by `save`."""
        return cls(**load_arrays(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the map to a new folder."""
        save_arrays(spark, folder, origin=self.origin, weights=self.weights)

    def apply(self, column: str) -> Column:
        """Apply the map to a column of finite vectors, returning float32 vectors."""

        @F.arrow_udf("array<float>")
        def map_vectors(vectors: pa.Array) -> pa.Array:
            centred = normalize_rows(to_rows(vectors, len(self.origin))) - self.origin
            return from_rows((centred @ self.weights).astype(np.float32))

        return map_vectors(column)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the weight matrix as rows of `from_index`, `to_index` and `weight`."""
        sources, targets = np.indices(self.weights.shape, np.int32).reshape(2, -1)
        columns = {
            "from_index": sources,
            "to_index": targets,
            "weight": self.weights.ravel(),
        }
        return spark.createDataFrame(pa.table(columns))


def principal_components(
    vectors: DataFrame, num_components: int, size: int = VECTOR_SIZE
) -> tuple[LinearMap, DataFrame]:
    """Fit PCA on the L2-normalized `vector` column; return the projection and its components.

    No components are returned if the vectors have zero variance.
    """

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.hstack(
            [normalize_rows(to_rows(batch["vector"], size)), np.ones((len(batch), 1))]
        )
        return rows.T @ rows

    sums = sum_over_batches(
        vectors.select("vector"), compute_moments, (size + 1, size + 1)
    )
    count = sums[size, size]
    mean = sums[size, :size] / max(count, 1)
    covariance = (sums[:size, :size] - count * np.outer(mean, mean)) / max(count - 1, 1)
    total_variance = covariance.trace()
    num_retained = num_components if total_variance > _VARIANCE_TOLERANCE else 0
    variances, axes = (
        array[..., ::-1][..., :num_retained] for array in np.linalg.eigh(covariance)
    )
    variances = np.maximum(variances, 0)
    columns = {
        "component": np.arange(1, num_retained + 1, dtype=np.int32),
        "explained_variance": variances,
        "explained_share": variances / total_variance,
        "axis": from_rows(axes.T),
    }
    return LinearMap(mean, axes), vectors.sparkSession.createDataFrame(
        pa.table(columns)
    )


def ridge_map(
    pairs: DataFrame,
    source: str,
    target: str,
    l2_penalty: float,
    size: int = VECTOR_SIZE,
) -> LinearMap:
    """Fit a ridge regression from `source` to `target` vectors, both L2-normalized."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        x, y = (normalize_rows(to_rows(batch[name], size)) for name in (source, target))
        return np.stack([x.T @ x, x.T @ y])

    xtx, xty = sum_over_batches(
        pairs.select(source, target), compute_moments, (2, size, size)
    )
    # Avoid `numpy.linalg.solve`: at this size its threaded LU can deadlock in OpenBLAS once the
    # process has forked, which PySpark does to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(xtx)
    return LinearMap(
        np.zeros(size), eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T @ xty
    )
