"""Persist a fitted model, represented as a few small named arrays, as a Parquet table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from foliovec.storage import hadoop

_ARRAYS_SCHEMA = "name string, shape array<int>, values array<double>"


def save_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray) -> None:
    """Write one row per array to a new directory."""
    columns = {
        "name": pa.array(list(arrays), pa.string()),
        "shape": pa.array(
            [array.shape for array in arrays.values()], pa.list_(pa.int32())
        ),
        "values": pa.array(
            [array.ravel() for array in arrays.values()], pa.list_(pa.float64())
        ),
    }
    spark.createDataFrame(pa.table(columns), _ARRAYS_SCHEMA).coalesce(1).write.parquet(
        folder
    )


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`, keyed by name."""
    rows = (
        spark.read.schema(_ARRAYS_SCHEMA).parquet(hadoop.escape_glob(folder)).collect()
    )
    return {row["name"]: np.reshape(row["values"], row["shape"]) for row in rows}
