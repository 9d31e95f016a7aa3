"""Write one file per row from the executors."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.storage.files import Folder
from foliovec.storage.workspace import materialize


def npy_bytes(matrix: np.ndarray) -> bytes:
    """Serialize a matrix to the bytes of a float32 `.npy` file."""
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(matrix, "<f4"))
    return buffer.getvalue()


def with_file_writes(
    files: DataFrame, folder: str, path_column: str = "path"
) -> DataFrame:
    """Write each row's `content` to its `path_column`, if not null, and return the other columns.

    `content` is text, bytes, or a token matrix, which is saved as `.npy`. Writes are lazy and run
    when the result is evaluated, so materializing it records exactly what was written. Writes are
    idempotent, so task retries are safe.
    """
    output_folder = Folder.at(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_by_path = dict(
                zip(batch[path_column].to_pylist(), batch["content"], strict=True)
            )
            content_by_path.pop(None, None)
            for path, content in content_by_path.items():
                output_folder.write(path, _as_bytes(content))
            yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)


def write_files(files: DataFrame, folder: str, path_column: str = "path") -> None:
    """Eagerly write each row's `content` to the path in `path_column`."""
    with_file_writes(
        files.select(path_column, "content"), folder, path_column
    ).write.format("noop").mode("append").save()


def write_with_inventory(files: DataFrame, folder: str) -> DataFrame:
    """Write `files` (`path`, `modified_at`, `content`) and return their materialized inventory.

    Each task reports the files it wrote, which avoids listing the folder afterwards.
    """
    size = F.octet_length("content").cast("bigint").alias("size")
    files_with_size = files.select("path", "modified_at", size, "content")
    return materialize(with_file_writes(files_with_size, folder), "inventory")


def _as_bytes(content: pa.Scalar) -> bytes:
    if isinstance(content, pa.ListScalar):
        return npy_bytes(content.values.flatten().to_numpy().reshape(len(content), -1))
    return content.as_buffer().to_pybytes()
