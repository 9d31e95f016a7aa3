"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from foliovec.storage import hadoop

# Parquet options for large tables of floats or random ids, which Snappy compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scoped_temp_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliovec-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return an unused path under the shared folder named by `spark.checkpoint.dir`."""
    return f"{_shared_root(spark).rstrip('/')}/foliovec/{name}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, name: str) -> str:
    """Like `new_folder`, but register the path for cleanup by any enclosing `temporary_tables`."""
    folder = new_folder(spark, name)
    _scoped_temp_folders.get([]).append(folder)
    return folder


def bloom_filter_options(*columns: str, values: int | None = None) -> dict[str, str]:
    """Return Parquet Bloom filter options that let lookups on `columns` skip row groups.

    A false positive rate of 1 in 100,000 keeps lookups of thousands of values selective, at five
    bytes per value. `values` is the expected number of distinct values per row group; if it is
    omitted, the filters are sized adaptively.
    """
    options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2 << 20),
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.00001"
        sizing_key, sizing_value = (
            ("expected.ndv", values) if values else ("candidates.number", 10)
        )
        options[f"parquet.bloom.filter.{sizing_key}#{column}"] = str(sizing_value)
    return options


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write `rows` as Parquet to a folder that must not exist yet."""
    # Embedding values rarely repeat, so dictionary encoding only adds overhead.
    writer = rows.write.option("parquet.enable.dictionary#vector.list.element", "false")
    writer.options(**options or {}).partitionBy(*partition_by).parquet(folder)


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` as a new Parquet table and return a DataFrame that reads it."""
    write_parquet(rows, folder, partition_by, options)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        hadoop.escape_glob(folder)
    )


def materialize(
    rows: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute `rows` once into a temporary Parquet table, truncating the lineage.

    Unlike `checkpoint()`, the result is columnar and has a known size, so downstream steps can
    prune columns and Spark can choose a suitable join strategy.
    """
    return write_table(rows, temporary_folder(rows.sparkSession, name), options=options)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary tables that were created inside the block.

    Use it around work whose results are persisted elsewhere. Tables created outside such a block
    are retained, like Spark's own checkpoints, because a returned DataFrame may still read them.
    """
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            filesystem, path = hadoop.get_filesystem_and_path(spark, folder)
            filesystem.delete(path, True)
