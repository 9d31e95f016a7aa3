"""Readers for a deployment's input tables, stored in a directory as `<name>.parquet`."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foliovec.schemas import TABLE_SCHEMAS
from foliovec.session import prepare_session
from foliovec.storage import hadoop

_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_STREAM_OPTIONS = _NO_AGE_LIMIT_OPTIONS | {"maxBytesPerTrigger": str(256 << 30)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        hadoop.escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream that picks up new files."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or the files added to a directory, regardless of file age.

    A large backlog is split into micro-batches, so a failure reprocesses only one of them.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema).options(**_STREAM_OPTIONS | options)
    # The file stream source rejects a single file path, but accepts a glob matching only that file.
    parent, name = posixpath.split(hadoop.escape_glob(path).rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def stream_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream another query's output from `folder`. Each micro-batch reads all available files."""
    prepare_session(spark)
    return (
        spark.readStream.schema(schema)
        .options(**_NO_AGE_LIMIT_OPTIONS)
        .parquet(hadoop.escape_glob(folder))
    )
