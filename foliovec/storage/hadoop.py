"""File system helpers that use Spark's Hadoop configuration."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, which resolves identically on every node."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the fully qualified paths under `folder` that match `pattern`."""
    filesystem, hadoop_path = get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file, failing if it already exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the content of a small file, or None if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def row_group_count(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which bounds its read parallelism."""
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )
