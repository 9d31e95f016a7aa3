"""Size thresholds and estimates used to choose between execution plans."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from foliovec.storage import hadoop

# Each limit can be overridden with the Spark config `spark.foliovec.<name>`.
DEFAULT_LIMITS = {
    # Maximum bytes broadcast to each Python worker; larger join sides are joined in tiles.
    "broadcastBytes": 64 << 20,
    # Approximate bytes per join side that one tile holds in a Python worker's memory.
    "tileBytes": 32 << 20,
    # Approximate maximum number of narrow rows with the same key in a single task.
    "rowsPerTask": 1_000_000,
    # Approximate number of pages each core encodes before a page cache saves the results.
    "unsavedPages": 4096,
}

_MIN_TASK_BYTES = 128 << 10
_TARGET_TASK_BYTES = 64 << 20
_MAX_INSPECTED_FILES = 16
_MIN_FILES_PER_TASK = 16
_MAX_FILES_PER_TASK = 1024
_MAX_PARTS_PER_TASK = 256


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(f"spark.foliovec.{name}", str(DEFAULT_LIMITS[name])))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, derived from the input files without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast_join(df: DataFrame) -> bool:
    """Tell whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row of `df`."""
    terms = []
    for field in df.schema:
        name = f"`{field.name}`"
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType):
            values = (
                f"flatten({name})"
                if isinstance(data_type.elementType, ArrayType)
                else name
            )
            terms.append(f"8L * coalesce(array_size({values}), 0)")
    return F.expr(" + ".join([f"{8 * len(df.schema)}L", *terms]))


def _num_partitions_for_small_input(df: DataFrame) -> int | None:
    """Return a partition count that spreads `df` across cores, or None if that would not help.

    Spark sizes tasks by bytes, so a small input runs on one core regardless of the cost per row.
    An input large enough to keep every core busy is not worth repartitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < cores * _TARGET_TASK_BYTES
        else None
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small intermediate result across cores before expensive per-row work."""
    num_partitions = _num_partitions_for_small_input(df)
    return df.repartition(num_partitions) if num_partitions else df


def repartition_scan(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan, unless its Parquet row groups already give enough parallelism.

    A stream or join cannot be inspected, so pass a batch read of the same files as `like`.
    """
    scan = df if like is None else like
    num_partitions = _num_partitions_for_small_input(scan)
    files = (
        [file for file in scan.inputFiles() if file.endswith(".parquet")]
        if num_partitions
        else []
    )
    if not num_partitions or len(files) > min(num_partitions / 2, _MAX_INSPECTED_FILES):
        return df
    num_row_groups = sum(
        hadoop.row_group_count(df.sparkSession, file) for file in files
    )
    return (
        df.repartition(num_partitions) if num_row_groups <= num_partitions / 2 else df
    )


def leaves_cores_idle(scan: DataFrame) -> bool:
    """Return whether a scan is small enough to need repartitioning for expensive per-row work."""
    return fits_broadcast_join(scan) or repartition_scan(scan) is not scan


def num_partitions_for_parts(spark: SparkSession, num_parts: int) -> int:
    """Return the partition count for `num_parts` rows that each represent a page range."""
    return min(
        num_parts,
        max(spark.sparkContext.defaultParallelism, num_parts // _MAX_PARTS_PER_TASK),
    )


def num_partitions_for_files(files: DataFrame) -> int:
    """Return the partition count for a file listing, whose per-file cost Spark cannot estimate."""
    num_files = files.count()
    cores = files.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, math.ceil(num_files / _MIN_FILES_PER_TASK))
    return max(1, usable_cores, math.ceil(num_files / _MAX_FILES_PER_TASK))


def collect_bounded_sample(
    df: DataFrame, keys: Sequence[str], size: int, row_count: int
) -> pa.Table:
    """Collect about `size` of the `row_count` rows, capped at `2 * size`.

    The sample and its order are determined by the unique `keys`, not by how `df` is partitioned.
    """
    sampled = df.filter(F.pmod(F.xxhash64(*keys), F.lit(max(row_count, 1))) < size)
    return (
        sampled.limit(2 * size)
        .toArrow()
        .sort_by([(name, "ascending") for name in keys])
    )
