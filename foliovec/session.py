"""Create a Spark session tuned for wide rows and ship this package to its executors."""

import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

# Settings that bound memory usage. Applied to every session on first use, unless already set.
_SAFE_SETTINGS = {
    # A token matrix is about 512 KiB, so the default of 4,096 rows per batch would need 2 GiB.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A Python worker holds several batch-sized arrays at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streaming state retains every id seen, so it must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

RECOMMENDED_SETTINGS = _SAFE_SETTINGS | {
    # Each micro-batch reruns more distinct stages than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName("foliovec")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the batch size and state store defaults, and ship this package to the executors."""
    for name, value in _SAFE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            _add_archive(spark.sparkContext)
            _shipped_contexts.add(spark.sparkContext)


def _add_archive(sc: SparkContext) -> None:
    """Zip the package under the application's SparkFiles root and distribute it via `addPyFile`."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-modules.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))
