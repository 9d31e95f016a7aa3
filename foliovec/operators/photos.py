"""Decode JPEG and TIFF files, including CMYK, with the Java codecs available on every executor.

Spark's `image` source reads files rather than a column, and lists them all on the driver. These
photos are therefore spooled during the single input scan, then staged in the shared folder in
bounded batches. If the executors have Pillow, and for all other formats, the `Toolkit` decoder
runs within that scan instead.
"""

import math
from collections.abc import Iterator
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.media.rasters import to_rgb
from foliovec.media.toolkit import DEFAULT_TOOLKIT, Toolkit
from foliovec.operators import pages
from foliovec.operators.intake import image_format
from foliovec.operators.reading import PageTransform, process_file_pages
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import num_partitions_for_files
from foliovec.storage import hadoop
from foliovec.storage.files import Folder
from foliovec.storage.spool import Spool
from foliovec.storage.workspace import (
    materialize,
    temporary_folder,
    temporary_tables,
    write_parquet,
    write_table,
)

PHOTOS_PER_FOLDER = 100_000

_JPEG_SCAN, _JPEG_END = "\xff\xda", "\xff\xd9"
_PENDING_JAVA_DECODE = "set aside for Java's codecs"


def decode_photos(
    files: DataFrame,
    key: str,
    tools: Toolkit = DEFAULT_TOOLKIT,
    transform: PageTransform = pages.rasterize,
    photos_per_folder: int = PHOTOS_PER_FOLDER,
) -> DataFrame:
    """Replace `content` with a decoded page or an `error`, once per distinct integer `key`.

    The page has the columns produced by `transform`, by default `width`, `height` and `rgb`.
    Files that Java cannot decode fall back to `tools.decoder`.
    """
    spark = files.sparkSession
    java_formats = [] if _executors_have_pillow(spark) else ["jpeg", "tiff"]
    needs_java = image_format("content").isin(java_formats)
    skip_reason = F.when(
        needs_java,
        F.coalesce(_is_truncated_jpeg("content"), F.lit(_PENDING_JAVA_DECODE)),
    )
    images = files.withColumns({"file_type": F.lit("image"), "error": skip_reason})
    spool = Spool.temporary(spark)
    is_pending = F.col("error").eqNullSafe(_PENDING_JAVA_DECODE)
    scanned = process_file_pages(
        images, key, tools, transform, keep_in=spool, keeps=is_pending
    )
    decoded = scanned.filter(~is_pending).drop("origin")

    pending = scanned.filter(is_pending).select(
        *files.drop("content").columns, "origin.content"
    )
    if not (num_batches := math.ceil(pending.count() / photos_per_folder)):
        return decoded
    folder = temporary_folder(spark, "photos")
    queue = pending.withColumn(
        "_turn", F.pmod(F.xxhash64(key), F.lit(num_batches))
    ).repartition("_turn")
    queue = write_table(queue, f"{folder}/queue", ["_turn"])
    for batch_id in range(num_batches):
        with temporary_tables(spark):
            batch = queue.filter(F.col("_turn") == batch_id).drop("_turn")
            write_parquet(
                transform(*_decode_with_java(batch, key, spool, tools)),
                f"{folder}/done/{batch_id}",
            )
    java_decoded = spark.read.schema(decoded.schema).parquet(
        f"{hadoop.escape_glob(folder)}/done/*"
    )
    return decoded.union(java_decoded)


def _executors_have_pillow(spark: SparkSession) -> bool:
    @F.arrow_udf("boolean")
    def is_installed(names: pa.Array) -> pa.Array:
        return pa.array([find_spec(name) is not None for name in names.to_pylist()])

    return spark.range(0, 1, 1, 1).select(is_installed(F.lit("PIL"))).first()[0]


def _decode_with_java(
    spooled: DataFrame, key: str, spool: Spool, tools: Toolkit
) -> tuple[DataFrame, pages.PageSource]:
    """Stage the spooled photos in a temporary folder and read it with Spark's `image` source."""
    spark = spooled.sparkSession
    num_partitions = num_partitions_for_files(spooled)
    folder = Folder.at(spark, temporary_folder(spark, "photo-files"))
    folder.write("_READY", b"")

    def stage_photos(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for photo in batch.select(["name", "content"]).to_pylist():
                folder.write(photo["name"], spool.get(photo["content"]))
            yield batch.drop_columns("content")

    def read_photo(name: str, width: int, height: int, data: bytes):
        if width < 0:
            return [(1, 1, to_rgb(tools.decoder(folder.read(name))))]
        bgr_pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)
        return [(1, 1, to_rgb(bgr_pixels)[:, :, ::-1])]

    named = spooled.repartition(num_partitions, key).withColumn(
        "name", F.col(key).cast("string")
    )
    staged = materialize(
        named.mapInArrow(stage_photos, named.drop("content").schema), "saved"
    )
    source = pages.PageSource(("name", "width", "height", "data"), read_photo)
    images = (
        spark.read.format("image")
        .load(hadoop.escape_glob(folder.uri))
        .select("image.*")
    )
    images = images.withColumn("name", F.substring_index("origin", "/", -1)).select(
        *source.columns
    )
    return (
        lookup_join(
            images.coalesce(num_partitions),
            staged,
            ["name"],
            "inner",
            spread_by=["name"],
        ),
        source,
    )


def _is_truncated_jpeg(content_col: str) -> Column:
    """Return an error message for a truncated JPEG, which Java would silently pad; else null."""
    last_scan = F.substring_index(F.decode(content_col, "ISO-8859-1"), _JPEG_SCAN, -1)
    is_truncated = (image_format(content_col) == "jpeg") & ~last_scan.contains(
        _JPEG_END
    )
    return F.when(is_truncated, "the file is cut off")
