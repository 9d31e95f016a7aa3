"""Convert a DataFrame of files into pages in a single scan, without shuffling file contents.

Most files are rendered and encoded by the task that reads them. Long PDFs, which should be split
across tasks, and possible duplicates are deferred as a side output: the task writes them to a
`Spool` and emits only a locator. The locators are then deduplicated, split into page ranges and
repartitioned.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.media.toolkit import Toolkit
from foliovec.operators import pages
from foliovec.operators.pages import HEAD_BYTES, PAGES_PER_PART, PageSource
from foliovec.scaling.joins import flag_possible_duplicates
from foliovec.scaling.sizes import leaves_cores_idle, num_partitions_for_parts
from foliovec.storage.spool import Spool
from foliovec.storage.workspace import temporary_folder, temporary_tables, write_table

# A function from `pages` with all arguments bound except the DataFrame and its page source.
PageTransform = Callable[[DataFrame, PageSource], DataFrame]


def process_file_pages(
    files: DataFrame,
    key: str,
    tools: Toolkit,
    work: PageTransform,
    like: DataFrame | None = None,
    keep_in: Spool | None = None,
    pages_per_part: int = PAGES_PER_PART,
    keeps: Column | bool = True,
) -> DataFrame:
    """Apply `work` to the pages of `files` (`file_type`, `content`), once per `key`.

    The result is materialized. An input too small to saturate the cluster is spooled in full and
    distributed across all cores. If a join has made its size estimate unreliable, pass `like` to
    estimate from that DataFrame instead. With `keep_in`, files matching `keeps` are retained in
    that spool, and their pages carry the file type and locator in `origin`.
    """
    spark = files.sparkSession
    header = F.substring("content", 1, HEAD_BYTES)
    size = F.length("content")
    part_count = F.when(
        F.col("file_type") == "pdf",
        pages.estimate_part_count(header, size, pages_per_part),
    )
    files = files.withColumn("parts", part_count.otherwise(1))
    source = pages.make_file_parts_source(tools)
    folder = temporary_folder(spark, "pages")

    with temporary_tables(spark):
        spool = keep_in or Spool.temporary(spark)

        def process_spooled(locators: DataFrame, num_partitions: int) -> DataFrame:
            ranges = pages.split_into_parts(
                locators.dropDuplicates([key]), F.col("parts")
            )
            ranges = ranges.repartition(num_partitions, key, "part")
            with_origin = ranges.withColumn("origin", F.struct("file_type", "content"))
            return write_table(
                work(with_origin, pages.make_spooled_source(spool, source)),
                f"{folder}/shared",
            )

        if leaves_cores_idle(files if like is None else like):
            result = process_spooled(
                spool.park(files, "content"), spark.sparkContext.defaultParallelism
            )
        else:
            scanned = _scan(
                files, key, source, work, spool, keeps if keep_in else False
            )
            scanned = write_table(scanned, f"{folder}/in-place")
            result = scanned.filter("postponed_parts IS NULL").drop("postponed_parts")
            deferred = scanned.filter("postponed_parts IS NOT NULL")
            if total_parts := deferred.agg(F.sum("postponed_parts")).first()[0]:
                # An output column of `work` may have the same name as an input column.
                metadata = deferred.drop(*source.columns)
                spooled = metadata.selectExpr(
                    "*", "origin.*", "postponed_parts AS parts"
                )
                num_partitions = num_partitions_for_parts(spark, total_parts)
                result = result.unionByName(
                    process_spooled(spooled.select(files.columns), num_partitions)
                )
    return result if keep_in else result.drop("origin")


def _scan(
    files: DataFrame,
    key: str,
    source: PageSource,
    work: PageTransform,
    spool: Spool,
    keeps: Column | bool,
) -> DataFrame:
    """Return the pages of files processed in place, plus a placeholder row per deferred file."""
    is_deferred = F.col("may_repeat") | (F.col("parts") > 1)
    tracking_cols = {
        "postponed_parts": F.when(is_deferred, F.col("parts")),
        "origin": F.struct("file_type"),
        "part": F.lit(0),
    }
    flagged = flag_possible_duplicates(files, [key]).withColumns(tracking_cols)
    flagged, source = pages.with_spool_output(
        spool, flagged, source, is_deferred | keeps, is_deferred
    )
    scanned = work(flagged.drop("may_repeat"), source)
    origin = F.col("origin").withField("content", F.col("spooled"))
    return scanned.withColumn("origin", origin).drop("spooled")
