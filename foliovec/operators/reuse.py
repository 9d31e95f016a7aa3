"""Cache embeddings by encoder and raster digest to avoid encoding the same page twice.

Encoding is far more expensive than rendering, so pages are fingerprinted first: each is rendered,
hashed and discarded, while its file is retained in a spool. The digests are then looked up in the
cache, and only one page per uncached digest is reloaded and encoded.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.media.encoders import Encoder
from foliovec.media.toolkit import Toolkit
from foliovec.operators import pages
from foliovec.operators.pages import PAGES_PER_PART, PageOutput, PageSource
from foliovec.operators.reading import process_file_pages
from foliovec.scaling.joins import (
    lookup_join,
    prefilter_by_keys,
    apply_scan_filter,
    salted_join,
)
from foliovec.scaling.sizes import fits_broadcast_join, limit, num_partitions_for_parts
from foliovec.storage.spool import Spool
from foliovec.storage.tables import AppendTable
from foliovec.storage.workspace import ZSTD_OPTIONS, bloom_filter_options, materialize

_MAX_BATCHES = 64


class Survey(NamedTuple):
    """Materialized page rows with their `digest`, and the source that reloads them from `origin`.

    It reads from a temporary spool, so use it within the `temporary_tables` block that created it.
    """

    pages: DataFrame
    source: PageSource

    def split(self, key: str) -> tuple["Survey", DataFrame]:
        """Split into a survey of the `key`s whose pages are all readable, and the error rows."""
        failed = self.pages.filter("error IS NOT NULL")
        valid = pages.drop_failed_documents(self.pages, failed, key)
        return self._replace(pages=valid), failed.drop("origin")

    def traced(self, order_cols: list[str]) -> "Survey":
        """Add a `source` column holding the `order_cols` of the first page with the same digest."""
        first_pages = self.pages.groupBy("digest").agg(
            F.min(F.struct(*order_cols)).alias("source")
        )
        with_source = lookup_join(
            self.pages, first_pages, ["digest"], "left", spread_by=order_cols
        )
        return self._replace(pages=materialize(with_source, "sources"))


def fingerprint_files(
    files: DataFrame, key: str, tools: Toolkit, like: DataFrame | None = None
) -> Survey:
    """Compute a digest for every page of `files`; see `process_file_pages` for the arguments."""
    spool = Spool.temporary(files.sparkSession)
    compute_digests = partial(pages.rasterize, output=pages.DIGEST_OUTPUT)
    digests = process_file_pages(
        files, key, tools, compute_digests, like, keep_in=spool
    )
    return Survey(
        digests,
        pages.make_spooled_source(spool, pages.make_selected_pages_source(tools)),
    )


def fingerprint_rasters(rasters: DataFrame) -> Survey:
    """Compute a digest for every raster after converting it to RGB."""
    spool = Spool.temporary(rasters.sparkSession)
    with_origin = rasters.withColumn(
        "origin", F.struct(*pages.RASTER_SOURCE.columns).dropFields("pixels")
    )
    df, source = pages.with_spool_output(
        spool, with_origin, pages.RASTER_SOURCE, F.lit(True), F.lit(False)
    )
    digests = pages.rasterize(df, source, pages.DIGEST_OUTPUT)
    with_locator = digests.withColumn(
        "origin", F.col("origin").withField("pixels", F.col("spooled"))
    )
    stored = materialize(with_locator.drop("spooled"), "survey")
    return Survey(stored, pages.make_spooled_source(spool, pages.RASTER_SOURCE))


class EmbeddingCache:
    """A table in `folder` that caches one type of `output` per page, such as its mean embedding.

    Pages are identical if their width, height and RGB values match, regardless of source file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, output: PageOutput = pages.MEAN_OUTPUT
    ):
        self._output = output
        schema = f"encoder string, digest string, error string, {output.schema}"
        self._table = AppendTable(
            spark, folder, schema, ZSTD_OPTIONS | bloom_filter_options("digest")
        )

    def results(self, encoder: Encoder) -> DataFrame:
        """Return the cached result for each `digest` that `encoder` has successfully encoded."""
        cached = self._table.read().filter(
            (F.col("encoder") == encoder.name) & F.isnull("error")
        )
        return cached.drop("encoder", "error")

    def embed(self, survey: Survey, encoder: Encoder) -> DataFrame:
        """Join each page of `survey` to its result, encoding and saving cache misses first.

        A page that fails to encode gets an `error` instead and is retried on the next call. Large
        workloads are saved in batches, so an interrupted job re-encodes at most one batch.
        """
        readable = survey.pages.filter("error IS NULL")
        cached = apply_scan_filter(self.results(encoder), readable.select("digest"))
        first_copy = F.min(F.struct("origin", "page_number")).alias("copy")
        unique_pages = (
            readable.groupBy("digest").agg(first_copy).select("digest", "copy.*")
        )
        results = prefilter_by_keys(cached, readable, ["digest"]).withColumn(
            "refusal", F.lit(None)
        )

        page_digests = F.sort_array(F.collect_list(F.struct("page_number", "digest")))
        cache_misses = unique_pages.join(cached, "digest", "left_anti")
        ranges = cache_misses.groupBy(
            "origin", F.expr(f"page_number DIV {PAGES_PER_PART} AS part")
        )
        ranges = materialize(
            ranges.agg(F.map_from_entries(page_digests).alias("digests")), "missing"
        )
        for batch in _batch_page_ranges(ranges):
            new_results = self._table.append(
                self._encode(batch, survey.source, encoder)
            )
            new_results = new_results.withColumnRenamed("error", "refusal").drop(
                "encoder"
            )
            results = results.unionByName(new_results)

        salt_cols = [name for name in survey.pages.columns if name != "digest"]
        join_fn = lookup_join if fits_broadcast_join(results) else salted_join
        joined = join_fn(survey.pages, results, ["digest"], "left", salt_cols)
        return joined.withColumn("error", F.coalesce("error", "refusal")).drop(
            "origin", "refusal"
        )

    def _encode(
        self, ranges: DataFrame, source: PageSource, encoder: Encoder
    ) -> DataFrame:
        to_encode = ranges.select(
            "origin.*", F.map_keys("digests").alias("numbers"), "digests"
        )
        cache_key_cols = {
            "encoder": F.lit(encoder.name),
            "digest": F.expr("digests[page_number]"),
        }
        return pages.embed(to_encode, source, encoder, self._output).withColumns(
            cache_key_cols
        )


def _batch_page_ranges(ranges: DataFrame) -> Iterator[DataFrame]:
    """Split page `ranges` into batches large enough to use all cores, and repartition each batch."""
    spark = ranges.sparkSession
    partition_cols = ["origin", "part"]
    num_ranges, num_pages = ranges.agg(F.count("*"), F.sum(F.size("digests"))).first()
    pages_per_batch = spark.sparkContext.defaultParallelism * limit(
        spark, "unsavedPages"
    )
    num_batches = min(
        num_ranges, _MAX_BATCHES, math.ceil((num_pages or 0) / pages_per_batch)
    )
    for batch_id in range(num_batches):
        batch = ranges.filter(
            F.pmod(F.xxhash64(F.map_values("digests")), F.lit(num_batches)) == batch_id
        )
        yield batch.repartition(
            num_partitions_for_parts(spark, math.ceil(num_ranges / num_batches)),
            *partition_cols,
        )
