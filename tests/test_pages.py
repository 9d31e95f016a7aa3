"""Tests for the Spark jobs that render, decode and encode pages."""

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from foliovec.media.rasters import UnreadableMediaError
from foliovec.media.toolkit import Toolkit
from foliovec.operators import pages
from foliovec.operators.reading import process_file_pages
from foliovec.storage.spool import Spool
from tests import brute_force
from tests.files import pdf, random_image
from tests.helpers import index_by_key, make_df, load, values

RASTER_COLUMNS = ("color_mode", "width", "height", "pixels", "palette")
FILE_SCHEMA = "name string, file_type string, content binary"


@dataclass(frozen=True)
class RowEncoder:
    """Stub encoder with one token per pixel row. Raises for width 3 and returns NaN for width 4."""

    dimension: int = 3
    batch_size: int = 4

    def load(self):
        return "cpu"

    def preprocess(self, rgb):
        return rgb

    def encode(self, inputs):
        if any(page.shape[1] == 3 for page in inputs):
            raise UnreadableMediaError("cannot encode this page")
        return [
            page.mean(axis=1) * (np.nan if page.shape[1] == 4 else 1) for page in inputs
        ]


def describe_rgb(rgb):
    digest = hashlib.sha256(rgb.tobytes()).hexdigest()
    return {"width": rgb.shape[1], "height": rgb.shape[0], "rgb_sha256": digest}


def uploads_for_route(data_dir, route):
    uploads = {
        u["upload_id"]: u["content"]
        for u in load(data_dir, "uploads")
        if u["route"] == route
    }
    return [
        (upload_id, content, brute_force.pages_of(route, content))
        for upload_id, content in uploads.items()
    ]


def rasters_with_rgb(data_dir):
    rasters = load(data_dir, "page_rasters")
    return [
        (row, brute_force.raster_rgb(*(row[name] for name in RASTER_COLUMNS)))
        for row in rasters
    ]


@pytest.mark.usefixtures("as_if_large")
def test_long_pdf_is_split_across_tasks(spark):
    def rasterize_with_partition_id(*args):
        return pages.rasterize(*args).withColumn("task", F.spark_partition_id())

    files_df = make_df(
        spark,
        FILE_SCHEMA,
        [("long", "pdf", pdf([random_image(n, 2, 2) for n in range(50)]))],
    )
    rendered_df = process_file_pages(
        files_df, "name", Toolkit(), rasterize_with_partition_id, pages_per_part=7
    )
    rows = index_by_key(rendered_df, "page_number")
    expected = {n + 1: random_image(n, 2, 2).tobytes() for n in range(50)}
    assert {page_number: row["rgb"] for page_number, row in rows.items()} == expected
    assert len({row["task"] for row in rows.values()}) > 3


def test_encoder_error_is_isolated_to_failing_page(spark):
    rows = [
        (f"{width} wide", "pdf", pdf([random_image(0, width + 1, width)]))
        for width in range(1, 7)
    ]
    parts_df = pages.split_into_parts(
        make_df(spark, FILE_SCHEMA, rows), F.lit(1)
    ).coalesce(1)
    embedded_df = pages.embed(
        parts_df,
        pages.make_file_parts_source(Toolkit()),
        RowEncoder(),
        pages.MATRIX_OUTPUT,
    )
    assert values(embedded_df.filter("error IS NOT NULL"), "name") == [
        "3 wide",
        "4 wide",
    ]
    tokens = index_by_key(embedded_df, "name")["5 wide"]["embeddings"]
    assert np.allclose(tokens, random_image(0, 6, 5).mean(axis=1))


def test_missing_library_fails_job_instead_of_marking_files_unreadable(spark):
    def failing_decoder(content):
        raise ImportError("no such codec")

    files_df = make_df(spark, FILE_SCHEMA, [("a", "image", b"x")])
    with pytest.raises(PythonException, match="no such codec"):
        process_file_pages(
            files_df, "name", Toolkit(decoder=failing_decoder), pages.rasterize
        )


def test_unreadable_files_are_reported(spark, tmp_path):
    rows = [
        ("good", "pdf", pdf([random_image(0)])),
        ("bad", "pdf", pdf([random_image(0)] * 2, 2)),
    ]
    rendered_df = process_file_pages(
        make_df(spark, FILE_SCHEMA, rows), "name", Toolkit(), pages.rasterize
    )
    valid_df, _ = pages.store_pages(rendered_df, "name", str(tmp_path))
    assert values(valid_df, "name") == ["good"]
    assert values(spark.read.parquet(str(tmp_path / "failures")), "name") == ["bad"]


@pytest.mark.parametrize(("count", "side", "most"), [(3000, 4, 1024), (60, 300, 16)])
def test_large_batch_is_spooled_and_read_in_bounded_chunks(spark, count, side, most):
    pixels = [random_image(n, side, side).tobytes() for n in range(count)]
    metadata = {"color_mode": "RGB", "width": side, "height": side}
    rows = [
        metadata | {"raster_id": n, "pixels": data} for n, data in enumerate(pixels)
    ]
    rasters_df = make_df(spark, "page_rasters", rows).coalesce(1)
    spool = Spool.temporary(spark)
    input_df, source = pages.with_spool_output(
        spool, rasters_df, pages.RASTER_SOURCE, F.lit(True), F.lit(False)
    )
    chunk_size_output = pages.PageOutput(
        "held bigint", lambda chunk: [pa.repeat(len(chunk), len(chunk))]
    )
    results = index_by_key(
        pages.rasterize(input_df, source, chunk_size_output), "raster_id"
    )

    assert [spool.get(results[n]["spooled"]) for n in range(count)] == pixels
    assert max(row["held"] for row in results.values()) <= most
    assert (
        max(Counter(row["spooled"]["pack"] for row in results.values()).values())
        <= most
    )
