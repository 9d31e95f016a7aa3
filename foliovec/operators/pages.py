"""Process pages from files or rasters: render, convert to RGB, preprocess and encode.

The steps are fused into one Arrow stage and run page by page, so an 11 MB raster is returned to
Spark only on request. Each function preserves the other input columns and adds `page_number`,
`total_pages` and `error`. Unreadable input yields a row with an `error` instead of failing the
job, and rows that already have an `error` pass through. Any other exception is treated as an
executor problem rather than a bad file, and fails the task.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.functions.arrays import from_arrays, from_matrices
from foliovec.media.encoders import Encoder
from foliovec.media.rasters import UnreadableMediaError, to_rgb, unpack_raster
from foliovec.media.toolkit import Toolkit
from foliovec.scaling.joins import lookup_join
from foliovec.storage.spool import LOCATOR_TYPE, Spool
from foliovec.storage.workspace import write_table

PAGES_PER_PART = 64
MAX_PARTS = 64
HEAD_BYTES = 4096

_BYTES_PER_PAGE = 500_000
# Limit batch size: a worker copies each batch several times and creates Python objects per row.
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 1024


class PageSource(NamedTuple):
    """Input columns and a reader that maps their values to (page number, total pages, RGB) tuples.

    `wide` names the payload column. If `read` returns None, the row passes through without a page.
    `receive` is a hook applied to each batch before it is read.
    """

    columns: Sequence[str]
    read: Callable[..., Iterable[tuple[int, int, np.ndarray]] | None]
    wide: str = "content"
    receive: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch


class PageOutput(NamedTuple):
    """The per-page output schema and a function that builds its columns from page arrays."""

    schema: str
    build: Callable[[list[np.ndarray]], list[pa.Array]]


class _Page(NamedTuple):
    row: int
    number: int | None = None
    total: int | None = None
    data: np.ndarray | None = None
    error: str | None = None


def _get_axis_lengths(arrays: list[np.ndarray], axis: int) -> pa.Array:
    return pa.array([array.shape[axis] for array in arrays], pa.int32())


def _build_pooled_columns(matrices: list[np.ndarray]) -> list[pa.Array]:
    means = [matrix.mean(axis=0, dtype=np.float64) for matrix in matrices]
    norms = [math.sqrt(mean @ mean) for mean in means]
    unit_vectors = from_arrays(
        [mean / (norm or 1) for mean, norm in zip(means, norms, strict=True)]
    )
    return [
        _get_axis_lengths(matrices, 0),
        _get_axis_lengths(matrices, 1),
        unit_vectors,
        pa.array(norms, pa.float64()),
    ]


def _build_mean_columns(matrices: list[np.ndarray]) -> list[pa.Array]:
    means = from_arrays([matrix.mean(axis=0, dtype=np.float64) for matrix in matrices])
    return [_get_axis_lengths(matrices, 0), _get_axis_lengths(matrices, 1), means]


def _digest(rgb: np.ndarray) -> str:
    digest = sha256(b"%d x %d:" % rgb.shape[:2])
    digest.update(np.ascontiguousarray(rgb))
    return digest.hexdigest()


RASTER_SOURCE = PageSource(
    ("color_mode", "width", "height", "pixels", "palette"),
    lambda *raster: [(1, 1, unpack_raster(*raster))],
    wide="pixels",
)
DIGEST_OUTPUT = PageOutput(
    "digest string", lambda pages: [pa.array(map(_digest, pages), pa.string())]
)
SIZE_OUTPUT = PageOutput(
    "width int, height int",
    lambda pages: [_get_axis_lengths(pages, 1), _get_axis_lengths(pages, 0)],
)
RGB = PageOutput(
    f"{SIZE_OUTPUT.schema}, rgb binary",
    lambda pages: [
        *SIZE_OUTPUT.build(pages),
        pa.array([page.tobytes() for page in pages], pa.binary()),
    ],
)
MATRIX_OUTPUT = PageOutput(
    "embeddings array<array<float>>", lambda pages: [from_matrices(pages)]
)
MEAN_OUTPUT = PageOutput(
    "tokens_per_page int, embedding_dimension int, vector array<float>",
    _build_mean_columns,
)
POOLED_OUTPUT = PageOutput(f"{MEAN_OUTPUT.schema}, norm double", _build_pooled_columns)


def make_file_parts_source(tools: Toolkit) -> PageSource:
    """Create a page source for the output of `split_into_parts`. An image is page 1 of 1."""

    def read(file_type: str, content: bytes | None, part_index: int, num_parts: int):
        total_pages = len(images := _open(file_type, content, tools))
        for index in range(
            total_pages * part_index // num_parts,
            total_pages * (part_index + 1) // num_parts,
        ):
            yield index + 1, total_pages, to_rgb(images[index])

    return PageSource(("file_type", "content", "part", "parts"), read)


def make_selected_pages_source(tools: Toolkit) -> PageSource:
    """Create a page source that reads only the pages listed in each row's `numbers` column."""

    def read(file_type: str, content: bytes | None, page_numbers: list[int]):
        images = _open(file_type, content, tools)
        return (
            (number, len(images), to_rgb(images[number - 1])) for number in page_numbers
        )

    return PageSource(("file_type", "content", "numbers"), read)


def with_spool_output(
    spool: Spool,
    rows: DataFrame,
    source: PageSource,
    should_spool: Column,
    should_skip: Column,
) -> tuple[DataFrame, PageSource]:
    """Add a spool side output to `rows` and `source`, written by the same task that reads the pages.

    Rows matching `should_spool` have their payload written to the spool and its locator stored in
    `spooled`. Rows matching `should_skip` are not opened and yield a single row without a page.
    """

    def spool_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        null_payload = pa.scalar(None, batch[source.wide].type)
        locators = spool.put(
            pc.if_else(batch["_is_stored"], batch[source.wide], null_payload)
        )
        return batch.set_column(
            batch.schema.get_field_index("spooled"), "spooled", locators
        )

    def read(_: bool, is_skipped: bool, *values):
        return None if is_skipped else source.read(*values)

    flags = {"_is_stored": should_spool, "_is_skipped": should_skip}
    flagged = rows.withColumns(flags | {"spooled": F.lit(None).cast(LOCATOR_TYPE)})
    return flagged, PageSource(
        (*flags, *source.columns), read, source.wide, spool_batch
    )


def make_spooled_source(spool: Spool, source: PageSource) -> PageSource:
    """Wrap `source` for rows that hold spool locators, fetching their payloads one at a time."""
    payload_index = source.columns.index(source.wide)

    def read(*values):
        return source.read(
            *values[:payload_index],
            spool.get(values[payload_index]),
            *values[payload_index + 1 :],
        )

    return source._replace(read=read)


def estimate_part_count(
    header: Column, size: Column, pages_per_part: int = PAGES_PER_PART
) -> Column:
    """Return a column estimating how many parts to split a PDF into, from its header and file size.

    An inaccurate page count estimate only affects load balancing: the parts always cover the
    pages that the renderer actually finds.
    """
    declared_pages = F.regexp_extract(
        F.decode(header, "ISO-8859-1"), r"/Count\s+(\d{1,9})", 1
    )
    num_parts = F.ceil(
        F.greatest(declared_pages.try_cast("int"), size / _BYTES_PER_PAGE)
        / pages_per_part
    )
    return F.least(F.greatest(num_parts, F.lit(1)), F.lit(MAX_PARTS)).cast("int")


def split_into_parts(files: DataFrame, num_parts: Column) -> DataFrame:
    """Explode each file into `num_parts` rows so a shuffle can distribute its pages across tasks."""
    part_index = F.explode(F.expr("sequence(0, parts - 1)"))
    return files.withColumn("parts", num_parts).withColumn("part", part_index)


def rasterize(
    rows: DataFrame, source: PageSource, output: PageOutput = RGB
) -> DataFrame:
    """Return one row per page with its pixels (`RGB`), size (`SIZE_OUTPUT`) or digest (`DIGEST_OUTPUT`)."""
    return _map_pages(rows, source, output)


def preprocess(rows: DataFrame, source: PageSource, encoder: Encoder) -> DataFrame:
    """Return one row per page with the flattened encoder input in `pixel_values`."""
    output = PageOutput("pixel_values array<float>", lambda pages: [from_arrays(pages)])
    return _map_pages(rows, source, output, encoder.preprocess)


def embed(
    rows: DataFrame, source: PageSource, encoder: Encoder, output: PageOutput
) -> DataFrame:
    """Return one row per page with its embedding.

    `output` selects the token matrix (`MATRIX_OUTPUT`), the mean token vector (`MEAN_OUTPUT`) or
    the L2-normalized mean (`POOLED_OUTPUT`).
    """
    return _map_pages(rows, source, output, encoder.preprocess, encoder)


def failures(pages: DataFrame, key: str) -> DataFrame:
    """Return one row per `key` that has a failed page, with one of its errors."""
    return (
        pages.filter("error IS NOT NULL")
        .groupBy(key)
        .agg(F.min("error").alias("error"))
    )


def drop_failed_documents(
    pages: DataFrame, failed: DataFrame, key: str, page: str = "page_number"
) -> DataFrame:
    """Drop all pages whose `key` appears in `failed`, so no partial documents remain."""
    return lookup_join(pages, failed.select(key), [key], "left_anti", spread_by=[page])


def store_pages(pages: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write `folder/pages` and `folder/failures`; return the pages of error-free keys and the failures."""
    stored = write_table(pages, f"{folder}/pages")
    failed = write_table(failures(stored, key), f"{folder}/failures")
    return drop_failed_documents(stored, failed, key).drop("error"), failed


def _open(
    file_type: str, content: bytes | None, tools: Toolkit
) -> Sequence[np.ndarray]:
    if not content:
        raise UnreadableMediaError("the file is empty")
    is_pdf = file_type == "pdf"
    images = tools.renderer(content, tools.dpi) if is_pdf else [tools.decoder(content)]
    if not len(images):
        raise UnreadableMediaError("the file has no pages")
    return images


def _map_pages(
    rows: DataFrame,
    source: PageSource,
    output: PageOutput,
    preprocess_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    encoder: Encoder | None = None,
) -> DataFrame:
    if "error" not in rows.columns:
        rows = rows.withColumn("error", F.lit(None).cast("string"))
    passthrough_schema = rows.drop("error", *source.columns).schema
    page_schema = StructType.fromDDL(
        f"page_number int, total_pages int, error string, {output.schema}"
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(source.receive, _slice_batches(batches)):
            pages = _read_pages(batch, source, preprocess_fn)
            for chunk in _chunk_pages(_encoded(pages, encoder) if encoder else pages):
                chunk.sort(key=lambda page: page.data is None)
                source_rows = batch.select(passthrough_schema.names).take(
                    [page.row for page in chunk]
                )
                columns = source_rows.columns + _build_page_columns(chunk, output)
                yield pa.record_batch(
                    columns, names=passthrough_schema.names + page_schema.names
                )

    return rows.mapInArrow(
        process_batches, StructType([*passthrough_schema, *page_schema])
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each slice is within the size limits or has a single row."""
    for batch in batches:
        if len(batch) > _BATCH_ROWS or (len(batch) > 1 and batch.nbytes > _BATCH_BYTES):
            yield from _slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            # Copy slices with a non-zero offset, because Arrow's `if_else` corrupts their binary values.
            yield pa.concat_batches([batch]) if batch[0].offset else batch


def _read_pages(
    batch: pa.RecordBatch,
    source: PageSource,
    preprocess_fn: Callable[[np.ndarray], np.ndarray],
) -> Iterator[_Page]:
    columns = (batch[name].to_pylist() for name in ("error", *source.columns))
    for row_index, (upstream_error, *values) in enumerate(zip(*columns, strict=True)):
        try:
            if upstream_error is not None or (pages := source.read(*values)) is None:
                yield _Page(row_index, error=upstream_error)
                continue
            for page_number, total_pages, rgb in pages:
                yield _Page(row_index, page_number, total_pages, preprocess_fn(rgb))
        except UnreadableMediaError as error:
            yield _Page(row_index, error=str(error))


def _encoded(pages: Iterator[_Page], encoder: Encoder) -> Iterator[_Page]:
    encoder.load()
    for batch in itertools.batched(pages, encoder.batch_size):
        yield from (page for page in batch if page.data is None)
        if readable := [page for page in batch if page.data is not None]:
            yield from _encode_batch(readable, encoder)


def _encode_batch(pages: list[_Page], encoder: Encoder) -> list[_Page]:
    """Encode one mini-batch, bisecting on `UnreadableMediaError` to isolate the failing pages."""
    try:
        matrices = encoder.encode([page.data for page in pages])
        return [
            page._replace(data=_validate_matrix(matrix))
            for page, matrix in zip(pages, matrices, strict=True)
        ]
    except UnreadableMediaError as error:
        error_message = str(error)
    if len(pages) == 1:
        return [pages[0]._replace(data=None, error=error_message)]
    midpoint = len(pages) // 2
    return _encode_batch(pages[:midpoint], encoder) + _encode_batch(
        pages[midpoint:], encoder
    )


def _validate_matrix(matrix: np.ndarray) -> np.ndarray:
    matrix = np.asarray(matrix, np.float32)
    if matrix.ndim != 2 or not matrix.size or not np.isfinite(matrix).all():
        raise UnreadableMediaError("the encoder returned an empty or non-finite matrix")
    return matrix


def _chunk_pages(pages: Iterator[_Page]) -> Iterator[list[_Page]]:
    chunk, chunk_bytes = [], 0
    for page in pages:
        chunk.append(page)
        chunk_bytes += 0 if page.data is None else page.data.nbytes
        if chunk_bytes >= _BATCH_BYTES or len(chunk) >= _BATCH_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _build_page_columns(pages: list[_Page], output: PageOutput) -> list[pa.Array]:
    """Build the output columns for `pages`. Pages without data must be ordered last."""
    arrays = [page.data for page in pages if page.data is not None]
    null_count = len(pages) - len(arrays)
    return [
        pa.array([page.number for page in pages], pa.int32()),
        pa.array([page.total for page in pages], pa.int32()),
        pa.array([page.error for page in pages], pa.string()),
        *(
            pa.concat_arrays([column, pa.nulls(null_count, column.type)])
            for column in output.build(arrays)
        ),
    ]
