"""Table schemas for a text corpus, and text helpers shared by all operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.session import prepare_session
from foliovec.sources.tables import table_path
from foliovec.storage import hadoop

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Words are delimited by ASCII whitespace only, matching `bytes.split()`.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the `TABLES` with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(TABLES[table_name]).parquet(
        hadoop.escape_glob(table_path(data_dir, table_name))
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Return a column with the number of words in the text, or 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Return the text column trimmed, with each run of whitespace collapsed to one space."""
    return F.trim(
        F.regexp_replace(
            text_or_empty(text), rf"[{_WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    )


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and the n + 1 offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_by_size(
    values: pa.Array, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    """Split `values` into batches whose total `sizes` exceed `target_size` by at most one value."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)], strict=False):
        yield values[start:end]
