"""Read the files of an export folder: `.npy` page matrices and JSON manifests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.functions import names
from foliovec.functions.matrices import STATS_SCHEMA

MANIFEST_PAGES_TYPE = f"array<struct<page:int,stats:{STATS_SCHEMA}>>"

_NPY_VERSION_1 = "X'934E554D50590100'"
_NPY_FLOAT32 = r"""['"]descr['"]\s*:\s*['"]<f4['"]"""
_NPY_ROW_MAJOR = r"""['"]fortran_order['"]\s*:\s*False"""
_NPY_SHAPE = r"""['"]shape['"]\s*:\s*\(\s*(\d{1,9})\s*,\s*(\d{1,9})\s*,?\s*\)"""

# The JSON parser coerces any value to a string, so string fields are read as variants and
# type-checked. It also ignores trailing text after an object, so each file is parsed inside an
# envelope whose `closed` field is reached only if there is no trailing text.
_ENVELOPE_SCHEMA = f"""
    body struct<pdf_name:variant, total_pages:int, embedding_shape:array<int>, device:variant,
                pages:{MANIFEST_PAGES_TYPE}>,
    closed boolean
"""
_READABLE_MANIFEST = """
    CASE WHEN parsed.closed
          AND schema_of_variant(parsed.body.pdf_name) = 'STRING'
          AND schema_of_variant(parsed.body.device) = 'STRING'
          AND parsed.body.total_pages > 0
          AND array_size(parsed.body.embedding_shape) = 2
          AND forall(parsed.body.embedding_shape, n -> n IS NOT NULL)
          AND forall(parsed.body.pages, p -> p.page IS NOT NULL
                     AND p.stats.min + p.stats.max + p.stats.mean + p.stats.std IS NOT NULL)
    THEN named_struct(
        'pdf_name', CAST(parsed.body.pdf_name AS string),
        'total_pages', parsed.body.total_pages,
        'embedding_shape', parsed.body.embedding_shape,
        'device', CAST(parsed.body.device AS string),
        'pages', parsed.body.pages)
    END
"""


def with_matrix(files: DataFrame) -> DataFrame:
    """Parse `content` into a `matrix` struct of `tokens`, `dimension` and packed `values`.

    The struct is null unless the content is a complete version 1.0 `.npy` file containing a
    non-empty, row-major, little-endian float32 matrix.
    """
    data_start = F.expr(
        "11 + int(conv(hex(substr(content, 10, 1) || substr(content, 9, 1)), 16, 10))"
    )
    header = F.expr(
        f"CASE WHEN substr(content, 1, 8) = {_NPY_VERSION_1} "
        "THEN decode(substr(content, 11, _start - 11), 'ISO-8859-1') END"
    )
    tokens, dimension = (
        F.regexp_extract("_header", _NPY_SHAPE, group).try_cast("int")
        for group in (1, 2)
    )
    num_bytes = tokens.cast("bigint") * dimension * 4
    is_valid = (
        F.col("_header").rlike(_NPY_FLOAT32)
        & F.col("_header").rlike(_NPY_ROW_MAJOR)
        & num_bytes.between(1, F.length("content") - F.col("_start") + 1)
    )
    values = F.substr("content", "_start", num_bytes.try_cast("int")).alias("values")
    matrix = F.struct(tokens.alias("tokens"), dimension.alias("dimension"), values)
    return (
        files.withColumn("_start", data_start)
        .withColumn("_header", header)
        .withColumn("matrix", F.when(is_valid, matrix))
        .drop("_start", "_header")
    )


def with_manifest(files: DataFrame, is_manifest: Column) -> DataFrame:
    """Add `manifest`, which is null unless `content` is one UTF-8 JSON object with all fields."""
    text = F.when(is_manifest, F.try_validate_utf8(F.col("content").cast("string")))
    envelope = F.concat(F.lit('{"body": '), text, F.lit(', "closed": true}'))
    parsed = F.from_json(envelope, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})
    # `explode` prevents the optimizer from re-parsing the JSON for every referenced field.
    return (
        files.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("manifest", F.expr(_READABLE_MANIFEST))
        .drop("parsed")
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Filter `files` to page files and manifests, and parse both in one pass.

    Adds `stem`, `page_number` (null for a manifest), and `matrix` or `manifest` if valid.
    """
    stem = F.coalesce(names.page_file_stem("path"), names.manifest_file_stem("path"))
    files_with_stem = files.withColumns(
        {"stem": stem, "page_number": names.page_file_number("path")}
    )
    exports = with_matrix(files_with_stem.filter("stem IS NOT NULL"))
    return with_manifest(exports, F.col("page_number").isNull()).drop("content")
