"""Column expressions to detect file types and to build and parse export file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliovec.functions.vectors import ColumnOrName, as_column

# Supported extensions and their MIME types, by file type.
MIME_TYPES = {
    "pdf": {".pdf": "application/pdf"},
    "image": {
        ".png": "image/png",
        ".jpg": "image/jpeg",
        ".jpeg": "image/jpeg",
        ".bmp": "image/bmp",
        ".tiff": "image/tiff",
        ".webp": "image/webp",
    },
}
UNKNOWN_MIME_TYPE = "application/octet-stream"
UNSUPPORTED = "unsupported"

_EXTENSION_PATTERN = r"(?s)(?<=.)\.[^.]+\z"
_PAGE_FILE_PATTERN = r"(?s)\A(.*)_page_([1-9][0-9]{0,8})\.npy\z"
_MANIFEST_FILE_PATTERN = r"(?s)\A(.*)_metadata\.json\z"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last '/'."""
    return F.substring_index(path, "/", -1)


def suffix(path: ColumnOrName) -> Column:
    """Return the ASCII-lowercased extension with its dot, or '' if none (e.g. '.pdf' or 'a.')."""
    extension = F.regexp_extract(base_name(path), _EXTENSION_PATTERN, 0)
    return F.coalesce(F.translate(extension, _UPPER, _LOWER), F.lit(""))


def stem(path: ColumnOrName) -> Column:
    """Return the base name without its last extension."""
    return F.regexp_replace(base_name(path), _EXTENSION_PATTERN, "")


def file_type(extension: ColumnOrName) -> Column:
    """Map an extension returned by `suffix` to 'pdf', 'image' or 'unsupported'."""
    type_by_extension = {
        ext: kind for kind, extensions in MIME_TYPES.items() for ext in extensions
    }
    return _lookup_or_default(extension, type_by_extension, UNSUPPORTED)


def mime_type(extension: ColumnOrName) -> Column:
    """Map an extension returned by `suffix` to its MIME type."""
    return _lookup_or_default(
        extension, MIME_TYPES["pdf"] | MIME_TYPES["image"], UNKNOWN_MIME_TYPE
    )


def has_file_type(filename: ColumnOrName, kind: str) -> Column:
    """Check that the name has an extension of file type `kind`, ignoring case. Never null."""
    extensions = "|".join(map(re.escape, MIME_TYPES[kind]))
    return as_column(filename).rlike(rf"(?i)({extensions})\z").eqNullSafe(True)


def page_file(file_stem: ColumnOrName, page_number: ColumnOrName) -> Column:
    """Build the file name for a page's token matrix."""
    page_str = as_column(page_number).cast("string")
    return F.concat(file_stem, F.lit("_page_"), page_str, F.lit(".npy"))


def manifest_file(file_stem: ColumnOrName) -> Column:
    """Build the file name for an exported document's manifest."""
    return F.concat(file_stem, F.lit("_metadata.json"))


def page_file_stem(path: ColumnOrName) -> Column:
    """Extract the stem from a page file name, or null if the name does not match."""
    return _group(path, _PAGE_FILE_PATTERN, 1)


def page_file_number(path: ColumnOrName) -> Column:
    """Extract the page number from a page file name, or null if the name does not match."""
    return _group(path, _PAGE_FILE_PATTERN, 2).cast("int")


def manifest_file_stem(path: ColumnOrName) -> Column:
    """Extract the stem from a manifest file name, or null if the name does not match."""
    return _group(path, _MANIFEST_FILE_PATTERN, 1)


def _group(text: ColumnOrName, pattern: str, group: int) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def _lookup_or_default(
    key: ColumnOrName, mapping: dict[str, str], default: str
) -> Column:
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_column, as_column(key)), F.lit(default))
