"""Naive reference implementations of file and page processing, independent of the library."""

import io
import json
import re
import struct
import zlib
from functools import cache

import numpy as np

from tests.files import predict
from tests.helpers import load

SUFFIXES = {
    "pdf": (".pdf",),
    "image": (".png", ".jpg", ".jpeg", ".bmp", ".tiff", ".webp"),
}

_WEIGHTS = np.array(
    [
        [((7 * i + 13 * d + i * d) % 131 - 65) / 64 for d in range(128)]
        for i in range(48)
    ]
)
_DECODE_ERRORS = (ValueError, IndexError, KeyError, TypeError, zlib.error, struct.error)


def raster_rgb(mode, width, height, pixels, palette):
    try:
        channels = {"L": 1, "LA": 2, "P": 1, "RGB": 3, "RGBA": 4}[mode]
        if width < 1 or height < 1:
            return None
        image = np.array(list(pixels), np.uint8).reshape(height, width, channels)
        if mode == "P":
            colors = [list(palette[n : n + 3]) for n in range(0, len(palette) - 2, 3)]
            return np.array(
                [[colors[index] for (index,) in row] for row in image], np.uint8
            )
        return image[:, :, [0, 1, 2] if channels > 2 else [0, 0, 0]]
    except _DECODE_ERRORS:
        return None


@cache
def pages_of(kind, content):
    """Decode a 'pdf' or 'image' into RGB pages, or return an empty list if it is unreadable."""
    try:
        return _decode_pdf_pages(content) if kind == "pdf" else [_decode_image(content)]
    except _DECODE_ERRORS:
        return []


def _decode_pdf_pages(content):
    if content[:5] != b"%PDF-" or content[-6:] != b"%%EOF\n":
        raise ValueError
    pages = []
    for header in re.finditer(rb"<< /Type /XObject ([^>]*)>>\nstream\n", content):
        tokens = header[1].split()
        width, height, length = (
            int(tokens[tokens.index(name) + 1])
            for name in (b"/Width", b"/Height", b"/Length")
        )
        pixels = zlib.decompress(content[header.end() : header.end() + length])
        mode = "RGB" if b"/DeviceRGB" in tokens else "L"
        pages.append(raster_rgb(mode, width, height, pixels, b""))
    return pages if all(page is not None for page in pages) else []


def _decode_image(content):
    if content[:2] == b"BM":
        width, height = struct.unpack_from("<ii", content, 18)
        rows = np.array(list(content[54:]), np.uint8).reshape(
            height, 3 * width + width % 4
        )
        return rows[::-1, : 3 * width].reshape(height, width, 3)[:, :, ::-1]
    if content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        raise ValueError
    chunks, remaining = {b"PLTE": b""}, content[8:]
    while remaining:
        size, name = struct.unpack_from(">I4s", remaining)
        chunks[name], remaining = (
            chunks.get(name, b"") + remaining[8 : 8 + size],
            remaining[12 + size :],
        )
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    mode = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}[color_type]
    channels = len(mode)
    data = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    prev_row = [0] * (width + 1) * channels
    pixels = []
    for _ in range(height):
        (filter_type,), row = data.read(1), [0] * channels
        for x, residual in enumerate(data.read(width * channels)):
            row.append(
                (
                    residual
                    + predict(filter_type, row[x], prev_row[x + channels], prev_row[x])
                )
                % 256
            )
        prev_row = row
        pixels += row[channels:]
    return raster_rgb(mode, width, height, pixels, chunks[b"PLTE"])


def model_input(rgb):
    height, width, _ = rgb.shape
    sampled = [
        [rgb[y * height // 16, x * width // 16] for x in range(16)] for y in range(16)
    ]
    return np.array(sampled) / 256


def encode_page(rgb):
    resized = model_input(rgb)
    patch_origins = [(y, x) for y in range(0, 16, 4) for x in range(0, 16, 4)]
    return (
        np.array([resized[y : y + 4, x : x + 4].ravel() for y, x in patch_origins])
        @ _WEIGHTS
    )


def l2_normalize(vector):
    norm = np.linalg.norm(vector)
    return vector / norm if norm else vector


def stored_vector(rgb, distance="COSINE"):
    mean = encode_page(rgb).mean(axis=0)
    return l2_normalize(mean) if distance == "COSINE" else mean


def uploads_with_status(data_dir, route_by_name=False):
    """Return deduplicated uploads with their `status_code` and, for status 200, decoded `pages`."""
    collections = {
        c["collection_name"]: c for c in load(data_dir, "vector_collections")
    }
    uploads = list(
        {row["upload_id"]: row for row in load(data_dir, "uploads")}.values()
    )
    for upload in uploads:
        upload |= collections.get(
            upload["collection_name"], {"vector_size": 128, "distance": "COSINE"}
        )
        filename = (upload["filename"] or "").lower()
        if route_by_name:
            basename_tail = filename.split("/")[-1][1:]
            upload["route"] = next(
                (r for r in SUFFIXES if basename_tail.endswith(SUFFIXES[r])), None
            )
        upload["status_code"], upload["pages"] = 400, []
        if filename.endswith(SUFFIXES.get(upload["route"], ())):
            if upload["vector_size"] == 128:
                upload["pages"] = pages_of(upload["route"], upload["content"])
            upload["status_code"] = 200 if upload["pages"] else 500
    return uploads


def read_npy(content):
    try:
        matrix = np.load(io.BytesIO(content))
    except (ValueError, EOFError):
        return None
    is_supported = (
        matrix.dtype.str == "<f4" and matrix.ndim == 2 and matrix.flags.c_contiguous
    )
    return matrix if is_supported and matrix.size else None


def read_manifest(content):
    try:
        fields = json.loads(content.decode())
        num_tokens, dimension = fields["embedding_shape"]
        for entry in fields["pages"]:
            entry["stats"] = {
                n: float(entry["stats"][n]) for n in ("min", "max", "mean", "std")
            }
        scalars = [
            fields["pdf_name"],
            fields["device"],
            fields["total_pages"],
            num_tokens,
            dimension,
        ]
        is_valid = (
            list(map(type, scalars)) == [str, str, int, int, int]
            and fields["total_pages"] > 0
        )
        return fields if is_valid else None
    except _DECODE_ERRORS:
        return None


def parse_export_folder(files):
    """Return ({stem: manifest}, {(stem, page number): matrix}), with None for unreadable files."""
    manifests, matrices = {}, {}
    for file in files:
        stem, separator, page_number = (
            file["path"].removesuffix(".npy").rpartition("_page_")
        )
        if file["path"].endswith("_metadata.json"):
            manifests[file["path"].removesuffix("_metadata.json")] = read_manifest(
                file["content"]
            )
        elif (
            separator
            and file["path"].endswith(".npy")
            and re.fullmatch("[1-9][0-9]{,8}", page_number)
        ):
            matrices[stem, int(page_number)] = read_npy(file["content"])
    return manifests, matrices


def as_matrix(rows, size=None):
    """Convert a token matrix to an array, or return None if it is invalid.

    A valid matrix is 2-D, non-empty and finite, and has `size` columns if `size` is given.
    """
    try:
        matrix = np.array(rows, float)
    except (ValueError, TypeError):
        return None
    is_valid = matrix.ndim == 2 and matrix.size and np.isfinite(matrix).all()
    return matrix if is_valid and size in (None, matrix.shape[1]) else None


def normalized_mean_token(rows):
    """Mean-pool and L2-normalize a 128-column matrix; return None if invalid or the mean is zero."""
    matrix = as_matrix(rows, 128)
    return (
        None
        if matrix is None or not matrix.mean(axis=0).any()
        else l2_normalize(matrix.mean(axis=0))
    )
