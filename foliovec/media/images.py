"""Image decoders: `decoder(content)` detects the format from the bytes and returns one image."""

import io
import struct
import zlib
from collections import defaultdict
from importlib.util import find_spec

import numpy as np

from foliovec.media.compression import inflate
from foliovec.media.rasters import (
    CHANNELS,
    CodecRequiredError,
    UnreadableMediaError,
    apply_palette,
)

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BMP_SIGNATURE = b"BM"

_PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}


def decode_image(content: bytes) -> np.ndarray:
    """Decode basic PNG and BMP files directly, falling back to Pillow for others if installed."""
    try:
        return decode_lossless(content)
    except CodecRequiredError:
        if find_spec("PIL") is None:
            raise
    return decode_with_pillow(content)


def decode_lossless(content: bytes) -> np.ndarray:
    """Decode a non-interlaced 8-bit PNG or an uncompressed 24-bit BMP."""
    if content.startswith(_PNG_SIGNATURE):
        return _decode_png(content)
    if content.startswith(_BMP_SIGNATURE):
        return _decode_bmp(content)
    raise CodecRequiredError("neither PNG nor BMP; other image formats need Pillow")


def decode_with_pillow(content: bytes) -> np.ndarray:
    """Decode the first frame of any common format, unrotated. Requires Pillow on the executors."""
    from PIL import Image

    try:
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB"))
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError) as error:
        raise UnreadableMediaError(
            f"Pillow cannot decode the image: {error}"
        ) from error


def _decode_bmp(content: bytes) -> np.ndarray:
    header = struct.Struct("<10xI4xii2xHI")
    if len(content) < header.size:
        raise UnreadableMediaError("the BMP is cut off")
    data_offset, width, height, bit_depth, compression = header.unpack_from(content)
    if (bit_depth, compression) != (24, 0) or width <= 0 or height == 0:
        raise CodecRequiredError(
            "not an uncompressed 24-bit BMP; other kinds need Pillow"
        )
    stride = (3 * width + 3) // 4 * 4
    if len(content) < data_offset + stride * abs(height):
        raise UnreadableMediaError("the BMP is cut off")
    rows = np.frombuffer(content, np.uint8, stride * abs(height), data_offset).reshape(
        -1, stride
    )
    rgb = rows[:, : 3 * width].reshape(-1, width, 3)[:, :, ::-1]
    return rgb[::-1] if height > 0 else rgb


def _decode_png(content: bytes) -> np.ndarray:
    chunks = defaultdict(bytearray)
    offset = len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        chunk = content[offset + 4 : end]
        if content[end : end + 4] != zlib.crc32(chunk).to_bytes(4):
            raise UnreadableMediaError("the PNG is cut off or damaged")
        chunks[chunk[:4]] += chunk[4:]
        offset = end + 4
    if len(chunks[b"IHDR"]) != 13:
        raise UnreadableMediaError("the PNG has no header")
    width, height, bit_depth, colour_type, interlaced = struct.unpack(
        ">IIBB2xB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlaced or colour_type not in _PNG_MODES or not width:
        raise CodecRequiredError(
            "not an 8-bit PNG without interlacing; other kinds need Pillow"
        )
    mode = _PNG_MODES[colour_type]
    rows = inflate(chunks[b"IDAT"], height * (1 + width * CHANNELS[mode])).reshape(
        height, -1
    )
    pixels = _undo_filters(rows[:, 0], rows[:, 1:].reshape(height, width, -1))
    return apply_palette(pixels, chunks[b"PLTE"]) if mode == "P" else pixels


def _undo_filters(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse PNG row filters using each pixel's left, upper and upper-left neighbours.

    Pixels on an anti-diagonal are independent, so each diagonal is one vectorised operation.
    """
    if not filters.any():
        return residuals
    if filters.max() > 4:
        raise UnreadableMediaError("unknown PNG row filter")
    height, width, channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start = (top + 1) * width + diagonal + 2
        stop = bottom * width + diagonal + 3
        pixel, left, up, up_left = (
            flat[start - offset : stop - offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        up_delta = up - up_left
        left_delta = left - up_left
        dist_left = abs(up_delta)
        dist_up = abs(left_delta)
        dist_up_left = abs(up_delta + left_delta)
        left_or_up = np.where(dist_left <= dist_up, left, up)
        paeth = np.where(
            np.minimum(dist_left, dist_up) <= dist_up_left, left_or_up, up_left
        )
        pixel += filters[top:bottom, None].choose(
            (0, left, up, (left + up) >> 1, paeth)
        )
        pixel &= 0xFF
    return padded[1:, 1:].astype(np.uint8)
