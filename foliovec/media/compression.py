"""Decompress pixel data of a known size."""

import zlib

import numpy as np

from foliovec.media.rasters import UnreadableMediaError

# Deflate's maximum ratio, used to reject small files that declare an impossibly large image.
_MAX_COMPRESSION_RATIO = 1032


def inflate(data: bytes, size: int) -> np.ndarray:
    """Decompress a complete zlib stream and validate that the output is exactly `size` bytes."""
    if not 0 < size <= _MAX_COMPRESSION_RATIO * len(data):
        raise UnreadableMediaError(f"impossible page of {size} bytes")
    decompressor = zlib.decompressobj()
    try:
        pixels = decompressor.decompress(data, size + 1)
    except zlib.error as error:
        raise UnreadableMediaError(f"damaged pixel data: {error}") from error
    if len(pixels) != size or not decompressor.eof:
        raise UnreadableMediaError("pixel data does not fill the page exactly")
    return np.frombuffer(pixels, np.uint8)
