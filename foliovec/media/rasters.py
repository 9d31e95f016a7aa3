"""Convert raster images from any supported colour mode to RGB."""

import numpy as np

CHANNELS = {"L": 1, "LA": 2, "P": 1, "RGB": 3, "RGBA": 4}


class UnreadableMediaError(ValueError):
    """Non-retryable error raised when the file or page itself is invalid."""


class CodecRequiredError(UnreadableMediaError):
    """Raised when a file may be valid but requires a full codec to decode."""


def to_rgb(image) -> np.ndarray:
    """Convert to a (height, width, 3) uint8 array. Greyscale is replicated; alpha is dropped, not blended."""
    pixels = np.atleast_3d(np.asarray(image))
    if (
        pixels.dtype != np.uint8
        or pixels.ndim != 3
        or not pixels.size
        or pixels.shape[2] > 4
    ):
        raise UnreadableMediaError(
            f"not an 8-bit picture: {pixels.dtype} {pixels.shape}"
        )
    return (
        pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1].repeat(3, axis=2)
    )


def apply_palette(indices: np.ndarray, palette: bytes | None) -> np.ndarray:
    """Map a (height, width, 1) index array to colours using a palette of packed RGB triples."""
    colours = np.frombuffer(palette or b"", np.uint8)
    colours = colours[: len(colours) // 3 * 3].reshape(-1, 3)
    if indices.max() >= len(colours):
        raise UnreadableMediaError(
            f"colour {indices.max()} is outside a palette of {len(colours)}"
        )
    return colours[indices[:, :, 0]]


def unpack_raster(
    color_mode: str | None,
    width: int | None,
    height: int | None,
    pixels: bytes | None,
    palette: bytes | None,
) -> np.ndarray:
    """Convert interleaved 8-bit pixels in top-down row order to an RGB image."""
    if color_mode not in CHANNELS:
        raise UnreadableMediaError(f"unknown colour mode {color_mode!r}")
    if min(width or 0, height or 0) <= 0:
        raise UnreadableMediaError(f"impossible size {width} x {height}")
    expected_bytes = width * height * CHANNELS[color_mode]
    if len(pixels or b"") != expected_bytes:
        raise UnreadableMediaError(
            f"{len(pixels or b'')} bytes of pixels instead of {expected_bytes}"
        )
    image = np.frombuffer(pixels, np.uint8).reshape(height, width, -1)
    return apply_palette(image, palette) if color_mode == "P" else to_rgb(image)
