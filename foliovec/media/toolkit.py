"""Pluggable renderer, decoder and encoder used by every ingestion and extraction job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from foliovec.media.encoders import Encoder, PatchEncoder
from foliovec.media.images import decode_image
from foliovec.media.pdf import render_pdf


@dataclass(frozen=True)
class Toolkit:
    """A PDF renderer, an image decoder and an encoder. The defaults require only NumPy.

    An image is any object that `numpy.asarray` converts to 8-bit greyscale, greyscale with alpha,
    RGB or RGBA. A step rejects a file or page by raising `UnreadableMediaError`. Any other exception
    is treated as an executor error, such as a GPU failure: the task fails and Spark retries it.
    """

    renderer: Callable[[bytes, int], Sequence[np.ndarray]] = render_pdf
    decoder: Callable[[bytes], np.ndarray] = decode_image
    encoder: Encoder = PatchEncoder()
    dpi: int = 200


DEFAULT_TOOLKIT = Toolkit()
