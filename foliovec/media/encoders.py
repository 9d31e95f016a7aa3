"""Page encoders that convert an RGB page into a matrix of token embeddings.

An encoder is a lightweight configuration object that Spark serialises to the executors. Weights
are loaded there once per Python worker and cached across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np


class Encoder(Protocol):
    """Interface for page embedding models. Token counts may vary between pages.

    Embeddings are only comparable for the same `name`, so a collection rejects other encoders.
    """

    name: str
    dimension: int
    batch_size: int

    def load(self) -> str:
        """Load the model if not cached on this worker and return its device: 'cuda' or 'cpu'."""

    def preprocess(self, rgb: np.ndarray) -> np.ndarray:
        """Convert one height x width x 3 page into model input."""

    def encode(self, inputs: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
        """Return one tokens x `dimension` matrix for each of up to `batch_size` inputs."""


class TextEncoder(Protocol):
    """Interface for models that embed text queries in the same space as their page tokens."""

    dimension: int
    batch_size: int

    def encode_text(self, texts: Sequence[str]) -> Sequence[np.ndarray]:
        """Return one tokens x `dimension` matrix for each of up to `batch_size` texts."""


def resize_nearest(rgb: np.ndarray, side: int) -> np.ndarray:
    """Resize a page to side x side pixels by nearest-neighbour sampling, ignoring aspect ratio."""
    rows, columns = np.outer(rgb.shape[:2], np.arange(side)) // side
    return rgb[rows].take(columns, axis=1)


@dataclass(frozen=True)
class PatchEncoder:
    """A fixed linear encoder that emits one token per square patch and needs no trained weights.

    It captures visual appearance only, not semantics. Its arithmetic is exact in float32, so
    results are deterministic across batch sizes and hardware, which makes it suitable for tests
    and dry runs.
    """

    side: int = 16
    patch: int = 4
    dimension: int = 128
    batch_size: int = 256

    @property
    def name(self) -> str:
        return f"patches-{self.side}-{self.patch}-{self.dimension}"

    def load(self) -> str:
        return "cpu"

    def preprocess(self, rgb: np.ndarray) -> np.ndarray:
        return resize_nearest(rgb, self.side) / np.float32(256)

    def encode(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        grid_size = self.side // self.patch
        patch_grid = np.stack(inputs).reshape(
            -1, grid_size, self.patch, grid_size, self.patch, 3
        )
        patches = patch_grid.swapaxes(2, 3).reshape(-1, 3 * self.patch**2)
        return self._project(patches).reshape(len(inputs), grid_size**2, self.dimension)

    def _project(self, patches: np.ndarray) -> np.ndarray:
        return patches @ _patch_weights(patches.shape[1], self.dimension)


@cache
def _patch_weights(values: int, dimension: int) -> np.ndarray:
    i, d = np.ogrid[:values, :dimension]
    return (((7 * i + 13 * d + i * d) % 131 - 65) / 64).astype(np.float32)
