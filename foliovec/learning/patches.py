"""Train an unsupervised page encoder using PCA on image patches.

The encoder captures visual appearance only, not the meaning of the text. Use it to find similar
and duplicate pages when no vision-language model is available.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.learning.linear import principal_components
from foliovec.media.encoders import PatchEncoder
from foliovec.media.models import resize_smooth
from foliovec.operators import pages
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import VECTOR_SIZE


@dataclass(frozen=True, kw_only=True)
class TrainedPatchEncoder(PatchEncoder):
    """Encodes each patch as one token by multiplying its pixel values by the learned `weights`."""

    weights: np.ndarray

    @property
    def name(self) -> str:
        return (
            f"trained-{super().name}-{sha256(self.weights.tobytes()).hexdigest()[:16]}"
        )

    def preprocess(self, rgb: np.ndarray) -> np.ndarray:
        return resize_smooth(rgb, self.side) / 127.5 - 1

    def _project(self, patches: np.ndarray) -> np.ndarray:
        return patches @ self.weights


def fit_patch_encoder(
    rasters: DataFrame,
    image_size: int = 32,
    patch_size: int = 8,
    dimension: int = VECTOR_SIZE,
) -> TrainedPatchEncoder:
    """Fit an encoder on all valid `rasters` in one pass, using raw pixels if variance is zero."""
    input_dim = 3 * patch_size**2
    identity_encoder = TrainedPatchEncoder(
        image_size, patch_size, input_dim, weights=np.eye(input_dim, dtype=np.float32)
    )
    encoded = pages.embed(
        repartition_scan(rasters),
        pages.RASTER_SOURCE,
        identity_encoder,
        pages.MATRIX_OUTPUT,
    )
    patches = encoded.select(F.explode("embeddings").alias("vector"))
    components = principal_components(patches, dimension, input_dim)[0].weights
    weights = components if components.size else np.eye(input_dim, dimension)
    return TrainedPatchEncoder(
        image_size, patch_size, dimension, weights=weights.astype(np.float32)
    )
