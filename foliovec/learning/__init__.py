"""Models fitted to the stored vectors: clusters, codebooks, projections and calibration."""
