"""Pluggable page processing components: PDF renderers, image decoders and page encoders."""
