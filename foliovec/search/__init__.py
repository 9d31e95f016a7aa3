"""Exact and indexed search over pooled vectors and token matrices."""
