"""Structured Streaming versions of ingestion, extraction and collection maintenance."""
