"""Structured Streaming ingest and live rain analyses."""
