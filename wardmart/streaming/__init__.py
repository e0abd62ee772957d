"""Structured Streaming ingest of arriving extract lines."""
