"""Structured Streaming: typed ingest of arriving CSV files, streaming labels and running reports."""
