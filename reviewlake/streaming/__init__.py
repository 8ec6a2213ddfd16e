"""Structured Streaming versions of ingestion and scoring."""
