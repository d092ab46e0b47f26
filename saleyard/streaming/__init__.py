"""Structured Streaming versions of the ingestion, cleaning and scoring jobs."""
