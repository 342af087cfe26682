"""Structured Streaming versions of the ingest, profile, metric and scoring jobs."""
