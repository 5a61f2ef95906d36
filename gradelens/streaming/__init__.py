"""Structured Streaming versions of the ingest, labelling and stats jobs."""
