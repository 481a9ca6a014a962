"""Incremental (streaming) ingest of the daily feed deliveries."""
