"""Arrival routing and incremental, restartable ingestion with Structured Streaming."""
