"""File-arrival streams: exactly-once ingest and stateful per-batch handlers."""
