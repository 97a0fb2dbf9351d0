"""Structured Streaming jobs: exactly-once ingest of landed files, the
chained streaming threat tables and live event-time analytics."""
