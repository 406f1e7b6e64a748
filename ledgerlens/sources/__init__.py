"""Declared schemas, table readers, file sinks and ingest jobs."""
