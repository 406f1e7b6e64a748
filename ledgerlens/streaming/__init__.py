"""Structured Streaming jobs: incremental rollups and scoring of arriving rows."""
