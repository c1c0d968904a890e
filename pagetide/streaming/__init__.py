"""Structured Streaming jobs for feed publishing, ingestion, archiving and live views."""
