"""Spark jobs that ingest "page created" events, maintain serving tables and report on them."""

__version__ = "0.1.0"
