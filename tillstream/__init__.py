"""Streaming ingestion, audited models and reports for e-commerce events, built on PySpark."""

__version__ = "0.1.0"
