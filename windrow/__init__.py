"""Windrow: weather observation ingestion, quality control and analytics on Apache Spark."""

__version__ = "0.1.0"
