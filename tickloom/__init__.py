"""Spark pipelines to ingest exchange price ticks, resample them hourly and maintain the tables."""

__version__ = "0.1.0"
