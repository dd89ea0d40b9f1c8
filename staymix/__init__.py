"""Batch and streaming Apache Spark pipelines that build hotel stay profiles from bookings and daily weather."""

__version__ = "0.1.0"
