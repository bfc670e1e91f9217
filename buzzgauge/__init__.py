"""Trend and outlier analytics for streams of short-video posts, on Apache Spark."""

__version__ = "0.1.0"
