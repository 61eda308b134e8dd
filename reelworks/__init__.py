"""Batch and streaming data jobs for a video-on-demand service, built on PySpark."""

__version__ = "0.1.0"
