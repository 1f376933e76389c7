"""Batch and streaming data jobs for a web shop, built on the PySpark DataFrame API."""

__version__ = "0.1.0"
