"""Cleaning, reporting and analytics for retail order data on Apache Spark."""

__version__ = "0.1.0"
