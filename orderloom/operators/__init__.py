"""Reusable DataFrame operators: data cleaning and skew-safe joins, scans and set operations."""
