"""Seeded generators of raw orders and data quality defects, for load tests at any scale."""
