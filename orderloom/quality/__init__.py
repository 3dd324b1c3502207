"""Data quality checks that explain the rows dropped by cleaning and flag anomalies in clean orders."""
