"""Readers and writers: input tables, raw files, report files and versioned tables."""
