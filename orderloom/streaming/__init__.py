"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

No job uses a watermark: duplicates can arrive months after the original, and late orders still count
towards their order month, so late data must never be dropped.
"""
