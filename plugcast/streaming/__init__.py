"""Structured Streaming jobs that incrementally update tables from usage and inventory entries.

Usage can arrive months late and must still be counted, so a watermark cannot bound the state store.
These jobs keep their state in their output tables instead. Each micro-batch is aggregated separately
and merged with only the affected rows, and the tables are compacted automatically.
"""
