"""Streaming jobs that incrementally update stored tables as readings arrive.

Readings can arrive months late and must never be dropped, so state cannot be bounded by a
watermark. It is therefore kept in the time-partitioned tables themselves rather than in the
executors' state stores. Each micro-batch writes only a partial aggregate of its own readings, and
these aggregates are periodically compacted into the affected partitions.
"""
