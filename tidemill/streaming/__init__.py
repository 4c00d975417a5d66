"""Structured Streaming jobs that run until they are stopped or their input is drained.

Most store their state in tables that incrementally merge each trigger's aggregates. This needs no
watermark, so late rows are never dropped, and the state is plain Parquet that can be queried directly.
"""
