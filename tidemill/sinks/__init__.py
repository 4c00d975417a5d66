"""Idempotent output sinks: writing the same load twice does not create duplicates."""
