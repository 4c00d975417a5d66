"""End-to-end pipelines over a directory of tables. Each plan takes ``(spark, data_dir)`` and returns its result.

A plan that runs a job gives it a new directory under ``spark.checkpoint.dir`` and reads the result back
from there. Each module has a matching ``*_sql.py`` with DuckDB reference queries for the tests.
"""
