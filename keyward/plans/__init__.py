"""Runnable jobs: each reads the tables of a data folder, runs operators and returns a DataFrame.

Every job takes ``(spark, base_dir)`` first, where ``base_dir`` holds one
Parquet dataset per table (``users.parquet``, ``sessions.parquet``, ...),
followed by the job's own parameters with documented defaults.
"""
