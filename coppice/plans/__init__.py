"""Batch jobs and reports on the application tables.

Each job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write
output also take an ``output_dir``. Each ``NAME_sql`` module contains the DuckDB reference queries
that the tests use to verify the jobs in ``NAME``.
"""
