"""Batch jobs and reports.

Each job takes ``(spark, input_dir, output_dir=None, ...)`` and returns a DataFrame. It reads tables written by earlier
jobs from ``output_dir`` and falls back to the export in ``input_dir``. The ``*_sql`` modules define equivalent DuckDB
queries over the export, which the tests use as a reference.
"""
