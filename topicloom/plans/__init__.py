"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference results.
"""
