"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference
query, and the tests compare the two results.
"""
