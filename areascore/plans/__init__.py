"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take ``output_dir``. If it is omitted, they write to scratch space that
lasts until the application ends. The ``sql`` directory contains DuckDB reference queries for most
jobs, which the tests compare the job output against.
"""
