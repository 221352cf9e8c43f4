"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules hold the DuckDB reference queries used by the tests.
"""
