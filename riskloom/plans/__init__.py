"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write results also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB queries for the tests.
"""
