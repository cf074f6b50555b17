"""Batch jobs. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB reference queries used by the tests.
"""
