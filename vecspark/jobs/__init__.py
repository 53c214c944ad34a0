"""Predefined jobs over a directory of input tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``tables`` describes the inputs. Jobs that persist data write to a new directory under ``spark.checkpoint.dir``.
Where a job can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query for tests.
"""
