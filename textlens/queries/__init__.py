"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write data accept
an ``output`` directory, which defaults to a new one under the session's checkpoint directory.

Where a query can be expressed in SQL, an adjacent constant holds the DuckDB equivalent. It is an
independent reference implementation that the tests compare against, and is never run on Spark.
"""
