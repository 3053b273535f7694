"""Predefined queries over a folder of the standard Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write files also accept
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. Where a result
can be expressed in plain SQL, a ``*_SQL`` constant in the same module provides a DuckDB reference
implementation, and the tests compare the two.
"""
