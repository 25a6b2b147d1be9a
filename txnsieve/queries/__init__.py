"""Jobs and reports configured for the known payment feeds.

Each query takes a session and the folder containing the feeds as ``<name>.parquet``, and returns a
DataFrame. Queries that persist output write to a new folder under ``spark.checkpoint.dir``. A
``*_SQL`` constant next to a query is the equivalent DuckDB SQL, used as a reference by the tests.
"""
