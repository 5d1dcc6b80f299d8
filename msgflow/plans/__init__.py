"""Predefined queries over a directory of stored tables.

Each query is a function of ``(spark, data_dir)`` that combines sources, operators and sinks and
returns a DataFrame. All writes go to a new directory under ``spark.checkpoint.dir``.

The ``<NAME>_SQL`` constant next to a query is a naive reference implementation in DuckDB SQL.
The library never runs these statements; the tests use them to verify the Spark results.
"""
