"""Predefined queries over a directory that holds the standard tables as ``NAME.parquet``.

Each query is a function ``(spark, data_dir) -> DataFrame`` that passes tables to an operator, job or stream with
the default settings. Jobs and streams write their tables to a new directory under ``spark.checkpoint.dir``.

A constant ending in ``_SQL`` holds the DuckDB reference SQL for the adjacent query. It is the readable
specification of the result, and the tests validate the query against it.
"""
