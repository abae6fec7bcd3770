"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame`` over a directory of Parquet tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``; the input is never modified. Each
``*_sql`` module holds the DuckDB reference SQL for the corresponding module, and the tests compare their results.
"""
