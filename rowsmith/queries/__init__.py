"""Named queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per input table. The companion
``*_SQL`` constants state the same results in plain SQL over views named after the tables;
the tests run them in DuckDB and compare.
"""
