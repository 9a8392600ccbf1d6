"""Batch and streaming analytics for retail, incident and stock-quote data on PySpark.

The package is organised the way a Spark job is written:

* ``functions`` - column expressions (date parsing, CSV field splitting, text layout).
* ``sources`` - readers that turn files or line tables into typed DataFrames.
* ``sinks`` - writers for ordered text, gzip TSV, JSON lines and Parquet.
* ``operators`` - reusable DataFrame transformations (joins, top-k, latest version,
  connected components, sketches, quantiles, rule-based validation).
* ``plans`` - the jobs themselves, as functions from DataFrames to a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``queries`` - one function per named query, taking ``(spark, tables_dir)``.
* ``jobs`` - file-to-file jobs that write each result in its layout; ``python -m rowsmith``
  runs them from the command line.
"""

__version__ = "0.1.0"
