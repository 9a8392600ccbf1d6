"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under its declared schema.

    The schema is declared rather than inferred so a changed file fails loudly; Parquet
    column pruning and filter pushdown still apply to the returned scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class TextExports:
    """Input tables read straight from raw text exports in one folder.

    Expected sub-folders: ``customers``, ``orders``, ``order_items``, ``products``,
    ``categories`` and ``departments`` (headerless comma-separated; product names may be
    double-quoted), ``crimes`` (incident CSV with header lines anywhere) and ``nyse`` or
    ``crime_feed`` (raw lines, exposed as line tables). ``line_number`` there grows from line to
    line of a file but leaves gaps: it is where the line's block starts, in bytes, plus the
    number of lines its task has read before.
    """

    FOLDERS = {"retail_orders": "orders", "ticker_lines": "nyse", "crime_feed_lines": "crime_feed"}

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.FOLDERS.get(name, name)}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        from pyspark.sql import functions as F

        from rowsmith import sources
        from rowsmith.plans.feeds import CRIME_HEADER
        path = self.path(name)
        if name == "crimes":
            return sources.scan_drop_header(spark, path, schemas.CRIMES, CRIME_HEADER)
        if name in ("ticker_lines", "crime_feed_lines"):
            read_before = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
            return sources.scan_text(spark, path).select(
                F.col("_metadata.file_path").alias("file_name"),
                (F.col("_metadata.file_block_start") + read_before).alias("line_number"), "value")
        if name == "products":
            return sources.scan_quoted_csv(spark, path, schemas.PRODUCTS, header=False)
        return sources.scan_delimited(spark, path, schemas.TABLES[name])


def read_input(spark: SparkSession, tables, name: str) -> DataFrame:
    """Read a table from a folder of Parquet tables (a path) or from a :class:`TextExports`."""
    if isinstance(tables, TextExports):
        return tables.read(spark, name)
    return read_table(spark, tables, name)
