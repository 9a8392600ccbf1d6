"""Readers that turn files, or tables of raw lines, into typed DataFrames.

Every reader takes a declared schema; nothing is inferred. File readers accept any
Hadoop-compatible URI, so the same call reads a local folder in tests and object storage on
a cluster, and Spark splits large inputs across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.functions.csvline import csv_fields, parse_as, plain_fields, with_fields
from rowsmith.plans.sql_jobs import sql_over_views  # re-exported as a source of results

__all__ = ["require_values", "scan_text", "scan_delimited", "scan_drop_header", "scan_quoted_csv",
           "lines_to_table", "sql_over_views", "scan_parquet"]


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of text files as one ``value`` row per line."""
    return spark.read.text(path)


def require_values(df: DataFrame, columns: Sequence[str], what: str = "record") -> DataFrame:
    """Fail the job on the first row where any of ``columns`` is null.

    The CSV reader's fail-fast mode only parses the columns a query uses, and it reads an
    empty number as null, so jobs that need certain fields name them here.
    """
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{what} without {c}"))).otherwise(F.col(c)).alias(c)
               if c in columns else F.col(c) for c in df.columns]
    return df.select(*checked)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   strict: bool = True, required: Sequence[str] = ()) -> DataFrame:
    """Headerless delimited text in which quotes mean nothing.

    ``strict`` fails the job on a malformed record; otherwise unparseable fields are null.
    ``required`` names columns that must be present and non-empty in every row.
    """
    df = spark.read.csv(path, schema=schema, sep=sep, quote="", header=False,
                        mode="FAILFAST" if strict else "PERMISSIVE", enforceSchema=True)
    return require_values(df, required) if required else df


def scan_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                    strict: bool = True, null_value: str | None = None) -> DataFrame:
    """CSV whose fields may be double-quoted, with a doubled quote standing for one quote.

    By default an empty field is null; pass the writer's ``null_value`` token (e.g. ``\\N``)
    to keep empty strings and nulls apart.
    """
    options = {"nullValue": null_value} if null_value is not None else {}
    return spark.read.csv(path, schema=schema, header=header, quote='"', escape='"',
                          multiLine=False, mode="FAILFAST" if strict else "PERMISSIVE", **options)


def lines_to_table(lines: DataFrame, schema: T.StructType, quoted: bool = True,
                   value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line into fields and type them by position under ``schema``.

    Empty fields are null and parsing is lenient: a value that is not a plain number of its
    type, or not exactly ``true``/``false`` for a boolean, becomes null. Missing trailing
    fields are null and extra fields are ignored.
    """
    fields = csv_fields(value_col) if quoted else plain_fields(value_col)
    arr = with_fields(lines.select(*keep, value_col), fields)
    return arr.select(*keep, *[
        parse_as(F.get(F.col("_f"), i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)])


def scan_drop_header(spark: SparkSession, path: str, schema: T.StructType,
                     header_line: str) -> DataFrame:
    """Quoted CSV files in which every line equal to ``header_line`` is dropped, wherever it is.

    Unlike ``header=True`` this also drops a header repeated mid-file and keeps the first
    row of a part file that has no header. Blank lines carry no record and are skipped.
    """
    lines = scan_text(spark, path)
    lines = lines.where((F.col("value") != F.lit(header_line)) & (F.col("value") != ""))
    return lines_to_table(lines, schema)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
