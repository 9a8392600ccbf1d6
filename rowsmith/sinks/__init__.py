"""Writers for ordered text, gzip TSV, JSON lines and Parquet.

Ordered output in a bounded number of files is produced by range partitioning on the sort
keys and sorting within each partition: the sort itself stays parallel, and part files read
in name order give the rows in order. Writing refuses an existing target unless
``overwrite`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import format_line


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def bounded_files(df: DataFrame, max_files: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Arrange ``df`` so a write produces at most ``max_files`` part files.

    With ``order_by`` the rows are range-partitioned on the sort keys and sorted within
    each part, so files read in name order are globally ordered. Without it the rows are
    hash-shuffled into ``max_files`` parts, which keeps the upstream stages parallel
    (unlike ``coalesce``, which would pull them into the writing tasks).
    """
    if order_by:
        return df.repartitionByRange(max_files, *order_by).sortWithinPartitions(*order_by)
    return df.repartition(max_files)


def write_lines(lines: DataFrame, path: str, max_files: int | None = None,
                order_by: Sequence[Column] | None = None, compression: str | None = None,
                overwrite: bool = False) -> None:
    """Write a single string column as text lines."""
    if max_files:
        lines = bounded_files(lines, max_files, order_by)
    elif order_by:
        lines = lines.orderBy(*order_by)
    writer = lines.write.mode(_mode(overwrite))
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_delimited(df: DataFrame, path: str, cols: Sequence[str], sep: str,
                    max_files: int | None = None, order_by: Sequence[Column] | None = None,
                    compression: str | None = None, overwrite: bool = False) -> None:
    """One unquoted ``sep``-joined line per row; nulls are written as empty fields.

    ``order_by`` refers to columns of ``df``; the line is built first and the sort keys are
    dropped only after the rows are arranged, so the order survives the projection.
    """
    lined = df.withColumn("_line", format_line(cols, sep))
    if max_files:
        lined = bounded_files(lined, max_files, order_by)
    elif order_by:
        lined = lined.orderBy(*order_by)
    writer = lined.select(F.col("_line").alias("value")).write.mode(_mode(overwrite))
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_gzip_tsv(df: DataFrame, path: str, cols: Sequence[str], max_files: int | None = None,
                   order_by: Sequence[Column] | None = None, overwrite: bool = False) -> None:
    write_delimited(df, path, cols, "\t", max_files, order_by, "gzip", overwrite)


def write_parquet(df: DataFrame, path: str, max_files: int | None = None,
                  partition_by: Sequence[str] | None = None, overwrite: bool = False) -> None:
    if max_files:
        df = bounded_files(df, max_files)
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, max_files: int | None = None,
               order_by: Sequence[Column] | None = None, overwrite: bool = False) -> None:
    """JSON lines, one object per row; column names (spaces allowed) become the keys."""
    if max_files:
        df = bounded_files(df, max_files, order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    df.write.mode(_mode(overwrite)).json(path)


def json_text(df: DataFrame) -> DataFrame:
    """Each row serialised as one JSON object string in column ``value``; nulls are omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def write_json_text(df: DataFrame, path: str, max_files: int = 1,
                    order_by: Sequence[Column] | None = None, overwrite: bool = False) -> None:
    """Rows as JSON strings in text files (one object per line)."""
    with_json = df.withColumn("_json", F.to_json(F.struct(*df.columns)))
    write_delimited(with_json, path, ["_json"], "", max_files, order_by, None, overwrite)
