"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.session import scratch_path


def small_batches(spark: SparkSession, rows: int = 1000, megabytes: int = 4) -> None:
    """Hand Python workers at most so many rows and so much at a time from now on, as texts can be long.

    A single text that is longer still goes as a whole.
    """
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", megabytes << 20)):
        name = f"spark.sql.execution.arrow.{name}"
        set_to = spark.conf.get(name).lower().removesuffix("b")
        if not set_to.isdigit() or not 0 < int(set_to) <= most:
            spark.conf.set(name, str(most))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as a column is called that in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    Later steps then survive lost executors without repeating the work before, which, unlike
    with ``checkpoint()``, is done only once.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables written on the way to one result, each removed as soon as nothing reads it.

    Only folders that this object wrote itself are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write a table and read it back; it then replaces an earlier one of the same purpose."""
        path = scratch_path(self.spark, purpose)
        df.write.parquet(path)
        self.remove(purpose)
        self.paths[purpose] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def together(self, schema: str, purposes: list[str]) -> DataFrame:
        """Read several of the tables as one; a column that a table lacks is null there."""
        return self.spark.read.schema(schema).parquet(*[self.paths[p] for p in purposes])

    def remove(self, *purposes: str) -> None:
        """Remove these tables, if written; whatever was computed from them must be stored."""
        for path in [self.paths.pop(p) for p in purposes if p in self.paths]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
