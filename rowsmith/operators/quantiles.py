"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_quantiles(value: str, qs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> list[Column]:
    """Aggregate columns for Greenwald-Khanna quantiles with rank error about 1/accuracy.

    Each result is a value present in the data; summaries are merged map-side, so memory
    per group stays bounded however many rows the group has.
    """
    arr = F.percentile_approx(value, list(qs), accuracy)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def exact_median_by_group(df: DataFrame, group_cols: Sequence[str], value: str,
                          name: str = "median", width: float = 24.0) -> DataFrame:
    """Exact median of ``value`` per group, found by counting.

    Values are counted first, so however many rows share one, it is one row from there on.
    Ranges of ``width`` are then counted to find those that hold the middle ranks, and only
    inside these are single values ranked. Null values are ignored, like ``median``; a group
    without others has no row.
    """
    keys = list(group_cols)
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
              .groupBy(*keys, "_v").agg(F.count("*").alias("_n"))
              .withColumn("_range", F.floor(F.col("_v") / width)))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    so_far = F.sum("_n").over(group.orderBy("_range"))
    ranked = ranges.select(*keys, "_range", (so_far - F.col("_n")).alias("_before"), so_far.alias("_upto"),
                           F.sum("_n").over(group).alias("_all"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds = lambda rank: (F.col("_before") < rank) & (rank <= F.col("_upto"))
    middle = ranked.where(holds(low) | holds(high)).withColumns(
        {**{f"_g{i}": F.col(k) for i, k in enumerate(keys)}, "_r": F.col("_range")}).drop(*keys, "_range", "_upto")
    same = F.col("_range") == F.col("_r")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_g{i}"))
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    values = counts.join(middle, same).select(*keys, "_v", "_all", rank.alias("_rank"))
    return values.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_rank") >= low, F.col("_v")))
          + F.min(F.when(F.col("_rank") >= high, F.col("_v")))) / 2).alias(name))


def exact_cuts(df: DataFrame, columns: Sequence[str], parts: int = 5, ranges: int = 200) -> DataFrame:
    """The values that divide the rows into ``parts`` equal parts, exactly, for each column.

    One row per column with its ``name`` and ``cuts``, an array of ``parts - 1`` values as
    ``decimal(38,2)``: with n rows, at least j / parts of n lie strictly below a value exactly
    if that value is greater than the j-th cut. Nulls are left out.

    No window ever holds all rows: each column's values are counted first, then dealt into
    about ``ranges`` ranges of neighbouring values. The totals of the ranges tell how many rows
    lie before each, and values are ranked within their range only.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("decimal(38,2)").alias("value"))
        for c in columns])).alias("cell")).select("cell.*")
    counts = cells.where("value is not null").groupBy("name", "value").agg(F.count("*").alias("n"))
    bounds = counts.groupBy("name").agg(F.array_distinct(F.percentile_approx(
        "value", [i / ranges for i in range(1, ranges)], 20 * ranges)).alias("bounds"))
    ranged = counts.join(bounds, "name").select(
        "name", "value", "n", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("range"))
    column = Window.partitionBy("name")
    before = (ranged.groupBy("name", "range").agg(F.sum("n").alias("in_range"))
              .select("name", "range", F.sum("in_range").over(column).alias("all"),
                      (F.sum("in_range").over(column.orderBy("range")) - F.col("in_range")).alias("before")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("name", "range").orderBy("value"))
    ranked = ranged.join(before, ["name", "range"]).select("name", "value", "all", upto.alias("upto"))
    return ranked.groupBy("name").agg(F.array(*[
        F.min(F.when(F.col("upto") * parts >= F.col("all") * j, F.col("value")))
        for j in range(1, parts)]).alias("cuts"))
