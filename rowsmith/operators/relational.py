"""Relational building blocks: projection, filters, joins, aggregation, sorting and top-k.

Most of these are a single DataFrame call; they exist so jobs read as a sequence of named
steps and so the choices that matter at scale (anti joins instead of outer join plus null
test, per-group limits that Spark can push below the shuffle, broadcast only for inputs of
known size) are made once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Projections and filters

def project_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    """Pick and reorder columns; duplicate rows are kept."""
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def filter_in(df: DataFrame, col, values: Iterable) -> DataFrame:
    """Case-sensitive membership; pushed to the Parquet scan as an ``In`` filter."""
    return df.where(_col(col).isin(list(values)))


def filter_is_null(df: DataFrame, col) -> DataFrame:
    return df.where(_col(col).isNull())


def filter_like(df: DataFrame, col, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE``; a trailing-wildcard pattern becomes a prefix test."""
    return df.where(_col(col).like(pattern))


def filter_equals(df: DataFrame, col, value) -> DataFrame:
    return df.where(_col(col) == F.lit(value))


# Joins

def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left_outer(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_anti(left: DataFrame, right_keys: DataFrame, on) -> DataFrame:
    """Left rows without a match.

    The right side is reduced to distinct keys first: the distinct is a partial (map-side)
    aggregate, so a hot key costs one row per map task, and its output is already
    partitioned on the join key so the join adds no second shuffle of that side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right_keys.select(*keys).distinct(), keys, "left_anti")


def join_semi(left: DataFrame, right_keys: DataFrame, on) -> DataFrame:
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right_keys.select(*keys).distinct(), keys, "left_semi")


def join_lookup(facts: DataFrame, dim: DataFrame, on, cols: Sequence[str] | None = None,
                how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Attach dimension attributes to facts.

    Set ``broadcast`` only for a dimension whose size is fixed (a catalogue tree of a few
    dozen rows). Otherwise Spark decides: the planner and adaptive execution broadcast the
    dimension when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    fall back to a shuffle join beyond it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if cols is not None:
        dim = dim.select(*keys, *[c for c in cols if c not in keys])
    if broadcast:
        dim = F.broadcast(dim)
    return facts.join(dim, keys, how)


# Aggregation

def agg_sum(df: DataFrame, keys: Sequence, value, name: str = "total") -> DataFrame:
    """Sum per composite key; Spark aggregates partially before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(_col(value)).alias(name))


def agg_count_rows(df: DataFrame, keys: Sequence, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def agg_count_column(df: DataFrame, keys: Sequence, col, name: str = "n") -> DataFrame:
    """Non-null values of a column per key."""
    return df.groupBy(*keys).agg(F.count(_col(col)).alias(name))


def agg_by_expression(df: DataFrame, exprs: Sequence[Column], aggs: Sequence[Column]) -> DataFrame:
    """Group on computed expressions (given aliases) together with plain columns."""
    return df.groupBy(*exprs).agg(*aggs)


def agg_count_all(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


# Sorting and limits

def sort_ascending(df: DataFrame, cols: Sequence) -> DataFrame:
    """Global sort; strings compare by code point (upper case before lower case)."""
    return df.orderBy(*[_col(c).asc() for c in cols])


def sort_mixed(df: DataFrame, sort_exprs: Sequence[Column]) -> DataFrame:
    """Global sort with per-key direction, e.g. ``[F.asc('day'), F.desc('revenue')]``."""
    return df.orderBy(*sort_exprs)


def top_k(df: DataFrame, order_exprs: Sequence[Column], k: int) -> DataFrame:
    """Global top k; sort followed by limit plans as a single ``TakeOrderedAndProject``."""
    return df.orderBy(*order_exprs).limit(k)


def limit_rows(df: DataFrame, n: int, order_exprs: Sequence[Column] | None = None) -> DataFrame:
    if order_exprs:
        df = df.orderBy(*order_exprs)
    return df.limit(n)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_exprs: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order_exprs``, numbered 1..k.

    Written as ``row_number() <= k`` so Spark inserts a per-group limit on the map side
    (``WindowGroupLimit``): each task forwards at most k rows per group to the shuffle, so
    a group holding a third of all rows still ships only k rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_exprs)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
