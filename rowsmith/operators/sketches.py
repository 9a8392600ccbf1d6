"""Approximate aggregates that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: Sequence[str], value_col: str, name: str,
                    log_entries: int = 14) -> DataFrame:
    """Distinct non-null values of ``value_col`` per group from one theta sketch each.

    A sketch keeps up to 2^``log_entries`` hashes. Groups with fewer distinct values are counted
    exactly, the others within about one percent. Sketches are merged map-side.
    """
    sketch = F.theta_sketch_agg(value_col, log_entries)
    return df.groupBy(*group_cols).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, col: str, support: float, name: str = "est_count") -> DataFrame:
    """Values of ``col`` holding at least a ``support`` share of all rows, with their counts.

    Counting is a single aggregation with map-side combining, so each task ships one row per
    distinct value; the total row count is the sum of those per-value counts, evaluated as
    a scalar subquery over the same aggregate. Null is treated as its own value.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    total = counts.select(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(support) * total)
