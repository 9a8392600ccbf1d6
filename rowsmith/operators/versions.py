"""Choosing the current version of a record among several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    Implemented as ``max_by`` over a struct, an aggregate that Spark evaluates partially
    before the shuffle, so repeated versions of a key collapse map-side and only one row
    per key per task crosses the network. Rows tied on the full order tuple must be
    identical for the result to be deterministic.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns]
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    ordering = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_row"))
    return picked.select(*keys, "_row.*").select(*cols)
