"""Rule-based record checks with a single reason per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, or null when none does."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
