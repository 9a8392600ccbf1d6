"""Joining events that are close in both place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.geo import on_sphere, straight_km


def _touched(value: Column, below: float, above: float, width: float) -> Column:
    """Numbers of all slots of ``width`` that the span from below to above a value touches."""
    return F.sequence(F.floor((value - below) / width), F.floor((value + above) / width))


def earlier_nearby(events: DataFrame, radius_km: float, seconds: int, crowd: int = 10000) -> DataFrame:
    """For every event, how many others happened nearby in the time before it, and the last of them.

    ``events`` has ``id``, ``latitude``, ``longitude`` and ``time`` (whole seconds), none null.
    The result has ``id``, ``n_earlier`` and ``last_earlier``: the others at most ``radius_km``
    away and earlier by more than 0 and at most ``seconds``. Events at the same time don't count.

    Events meet in cubes of space and slots of time, in which each looks only where its radius
    reaches. Places are points on the globe in three dimensions, so no cell ends at a pole or at
    180 degrees. A cell with more than ``crowd`` events is dealt into blocks that are joined in
    separate tasks; the result does not depend on it.
    """
    reach = straight_km(radius_km)
    side, slot = 2 * reach, 2 * seconds
    axes = ["x", "y", "z"]
    placed = events.select("id", "time", *[c.alias(a) for c, a in zip(on_sphere("latitude", "longitude"), axes)])
    own = F.struct(*[F.floor(F.col(a) / side).alias(a) for a in axes], F.floor(F.col("time") / slot).alias("t"))
    there = placed.select(own.alias("cell"), *[F.col(c).alias(f"{c}_b") for c in ("id", "time", *axes)])

    margin = reach * (1 + 1e-9) + 1e-6  # rounding must not hide a neighbour just across a border
    here = placed
    for a in axes:
        here = here.withColumn(f"cell_{a}", F.explode(_touched(F.col(a), margin, margin, side)))
    here = here.withColumn("cell_t", F.explode(_touched(F.col("time"), seconds, 0, slot)))
    here = here.select(F.struct(*[F.col(f"cell_{a}").alias(a) for a in axes],
                                F.col("cell_t").alias("t")).alias("cell"), "id", "time", *axes)

    crowded = (there.groupBy("cell").agg(F.ceil(F.count("*") / crowd).cast("int").alias("blocks"))
               .where("blocks > 1"))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = lambda id: F.pmod(F.xxhash64(id), F.coalesce("blocks", F.lit(1)))
    here = here.join(crowded, "cell", "left").withColumns({"p": dealt("id"), "q": every}).drop("blocks")
    there = there.join(crowded, "cell", "left").withColumns({"q": dealt("id_b"), "p": every}).drop("blocks")

    apart = sum((F.pow(F.col(a) - F.col(f"{a}_b"), 2) for a in axes), F.lit(0.0))
    earlier = F.col("time") - F.col("time_b")
    near = (here.join(there, ["cell", "p", "q"])
            .where((earlier > 0) & (earlier <= seconds) & (apart <= reach ** 2))
            .select("id", F.lit(1).alias("n"), F.col("time_b").alias("last")))
    none = events.select("id", F.lit(0).alias("n"), F.lit(None).cast("long").alias("last"))
    return near.union(none).groupBy("id").agg(F.sum("n").alias("n_earlier"), F.max("last").alias("last_earlier"))
