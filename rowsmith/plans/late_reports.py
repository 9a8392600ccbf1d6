"""Estimating how many incidents recent days will have once late reports are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import incident_timestamp


def arrivals(reports: DataFrame, until_batch: int) -> DataFrame:
    """Reports per incident day and batch of arrival, up to a batch; copies count once."""
    own = reports.where(F.col("arrival_batch") <= until_batch).select(
        "report_id", "arrival_batch", F.to_date(incident_timestamp("crime_date")).alias("incident_day"))
    return (own.where("incident_day is not null").dropDuplicates(["report_id"])
            .groupBy("incident_day", "arrival_batch").agg(F.count("*").alias("n")))


def expected_counts(reports: DataFrame, until_batch: int, batch_days: int = 5) -> DataFrame:
    """``n_reported`` and ``expected_total`` of every incident day reported up to a batch.

    Reports of a day arrive over several batches. How much a day's count still grows from one
    batch to the next is learned from the days that have already been through it, separately for
    each place of a day within its batch, as the last day of a batch has had the least time. A
    day's count is then multiplied by all growth ahead of it. Days before the first batch are
    known by their latest reports only; for these, the share that a usual day still lacks at
    that age is added.

    Reports are reduced to one row per day and batch first; all else works on those few rows.
    """
    cells = arrivals(reports, until_batch).withColumn("d", F.unix_date("incident_day"))
    # Incidents reach up to the end of the batch they arrive in; a wrong date in one batch must
    # not shift them all, so the batches vote.
    ends = cells.groupBy("arrival_batch").agg(
        (F.max("d") - F.col("arrival_batch") * batch_days).alias("start"))
    start = ends.agg(F.mode("start", deterministic=True)).scalar()
    own = F.ceil((F.col("d") - F.col("start")) / batch_days).cast("int")
    days = (cells.groupBy("incident_day", "d").agg(F.sum("n").alias("n_reported"))
            .withColumn("start", start).withColumn("own", own)
            .withColumn("place", F.col("start") + F.col("own") * batch_days - F.col("d")))

    grid = days.where(F.col("own").between(1, until_batch)).select(
        "incident_day", "place", "own", F.explode(F.sequence("own", F.lit(until_batch))).alias("arrival_batch"))
    day = Window.partitionBy("incident_day").orderBy("arrival_batch")
    counted = grid.join(cells.select("incident_day", "arrival_batch", "n"),
                        ["incident_day", "arrival_batch"], "left").select(
        "incident_day", "arrival_batch", "place", (F.col("arrival_batch") - F.col("own")).alias("age"),
        F.sum(F.coalesce("n", F.lit(0))).over(day).alias("upto"))
    later = counted.withColumn("next", F.lead("upto").over(day)).where("next is not null")
    growth = later.groupBy("place", "age").agg(
        F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.sum("next"), F.sum("upto")), F.lit(1.0))).alias("by"))
    ahead = Window.partitionBy("place").orderBy(F.desc("age"))
    factors = growth.select("place", "age", F.exp(F.sum(F.ln("by")).over(ahead)).alias("factor"))

    aged = days.withColumn("age", F.lit(until_batch) - F.col("own")).join(factors, ["place", "age"], "left")
    aged = aged.withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    usual = aged.where("own >= 1").agg(F.avg(F.col("n_reported") * F.col("factor"))).scalar()
    lacking = usual * (1 - 1 / F.col("factor"))
    return aged.select("incident_day", "n_reported", F.when(F.col("own") >= 1, F.col("n_reported") * F.col("factor"))
                       .otherwise(F.col("n_reported") + F.coalesce(lacking, F.lit(0.0))).alias("expected_total"))
