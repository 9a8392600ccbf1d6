"""Structured Streaming jobs that keep results current as input files land.

Sources are folders that new Parquet files land in (one file per arriving batch of rows).
Stateful aggregations keep their state in the query's checkpoint, so a stopped or crashed
job resumes from its last committed batch without losing or double-counting rows.

Results are published with ``foreachBatch``: each micro-batch writes its rows into a folder of
its own and, once that is complete, a line that says so. A batch cut off in the middle is
written again to another folder when the job restarts, and readers take one completed folder of
each batch, so a crash neither loses nor repeats rows, and nothing is ever deleted. The current
result of a keyed stream is the newest row per key over all batches
(:func:`read_keyed_snapshot`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions.dates import incident_instant, incident_month
from rowsmith.functions.text import type_key
from rowsmith.plans import feeds, quotes
from rowsmith.plans.retail import EARNED_STATUSES


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, sink, checkpoint_dir: str, output_mode: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def publish(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write a batch to a new folder and then record that it is complete."""
    attempt = f"a{uuid.uuid4().hex}"
    batch.write.parquet(f"{out_dir}/batch_id={batch_id}/attempt={attempt}")
    done = batch.sparkSession.range(1).select(F.lit(batch_id).cast("int").alias("batch_id"),
                                              F.lit(attempt).alias("attempt"))
    done.coalesce(1).write.mode("append").parquet(f"{out_dir}/_complete")


def _completed(spark: SparkSession, out_dir: str) -> DataFrame:
    """One completed folder of every batch; no rows before the first one."""
    from pyspark.errors import AnalysisException
    try:
        marks = spark.read.schema("batch_id int, attempt string").parquet(f"{out_dir}/_complete")
    except AnalysisException:
        return spark.createDataFrame([], "batch_id int, attempt string")
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all complete batches with their ``batch_id``."""
    return (spark.read.parquet(out_dir)
            .join(_completed(spark, out_dir), ["batch_id", "attempt"], "left_semi").drop("attempt"))


def start_keyed_updates(updates: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, publishing changed rows per batch."""
    return _start(updates, lambda batch, number: publish(batch, out_dir, number), checkpoint_dir,
                  "update", available_now, name)


def read_keyed_snapshot(spark: SparkSession, out_dir: str, keys: Sequence[str],
                        through_batch: int | None = None) -> DataFrame:
    """The current result of a keyed update stream: the latest published row of every key.

    Reads the newest compacted snapshot (if any) plus only the batch folders after it.
    ``through_batch`` stops at that batch, giving the result as it stood then.
    """
    from rowsmith.operators.versions import latest_per_key
    compacted = f"{out_dir}/_compacted"
    upto = _completed(spark, compacted).agg(F.max("batch_id")).first()[0]
    published = read_published(spark, out_dir)
    if through_batch is not None:
        published = published.where(F.col("batch_id") <= through_batch)
    if upto is not None:
        base = read_published(spark, compacted).where(F.col("batch_id") == upto)
        published = base.unionByName(published.where(F.col("batch_id") > upto))
    cols = [c for c in published.columns if c != "batch_id"]
    latest = latest_per_key(published, list(keys), [F.col("batch_id")], cols + ["batch_id"])
    return latest.select(*cols)


def compact_keyed_snapshot(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> int | None:
    """Write the current snapshot once, so later reads skip every batch folder before it.

    It is published below ``_compacted`` under the number of the last batch that it covers, and
    like a batch it counts only once complete. Returns that number.
    """
    last = _completed(spark, out_dir).agg(F.max("batch_id")).first()[0]
    done = _completed(spark, f"{out_dir}/_compacted").agg(F.max("batch_id")).first()[0]
    if last is not None and last != done:
        publish(read_keyed_snapshot(spark, out_dir, keys, through_batch=last),
                f"{out_dir}/_compacted", last)
    return last


# Incident streams

def monthly_counts_updates(crimes: DataFrame) -> DataFrame:
    """Running (month, type) counts of arriving incident rows; late rows count in their month."""
    return (crimes.groupBy(incident_month("crime_date").alias("crime_month"),
                           type_key("crime_type").alias("crime_type"))
            .agg(F.count(F.lit(1)).alias("crime_count"))
            .select("crime_month", "crime_count", "crime_type"))


def district_updates(crimes: DataFrame) -> DataFrame:
    """District and arrest flag of each incident's newest version, as versions arrive in any order."""
    newest = F.max_by(F.struct("district", "arrest"), incident_instant("updated_on"))
    return crimes.groupBy("id").agg(newest.alias("_row")).select("id", "_row.*")


def arrests_per_district(current: DataFrame) -> DataFrame:
    return (current.groupBy("district")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("arrest"), 1)).alias("n_arrests")))


def hourly_counts_with_watermark(crimes: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Incidents per event-time hour; a window closes ``lateness`` after the newest event seen,
    and rows arriving for a closed window are dropped. Wall-clock incident times are used
    as UTC instants, so no time-zone shift applies."""
    events = (crimes.select(incident_instant("crime_date").alias("event_time"))
              .where(F.col("event_time").isNotNull()))
    return (events.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n_incidents"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n_incidents"))


def start_appends(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append-mode output, such as closed windows, published once per batch."""
    return _start(stream, lambda batch, number: publish(batch, out_dir, number), checkpoint_dir,
                  "append", available_now, name)


def read_appended(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_published(spark, out_dir).drop("batch_id")


# Incident feed streams

def start_feed_ingest(lines: DataFrame, good_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Parse arriving export lines; write good rows and quarantined lines once per batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_feed_lines(batch).persist()
        try:
            publish(feeds.good_rows(parsed), good_dir, batch_id)
            publish(feeds.quarantine(parsed), quarantine_dir, batch_id)
        finally:
            parsed.unpersist()
    return _start(lines, sink, checkpoint_dir, "append", available_now, name)


def read_upserted(spark: SparkSession, table: DataFrame, good_dir: str) -> DataFrame:
    """The incident table with all feed rows that :func:`start_feed_ingest` has written so far.

    Only the feed goes through the stream; the table is merged when it is read.
    """
    return feeds.upsert(table, read_appended(spark, good_dir))


# Retail streams

def order_status_updates(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_rows"))


def order_revenue_updates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order id: its earned order rows (day with multiplicity) and its items' subtotal.

    Orders and items arrive as two streams in any order; both are folded into one keyed
    state per order id, so an item that arrives before its order is kept until the order
    shows up. State per order is the handful of rows recorded for it.
    """
    o = (orders.where(F.col("order_status").isin(list(EARNED_STATUSES)) & F.col("order_date").isNotNull())
         .select("order_id", F.to_date("order_date").alias("order_day"),
                 F.lit(None).cast("decimal(18,2)").alias("subtotal"), F.lit(1).alias("is_order")))
    i = items.select(F.col("order_item_order_id").alias("order_id"),
                     F.lit(None).cast("date").alias("order_day"),
                     F.col("order_item_subtotal").alias("subtotal"), F.lit(0).alias("is_order"))
    return (o.unionByName(i).groupBy("order_id")
            .agg(F.collect_list(F.when(F.col("is_order") == 1, F.col("order_day"))).alias("order_days"),
                 F.sum("subtotal").alias("items_subtotal")))


def daily_revenue_from_orders(per_order: DataFrame) -> DataFrame:
    """Roll the per-order state up to days: each earned order row counts its items once."""
    rows = per_order.select("order_id", F.explode("order_days").alias("order_day"), "items_subtotal")
    return (rows.groupBy("order_day")
            .agg(F.coalesce(F.sum("items_subtotal"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("n_orders")))


# Quote streams

def latest_close_updates(lines: DataFrame) -> DataFrame:
    """Latest trading day and its close per ticker; a later correction line for that day wins."""
    checked = quotes.quotes_checked(lines).where(F.col("reason").isNull())
    from rowsmith.functions.dates import quote_date
    dated = checked.withColumn("trade_date", quote_date("transactiondate")).where(F.col("trade_date").isNotNull())
    picked = F.max_by(F.struct("trade_date", "closeprice"),
                      F.struct("trade_date", "file_name", "line_number"))
    return (dated.groupBy("stockticker").agg(picked.alias("_q"))
            .select("stockticker", F.col("_q.trade_date").alias("last_trade_date"),
                    F.col("_q.closeprice").alias("last_close")))


# User sessions

SLOT = ["user_id", "day", "half_hour"]


def session_slots(events: DataFrame) -> DataFrame:
    """Per user and half hour: the first and last event and the ids of all of them.

    Two events in one half hour are always in the same session, so these slots are all that a
    session is made of, and even a user with a large share of all events is spread over many.
    A row that arrives again changes nothing. Rows without a user or time are left out.
    """
    half_hour = (F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)).cast("int")
    return (events.where("user_id is not null and ts is not null")
            .groupBy("user_id", F.to_date("ts").alias("day"), half_hour.alias("half_hour"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set("event_id").alias("ids")))


def sessions_of(slots: DataFrame) -> DataFrame:
    """Sessions from slots: neighbours at most 30 minutes apart belong together.

    A user has at most 48 slots a day, which bounds the window. Ids are counted after sessions
    are known, so a long session's ids never meet in one row.
    """
    user = Window.partitionBy("user_id").orderBy("first")
    apart = F.col("first") - F.lag("last").over(user) > F.expr("INTERVAL '30' MINUTE")
    begins = slots.withColumn("begins", F.when(F.coalesce(apart, F.lit(True)), F.col("first")))
    joined = begins.withColumn("session_start", F.last("begins", ignorenulls=True).over(user))
    ends = joined.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"))
    counts = (joined.select("user_id", "session_start", F.explode("ids").alias("event_id"))
              .groupBy("user_id", "session_start").agg(F.count_distinct("event_id").alias("n_events")))
    return ends.join(counts, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", F.coalesce("n_events", F.lit(0)).alias("n_events"))


def start_sessions(events: DataFrame, slots_dir: str, sessions_dir: str, checkpoint_dir: str,
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Group arriving events into sessions; late events extend or join them, however late.

    Every batch publishes the slots that it changed and then all sessions of their users.
    :func:`compact_keyed_snapshot` on the slots keeps each batch from reading all earlier ones.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish(batch, slots_dir, batch_id)
        users = read_published(spark, slots_dir).where(F.col("batch_id") == batch_id).select("user_id").distinct()
        slots = read_keyed_snapshot(spark, slots_dir, SLOT, through_batch=batch_id)
        publish(sessions_of(slots.join(users, "user_id", "left_semi")), sessions_dir, batch_id)
    return _start(session_slots(events), sink, checkpoint_dir, "update", available_now, name)


def read_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """Every user's sessions as last published; a user's newer sessions replace all older ones."""
    published = read_published(spark, sessions_dir)
    newest = published.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return published.join(newest, ["user_id", "batch_id"], "left_semi").drop("batch_id")
