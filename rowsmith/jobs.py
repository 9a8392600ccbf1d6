"""File-to-file jobs: read the input tables, run a plan, write the result in its layout.

Every job takes the folder of input tables (or a :class:`rowsmith.tables.TextExports` for
raw text exports) and an output path. Writers refuse an existing
output unless ``overwrite`` is set. Jobs that publish a replacement table write it to a new
path in one Spark job commit, so the previous version stays intact until the caller
switches to the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith import sinks
from rowsmith.functions.text import plain_number
from rowsmith.plans import feeds, history, incidents, quotes, retail, sql_jobs
from rowsmith.schemas import CRIME_COLUMNS
from rowsmith.tables import read_input


def _t(spark: SparkSession, tables_dir, name: str) -> DataFrame:
    return read_input(spark, tables_dir, name)


def _name_order():
    return [F.asc("customer_lname"), F.asc("customer_fname"), F.asc("customer_id")]


def inactive_customers(spark: SparkSession, tables_dir: str, out: str, overwrite: bool = False,
                       use_sql: bool = False) -> None:
    """'last, first' lines of customers without orders, in name order, in exactly one text file."""
    c, o = _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "retail_orders")
    df = sql_jobs.inactive_customers_sql(spark, c, o) if use_sql else retail.inactive_customers(c, o)
    sinks.write_delimited(df, out, ["line"], "", max_files=1, order_by=_name_order(), overwrite=overwrite)


def daily_revenue_per_product(spark: SparkSession, tables_dir: str, out: str,
                              overwrite: bool = False, max_files: int = 2) -> None:
    """Tab-separated day, revenue, name lines in at most ``max_files`` ordered text files."""
    df = retail.daily_revenue_per_product(_t(spark, tables_dir, "retail_orders"),
                                          _t(spark, tables_dir, "order_items"),
                                          _t(spark, tables_dir, "products"))
    order = [F.asc("order_day"), F.desc_nulls_last("revenue"), F.asc("product_name"), F.asc("product_id")]
    sinks.write_delimited(df.withColumn("amount", plain_number("revenue")), out,
                          ["order_day", "amount", "product_name"], "\t",
                          max_files=max_files, order_by=order, overwrite=overwrite)


def _month_order():
    return [F.asc_nulls_first("crime_month"), F.desc("crime_count"), F.asc("crime_type")]


def monthly_count_by_type(spark: SparkSession, tables_dir: str, out: str, strict: bool = False,
                          overwrite: bool = False, max_files: int = 2) -> None:
    """Gzip TSV month, count, type lines in at most ``max_files`` ordered files.

    ``strict`` fails the job on the first incident date that does not parse.
    """
    df = incidents.monthly_count_by_type(_t(spark, tables_dir, "crimes"), strict=strict)
    sinks.write_gzip_tsv(df, out, ["crime_month", "crime_count", "crime_type"],
                         max_files=max_files, order_by=_month_order(), overwrite=overwrite)


def monthly_count_by_type_sql(spark: SparkSession, tables_dir: str, out: str,
                              overwrite: bool = False) -> None:
    """The SQL form of the monthly counts, as exactly one gzip TSV file."""
    df = sql_jobs.monthly_count_by_type_sql(spark, _t(spark, tables_dir, "crimes"))
    sinks.write_gzip_tsv(df, out, ["crime_month", "crime_count", "crime_type"],
                         max_files=1, order_by=_month_order(), overwrite=overwrite)


def top_types_by_location_prefix(spark: SparkSession, tables_dir: str, out: str,
                                 prefix: str = "RESIDENCE", k: int = 3, overwrite: bool = False) -> None:
    """JSON lines with keys 'Crime Type' and 'Number of Incidents'."""
    df = incidents.top_types_by_location_prefix(_t(spark, tables_dir, "crimes"), prefix, k)
    renamed = df.select(F.col("crime_type").alias("Crime Type"),
                        F.col("num_incidents").alias("Number of Incidents"))
    sinks.write_json(renamed, out, max_files=1,
                     order_by=[F.desc("Number of Incidents"), F.asc("Crime Type")], overwrite=overwrite)


def top_types_by_location_sql(spark: SparkSession, tables_dir: str, out: str,
                              location: str = "RESIDENCE", k: int = 3, overwrite: bool = False) -> None:
    """The rows serialised as JSON text lines in one text file."""
    df = sql_jobs.top_types_by_location_sql(spark, _t(spark, tables_dir, "crimes"), location, k)
    sinks.write_json_text(df, out, max_files=1,
                          order_by=[F.desc("number_of_incident"), F.asc("crime_type")], overwrite=overwrite)


def ticker_csv_to_parquet(spark: SparkSession, lines: DataFrame, out: str, strict: bool = True,
                          overwrite: bool = False, max_files: int = 1) -> None:
    """Typed quote rows as Parquet (one file by default); strict mode fails on a malformed line."""
    df = quotes.quotes_strict(lines) if strict else quotes.quotes_lenient(lines)
    sinks.write_parquet(df, out, max_files=max_files, overwrite=overwrite)


def ticker_quarantine(spark: SparkSession, lines: DataFrame, good_out: str, quarantine_out: str,
                      overwrite: bool = False) -> None:
    checked = quotes.quotes_checked(lines).persist()
    try:
        good = checked.where(F.col("reason").isNull()).drop("reason", "value")
        bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_number", "value", "reason")
        sinks.write_parquet(good, good_out, overwrite=overwrite)
        sinks.write_parquet(bad, quarantine_out, overwrite=overwrite)
    finally:
        checked.unpersist()


def crime_feed_ingest(spark: SparkSession, lines: DataFrame, good_out: str, quarantine_out: str,
                      overwrite: bool = False) -> None:
    """Typed incident rows as Parquet and bad lines (with reason) as a quarantine table."""
    parsed = feeds.parse_feed_lines(lines).persist()
    try:
        sinks.write_parquet(feeds.good_rows(parsed), good_out, overwrite=overwrite)
        sinks.write_parquet(feeds.quarantine(parsed), quarantine_out, overwrite=overwrite)
    finally:
        parsed.unpersist()


def crime_feed_upsert(spark: SparkSession, table: DataFrame, lines: DataFrame, new_table_out: str,
                      quarantine_out: str, overwrite: bool = False) -> None:
    """Write the merged incident table to a new path in one job commit, plus the quarantine.

    The input table is never modified. With ``overwrite`` the job can run again with the same
    arguments and leaves the same two tables.
    """
    parsed = feeds.parse_feed_lines(lines).persist()
    try:
        sinks.write_parquet(feeds.quarantine(parsed), quarantine_out, overwrite=overwrite)
        sinks.write_parquet(feeds.upsert(table, feeds.good_rows(parsed)), new_table_out,
                            overwrite=overwrite)
    finally:
        parsed.unpersist()


def crime_record_history(rows: DataFrame, lines: DataFrame, out: str, quarantine_out: str,
                         overwrite: bool = False) -> None:
    """Write every version of every incident record with its period, plus the quarantine.

    ``rows`` is the incident table, or a history that this job wrote before; feeding the same
    lines to it again gives the same history.
    """
    known = rows if "valid_from" in rows.columns else history.table_versions(rows)
    parsed = feeds.parse_feed_lines(lines)
    sinks.write_parquet(feeds.quarantine(parsed), quarantine_out, overwrite=overwrite)
    sinks.write_parquet(history.record_history(known, feeds.good_rows(parsed)), out, overwrite=overwrite)


def crime_json_export(spark: SparkSession, tables_dir: str, out: str, overwrite: bool = False) -> None:
    current = incidents.current_records(_t(spark, tables_dir, "crimes"))
    sinks.write_lines(incidents.json_export(current).select(F.col("json").alias("value")), out,
                      overwrite=overwrite)


def crime_parquet_by_year(spark: SparkSession, tables_dir: str, out: str, overwrite: bool = False) -> None:
    """Current records as Parquet partitioned by year, one folder per year value.

    With ``overwrite`` a rerun replaces the whole dataset rather than appending to it.
    """
    current = incidents.current_records(_t(spark, tables_dir, "crimes"))
    # Range-partition on (year, id): each task writes to one or two year folders, and a year
    # holding a large share of the rows is spread over several tasks instead of one.
    arranged = current.repartitionByRange("year", "id").select(*CRIME_COLUMNS)
    sinks.write_parquet(arranged, out, partition_by=["year"], overwrite=overwrite)


def retail_orders_validate(spark: SparkSession, tables_dir: str, valid_out: str, quarantine_out: str,
                           overwrite: bool = False) -> None:
    """Valid orders (one row per id) as a table; rows of failing ids with their reason as another."""
    orders = _t(spark, tables_dir, "retail_orders")
    checked = retail.validate_orders(orders, _t(spark, tables_dir, "customers"))
    valid = checked.where(F.col("reason").isNull()).select(
        "order_id", "order_date", "order_customer_id", "order_status")
    failing = checked.where(F.col("reason").isNotNull()).select("order_id", "reason")
    sinks.write_parquet(valid, valid_out, overwrite=overwrite)
    sinks.write_parquet(orders.join(failing, "order_id"), quarantine_out, overwrite=overwrite)


def order_items_validate(spark: SparkSession, tables_dir: str, valid_out: str, quarantine_out: str,
                         overwrite: bool = False) -> None:
    items = _t(spark, tables_dir, "order_items")
    checked = retail.validate_order_items(items, _t(spark, tables_dir, "retail_orders"),
                                          _t(spark, tables_dir, "products"))
    valid = checked.where(F.col("reason").isNull()).drop("n_rows", "n_versions", "reason")
    failing = checked.where(F.col("reason").isNotNull()).select("order_item_id", "reason")
    sinks.write_parquet(valid, valid_out, overwrite=overwrite)
    sinks.write_parquet(items.join(failing, "order_item_id"), quarantine_out, overwrite=overwrite)
