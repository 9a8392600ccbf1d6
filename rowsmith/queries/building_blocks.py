"""Queries that each exercise one building block of the library over the given tables.

They are small jobs in their own right (a projection of customers, earned order rows, a
round trip through a writer) and keep every reader, writer, operator and expression under
test at scale, each next to a SQL statement of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith import sinks, sources
from rowsmith.functions import dates, text
from rowsmith.functions.csvline import parse_double, parse_long, plain_fields
from rowsmith.operators import relational as rel
from rowsmith.plans import feeds, incidents, quotes, retail
from rowsmith.schemas import CRIMES
from rowsmith.session import scratch_path
from rowsmith.tables import read_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Readers that take the tables as they are

def lines_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident export lines typed by position under the 22-column schema, leniently."""
    lines = _t(spark, tables_dir, "crime_feed_lines").withColumn(
        "value", F.regexp_replace("value", "\r$", ""))
    lines = lines.where((F.col("value") != "") & (F.col("value") != F.lit(feeds.CRIME_HEADER)))
    return sources.lines_to_table(lines, CRIMES, quoted=True, keep=("file_name", "line_number"))


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per customer state, as SQL over two registered views."""
    return sources.sql_over_views(
        spark,
        "SELECT c.customer_state, count(1) AS n_order_rows "
        "FROM orders o JOIN customers c ON c.customer_id = o.order_customer_id "
        "GROUP BY c.customer_state",
        customers=_t(spark, tables_dir, "customers"), orders=_t(spark, tables_dir, "retail_orders"))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table read through the Parquet reader."""
    return sources.scan_parquet(spark, table_path(tables_dir, "crimes"))


# Writers, each followed by reading its output back

def sink_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive-customer lines written as one text file, read back."""
    df = retail.inactive_customers(_t(spark, tables_dir, "customers"), _t(spark, tables_dir, "retail_orders"))
    target = scratch_path(spark, "sink-text")
    sinks.write_delimited(df, target, ["customer_lname", "customer_fname"], ", ", max_files=1,
                          order_by=[F.asc("customer_lname"), F.asc("customer_fname"), F.asc("customer_id")])
    return sources.scan_text(spark, target)


def sink_gzip_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts written as gzip TSV (at most two files), read back."""
    df = incidents.monthly_count_by_type(_t(spark, tables_dir, "crimes"))
    target = scratch_path(spark, "sink-tsv")
    sinks.write_gzip_tsv(df, target, ["crime_month", "crime_count", "crime_type"], max_files=2,
                         order_by=[F.asc_nulls_first("crime_month"), F.desc("crime_count"), F.asc("crime_type")])
    return sources.scan_text(spark, target)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient quote rows written as Parquet, read back."""
    target = scratch_path(spark, "sink-parquet")
    sinks.write_parquet(quotes.quotes_lenient(_t(spark, tables_dir, "ticker_lines")), target)
    return sources.scan_parquet(spark, target)


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top residence types written as JSON lines with spaced keys, read back."""
    top = incidents.top_types_by_location_prefix(_t(spark, tables_dir, "crimes"))
    df = top.select(F.col("crime_type").alias("Crime Type"),
                    F.col("num_incidents").alias("Number of Incidents"))
    target = scratch_path(spark, "sink-json")
    sinks.write_json(df, target, max_files=1)
    return spark.read.schema("`Crime Type` string, `Number of Incidents` bigint").json(target)


def sink_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows serialised as JSON strings in one text file, read back as text."""
    from rowsmith.plans import sql_jobs
    df = sql_jobs.top_types_by_location_sql(spark, _t(spark, tables_dir, "crimes"))
    target = scratch_path(spark, "sink-json-text")
    sinks.write_json_text(df, target, max_files=1)
    return sources.scan_text(spark, target)


def sink_bounded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product revenue written ordered into at most two files; lines with their file."""
    df = retail.daily_revenue_per_product(_t(spark, tables_dir, "retail_orders"),
                                          _t(spark, tables_dir, "order_items"),
                                          _t(spark, tables_dir, "products"))
    target = scratch_path(spark, "sink-bounded")
    order = [F.asc("order_day"), F.desc_nulls_last("revenue"), F.asc("product_name"), F.asc("product_id")]
    sinks.write_delimited(df, target, ["order_day", "revenue", "product_name"], "\t",
                          max_files=2, order_by=order)
    return (sources.scan_text(spark, target)
            .select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int").alias("part"), "value"))


# Projections and filters

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids and names."""
    return rel.project_columns(_t(spark, tables_dir, "customers"),
                               ["customer_id", "customer_lname", "customer_fname"])


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident id, type and location under new names."""
    crimes = _t(spark, tables_dir, "crimes").select("id", "crime_type", "location_desc")
    return rel.rename_columns(crimes, ["incident_id", "primary_type", "location_description"])


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows whose status is exactly COMPLETE or CLOSED."""
    return rel.filter_in(_t(spark, tables_dir, "retail_orders"), "order_status", retail.EARNED_STATUSES)


def filter_is_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents without a ward."""
    return rel.filter_is_null(_t(spark, tables_dir, "crimes"), "ward").select("id", "ward", "community_area")


def filter_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose location description is LIKE 'RESIDENCE%'."""
    return rel.filter_like(_t(spark, tables_dir, "crimes"), "location_desc", "RESIDENCE%").select(
        "id", "location_desc")


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose location description equals RESIDENCE."""
    return rel.filter_equals(_t(spark, tables_dir, "crimes"), "location_desc", "RESIDENCE").select(
        "id", "crime_type")


# Joins

def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with their order rows."""
    items = _t(spark, tables_dir, "order_items").select(
        F.col("order_item_order_id").alias("order_id"), "order_item_id", "order_item_product_id")
    orders = _t(spark, tables_dir, "retail_orders").select("order_id", "order_date", "order_status")
    return rel.join_inner(items, orders, "order_id")


def join_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with their product names."""
    items = _t(spark, tables_dir, "order_items").select(
        "order_item_id", F.col("order_item_product_id").alias("product_id"))
    return rel.join_lookup(items, _t(spark, tables_dir, "products"), "product_id", ["product_name"])


def join_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer once per order, or once with a null order."""
    customers = _t(spark, tables_dir, "customers").select("customer_id", "customer_lname")
    orders = _t(spark, tables_dir, "retail_orders").select(
        F.col("order_customer_id").alias("customer_id"), "order_id")
    return rel.join_left_outer(customers, orders, "customer_id")


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without any order."""
    customers = _t(spark, tables_dir, "customers").select("customer_id", "customer_lname", "customer_fname")
    orders = _t(spark, tables_dir, "retail_orders").select(F.col("order_customer_id").alias("customer_id"))
    return rel.join_anti(customers, orders, "customer_id")


# Aggregations

def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned revenue per day and product id."""
    pairs = retail.earned_pairs(_t(spark, tables_dir, "retail_orders"), _t(spark, tables_dir, "order_items"))
    return rel.agg_sum(pairs, [F.to_date("order_date").alias("order_day"),
                               F.col("order_item_product_id").alias("product_id")],
                       "order_item_subtotal", "revenue")


def agg_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows per type."""
    crimes = _t(spark, tables_dir, "crimes")
    return rel.agg_count_rows(crimes, [text.type_key("crime_type").alias("crime_type")], "n_incidents")


def agg_count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null arrest flags per district."""
    return rel.agg_count_column(_t(spark, tables_dir, "crimes"), ["district"], "arrest", "n_known_arrest")


def agg_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per month key and status."""
    orders = _t(spark, tables_dir, "retail_orders")
    return rel.agg_by_expression(orders, [dates.month_key("order_date").alias("order_month"),
                                          F.col("order_status")],
                                 [F.count(F.lit(1)).alias("n_rows")])


def agg_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the order items."""
    return rel.agg_count_all(_t(spark, tables_dir, "order_items"))


# Sorts and limits

def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sorted by last name, first name and id."""
    customers = _t(spark, tables_dir, "customers").select("customer_lname", "customer_fname", "customer_id")
    return rel.sort_ascending(customers, ["customer_lname", "customer_fname", "customer_id"])


def sort_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by category ascending, then price descending."""
    products = _t(spark, tables_dir, "products").select("product_category_id", "product_price", "product_id")
    return rel.sort_mixed(products, [F.asc("product_category_id"), F.desc("product_price"), F.asc("product_id")])


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most expensive products."""
    products = _t(spark, tables_dir, "products").select("product_id", "product_name", "product_price")
    return rel.top_k(products, [F.desc("product_price"), F.asc("product_id")], 10)


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten (id, case number) pairs in id order."""
    crimes = _t(spark, tables_dir, "crimes").select("id", "case_number").distinct()
    return rel.limit_rows(crimes, 10, [F.asc("id"), F.asc("case_number")])


# Scalar expressions

def split_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date part and year-and-time part of incident dates."""
    crimes = _t(spark, tables_dir, "crimes")
    return crimes.select("id", text.split_field("crime_date", " ", 0).alias("date_text"),
                         text.split_field("crime_date", "/", 2).alias("year_and_time"))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close price and volume of quote lines, cast leniently."""
    lines = _t(spark, tables_dir, "ticker_lines")
    f = plain_fields("value")
    return lines.select("file_name", "line_number", parse_double(F.get(f, 5)).alias("closeprice"),
                        parse_long(F.get(f, 6)).alias("volume"))


def substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month digits of incident dates."""
    return _t(spark, tables_dir, "crimes").select("id", text.substring("crime_date", 1, 2).alias("month_text"))


def concat_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer full names."""
    customers = _t(spark, tables_dir, "customers")
    return customers.select("customer_id", text.concat_strings("customer_fname", F.lit(" "),
                                                               "customer_lname").alias("full_name"))


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """yyyyMM of incident dates."""
    return _t(spark, tables_dir, "crimes").select("id", "crime_date",
                                                  dates.incident_month("crime_date").alias("crime_month"))


def round_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average catalogue price per category, rounded to cents."""
    products = _t(spark, tables_dir, "products")
    return (products.groupBy("product_category_id")
            .agg(F.round(F.avg("product_price"), 2).cast("double").alias("avg_price")))


def format_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows as tab-separated lines, nulls as empty fields."""
    orders = _t(spark, tables_dir, "retail_orders")
    return orders.select(text.format_line(["order_id", "order_date", "order_customer_id", "order_status"],
                                          "\t").alias("line"))


# The same results in plain SQL over views named after the tables.

def _typed_feed_sql() -> str:
    from rowsmith.queries.feeds import FEED_PARSE_SQL
    return f"SELECT * EXCLUDE (value, reason) FROM ({FEED_PARSE_SQL})"


LINES_TO_TABLE_SQL = _typed_feed_sql()

SQL_OVER_VIEWS_SQL = """
SELECT c.customer_state, COUNT(*) AS n_order_rows
FROM retail_orders o JOIN customers c ON c.customer_id = o.order_customer_id GROUP BY 1
"""

SCAN_PARQUET_SQL = "SELECT * FROM crimes"

SINK_TEXT_SQL = """
SELECT c.customer_lname || ', ' || c.customer_fname AS value FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = c.customer_id)
"""


def _monthly_tsv_sql() -> str:
    from rowsmith.queries.incidents import MONTHLY_COUNT_BY_TYPE_SQL
    return (f"SELECT COALESCE(CAST(crime_month AS VARCHAR), '') || chr(9) || CAST(crime_count AS VARCHAR)"
            f" || chr(9) || crime_type AS value FROM ({MONTHLY_COUNT_BY_TYPE_SQL})")


SINK_GZIP_TSV_SQL = _monthly_tsv_sql()


def _quotes_sql() -> str:
    from rowsmith.queries.quotes import TICKER_CSV_TO_PARQUET_SQL
    return TICKER_CSV_TO_PARQUET_SQL


SINK_PARQUET_SQL = _quotes_sql()

SINK_JSON_SQL = """
SELECT COALESCE(crime_type, '') AS "Crime Type", COUNT(*) AS "Number of Incidents"
FROM crimes WHERE starts_with(location_desc, 'RESIDENCE')
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
"""

SINK_JSON_TEXT_SQL = """
SELECT CAST(json_object('crime_type', crime_type, 'number_of_incident', n) AS VARCHAR) AS value FROM (
  SELECT COALESCE(crime_type, '') AS crime_type, COUNT(*) AS n FROM crimes
  WHERE location_desc = 'RESIDENCE' GROUP BY 1 ORDER BY n DESC, crime_type LIMIT 3)
"""

PROJECT_COLUMNS_SQL = "SELECT customer_id, customer_lname, customer_fname FROM customers"

RENAME_COLUMNS_SQL = ("SELECT id AS incident_id, crime_type AS primary_type, "
                      "location_desc AS location_description FROM crimes")

FILTER_IN_SQL = "SELECT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')"

FILTER_IS_NULL_SQL = "SELECT id, ward, community_area FROM crimes WHERE ward IS NULL"

FILTER_LIKE_SQL = "SELECT id, location_desc FROM crimes WHERE location_desc LIKE 'RESIDENCE%'"

FILTER_EQUALS_SQL = "SELECT id, crime_type FROM crimes WHERE location_desc = 'RESIDENCE'"

JOIN_INNER_SQL = """
SELECT i.order_item_order_id AS order_id, i.order_item_id, i.order_item_product_id, o.order_date, o.order_status
FROM order_items i JOIN retail_orders o ON o.order_id = i.order_item_order_id
"""

JOIN_LOOKUP_SQL = """
SELECT i.order_item_product_id AS product_id, i.order_item_id, p.product_name
FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
"""

JOIN_LEFT_OUTER_SQL = """
SELECT c.customer_id, c.customer_lname, o.order_id
FROM customers c LEFT JOIN retail_orders o ON o.order_customer_id = c.customer_id
"""

JOIN_ANTI_SQL = """
SELECT customer_id, customer_lname, customer_fname FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = c.customer_id)
"""

AGG_SUM_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_day, i.order_item_product_id AS product_id,
       SUM(i.order_item_subtotal) AS revenue
FROM order_items i JOIN retail_orders o ON o.order_id = i.order_item_order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL GROUP BY 1, 2
"""

AGG_COUNT_ROWS_SQL = "SELECT COALESCE(crime_type, '') AS crime_type, COUNT(*) AS n_incidents FROM crimes GROUP BY 1"

AGG_COUNT_COLUMN_SQL = "SELECT district, COUNT(arrest) AS n_known_arrest FROM crimes GROUP BY 1"

AGG_BY_EXPRESSION_SQL = """
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month, order_status,
       COUNT(*) AS n_rows FROM retail_orders GROUP BY 1, 2
"""

AGG_COUNT_ALL_SQL = "SELECT COUNT(*) AS n_rows FROM order_items"

SORT_ASCENDING_SQL = ("SELECT customer_lname, customer_fname, customer_id FROM customers "
                      "ORDER BY customer_lname, customer_fname, customer_id")

SORT_MIXED_SQL = ("SELECT product_category_id, product_price, product_id FROM products "
                  "ORDER BY product_category_id, product_price DESC, product_id")

TOP_K_SQL = ("SELECT product_id, product_name, product_price FROM products "
             "ORDER BY product_price DESC, product_id LIMIT 10")

LIMIT_ROWS_SQL = "SELECT DISTINCT id, case_number FROM crimes ORDER BY id, case_number LIMIT 10"

SPLIT_FIELD_SQL = """
SELECT id, COALESCE(split_part(crime_date, ' ', 1), '') AS date_text,
       COALESCE(split_part(crime_date, '/', 3), '') AS year_and_time FROM crimes
"""

CAST_COLUMNS_SQL = """
SELECT file_name, line_number, closeprice, volume FROM (
  SELECT *, CASE WHEN regexp_full_match(f[6], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS closeprice,
            CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS volume
  FROM (SELECT file_name, line_number, string_split(value, ',') AS f FROM ticker_lines))
"""

SUBSTRING_SQL = "SELECT id, substr(crime_date, 1, 2) AS month_text FROM crimes"

CONCAT_STRINGS_SQL = "SELECT customer_id, customer_fname || ' ' || customer_lname AS full_name FROM customers"

MONTH_KEY_SQL = """
SELECT id, crime_date,
       CAST(year(try_strptime(crime_date, '%m/%d/%Y %I:%M:%S %p')) * 100
            + month(try_strptime(crime_date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS crime_month
FROM crimes
"""

ROUND_VALUE_SQL = """
SELECT product_category_id, CAST(ROUND(AVG(product_price), 2) AS DOUBLE) AS avg_price
FROM products GROUP BY 1
"""

FORMAT_LINE_SQL = """
SELECT CAST(order_id AS VARCHAR) || chr(9) || COALESCE(strftime(order_date, '%Y-%m-%d %H:%M:%S'), '')
       || chr(9) || COALESCE(CAST(order_customer_id AS VARCHAR), '') || chr(9) || COALESCE(order_status, '') AS line
FROM retail_orders
"""

