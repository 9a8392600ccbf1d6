"""Declared schemas of the input tables and of the records parsed from raw lines."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_fname", T.StringType()),
    T.StructField("customer_lname", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_password", T.StringType()),
    T.StructField("customer_street", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("customer_zipcode", T.StringType()),
])

RETAIL_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.DecimalType(18, 2)),
    T.StructField("order_item_product_price", T.DecimalType(18, 2)),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", T.DecimalType(18, 2)),
    T.StructField("product_image", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_department_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
])

# The 22 fields of an incident export, in file order.
CRIMES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("crime_date", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_desc", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.LongType()),
    T.StructField("y_coordinate", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

CRIME_COLUMNS = [f.name for f in CRIMES.fields]

# One row per line of a raw text file.
LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("value", T.StringType()),
])

# The seven fields of an end-of-day quote line, in file order.
QUOTES = T.StructType([
    T.StructField("stockticker", T.StringType()),
    T.StructField("transactiondate", T.StringType()),
    T.StructField("openprice", T.DoubleType()),
    T.StructField("highprice", T.DoubleType()),
    T.StructField("lowprice", T.DoubleType()),
    T.StructField("closeprice", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

# First reports of incidents, in the order in which they arrived.
INCIDENT_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("arrival_batch", T.IntegerType()),
    T.StructField("crime_date", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("district", T.StringType()),
])

# What users did and when; times are wall-clock times.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLES = {
    "customers": CUSTOMERS,
    "retail_orders": RETAIL_ORDERS,
    "order_items": ORDER_ITEMS,
    "partner_order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "crimes": CRIMES,
    "crime_feed_lines": LINES,
    "incident_reports": INCIDENT_REPORTS,
    "events": EVENTS,
    "ticker_lines": LINES,
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, e.g. for ``from_csv`` or a streaming reader."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
