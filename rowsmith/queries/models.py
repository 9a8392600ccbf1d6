"""Queries that learn from the tables: basket analysis, households and incident models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans import baskets, households, incidents, learning, recommend
from rowsmith.tables import read_table


def frequent_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred product pairs found together in most orders, ranked."""
    return baskets.frequent_pairs(read_table(spark, tables_dir, "order_items"))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules a -> b with support at least 0.1% and confidence at least 5%, with lift."""
    return baskets.association_rules(read_table(spark, tables_dir, "order_items"))


def customer_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household id (least member id) and size for every customer."""
    return households.customer_households(read_table(spark, tables_dir, "customers"))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer, learned from orders before July 2021."""
    tables = [read_table(spark, tables_dir, name) for name in ("retail_orders", "order_items", "products")]
    return recommend.recommend(*tables, before="2021-07-01")


def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return incidents.current_records(read_table(spark, tables_dir, "crimes"), columns)


def arrest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest probability for every record from 2018 on, learned from records up to 2017."""
    return learning.arrest_classifier(_current(
        spark, tables_dir, "year", "arrest", "crime_type", "iucr", "fbi_code", "location_desc",
        "district", "domestic"))


def crime_type_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted primary type for every labelled record from 2018 on, from its description."""
    return learning.type_from_description(
        _current(spark, tables_dir, "year", "description", "crime_type"))


def crime_hotspot_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight k-means centres of incident coordinates with the number of incidents in each."""
    return learning.hotspot_kmeans(_current(spark, tables_dir, "latitude", "longitude"))


# The same results in plain SQL over a view named ``order_items``.

BASKETS_SQL = """SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH b AS ({BASKETS_SQL}),
c AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS n_orders
      FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n_orders DESC, product_a, product_b) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, product_a, product_b, n_orders FROM r WHERE rank <= 100
"""

PRODUCT_ASSOCIATION_RULES_SQL = f"""
WITH b AS ({BASKETS_SQL}),
n AS (SELECT COUNT(DISTINCT o) AS n FROM b),
s AS (SELECT p, COUNT(*) AS nx FROM b GROUP BY p),
c AS (SELECT x.p AS a, y.p AS c, COUNT(*) AS n_both FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2)
SELECT c.a AS antecedent, c.c AS consequent, c.n_both,
       c.n_both / n.n AS support, c.n_both / sa.nx AS confidence,
       (c.n_both / sa.nx) * n.n / sb.nx AS lift
FROM c JOIN s sa ON sa.p = c.a JOIN s sb ON sb.p = c.c, n
WHERE c.n_both * 1000 >= n.n AND c.n_both * 20 >= sa.nx
"""
