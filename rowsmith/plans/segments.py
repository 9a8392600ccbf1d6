"""Customer segments by recency, frequency and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.quantiles import exact_cuts
from rowsmith.plans.retail import MONEY, earned_orders


def buying_customers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Last order day, number of orders and revenue of every customer with an earned order.

    Repeated order rows count their items again, as in all revenue reports. Items are summed per
    order before the join, so it moves one row per order, and the guest account's orders are
    combined before they are shuffled by customer.
    """
    per_order = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sum("order_item_subtotal").alias("items"))
    rows = (earned_orders(orders).groupBy("order_id", F.col("order_customer_id").alias("customer_id"))
            .agg(F.count("*").alias("times"), F.max(F.to_date("order_date")).alias("day")))
    # One row per order and customer, so counting rows counts a customer's distinct orders.
    return (rows.join(per_order, "order_id", "left").groupBy("customer_id")
            .agg(F.max("day").alias("last_order_day"), F.count("*").alias("n_orders"),
                 F.coalesce(F.sum(F.col("items") * F.col("times").cast("decimal(10,0)")), F.lit(0))
                 .cast(MONEY).alias("revenue")))


def rfm_segments(orders: DataFrame, items: DataFrame, parts: int = 5) -> DataFrame:
    """Score every buying customer from 1 to ``parts`` by recency, orders and revenue.

    A score is 1 plus how many of the ``parts - 1`` exact cuts lie below the value, so equal
    values get equal scores. Customers are never sorted as a whole: the few cuts reach them as
    one scalar subquery.
    """
    customers = buying_customers(orders, items)
    measures = {"r_score": F.unix_date("last_order_day"), "f_score": F.col("n_orders"), "m_score": F.col("revenue")}
    cuts = exact_cuts(customers.select(*[c.alias(name) for name, c in measures.items()]), list(measures), parts)
    found = cuts.agg(F.map_from_entries(F.collect_list(F.struct("name", "cuts")))).scalar()
    below = lambda name, c: F.size(F.filter(F.col("found")[name], lambda cut: cut < c.cast("decimal(38,2)")))
    return customers.withColumn("found", found).select(
        *customers.columns, *[(1 + below(name, c)).cast("int").alias(name) for name, c in measures.items()])
