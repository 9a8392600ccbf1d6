"""Product recommendations from what customers bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.operators.relational import top_k_per_group
from rowsmith.plans.baskets import association_rules
from rowsmith.session import ensure_checkpoint_dir


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame, before: str) -> DataFrame:
    """Distinct (customer_id, product_id) bought before a day; only products of the catalogue."""
    own = orders.where(F.col("order_date") < F.lit(before).cast("timestamp_ntz")).select(
        "order_id", F.col("order_customer_id").alias("customer_id")).distinct()
    lines = items.select(F.col("order_item_order_id").alias("order_id"),
                         F.col("order_item_product_id").alias("product_id")).distinct()
    known = products.select("product_id")
    return lines.join(own, "order_id").join(known, "product_id", "left_semi").select(
        "customer_id", "product_id").distinct()


def _neighbours(orders: DataFrame, items: DataFrame, before: str, k: int) -> DataFrame:
    """For each product, the ``k`` others that its orders hold far more often than all orders do.

    Pairs count only if they are five standard deviations above what chance would give, so
    products bought independently of each other have no neighbours.
    """
    past = orders.where(F.col("order_date") < F.lit(before).cast("timestamp_ntz")).select(
        F.col("order_id").alias("order_item_order_id"))
    rules = association_rules(items.join(past, "order_item_order_id", "left_semi"),
                              min_support=0.0002, min_confidence=0.0)
    chance = F.col("n_both") / F.col("lift")
    sure = rules.where(F.col("n_both") > chance + 5 * F.sqrt(chance + 1))
    return top_k_per_group(sure, ["antecedent"], [F.desc("lift"), F.asc("consequent")], k).select(
        F.col("antecedent").alias("product_id"), F.col("consequent").alias("near"), "lift")


def recommend(orders: DataFrame, items: DataFrame, products: DataFrame, before: str,
              k: int = 10, neighbours: int = 20) -> DataFrame:
    """The ``k`` products of the catalogue that each past customer is likeliest to buy next.

    A product's score is the share of customers who have bought it, times the greatest lift
    that any of the customer's own products gives it. Only two kinds of products can be among
    the best: neighbours of what the customer bought, and the most popular products they lack.
    So only these are scored, never every customer with every product. Customers who have
    nearly everything get fewer. Ties go to the smaller ``product_id``.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    bought = purchases(orders, items, products, before).checkpoint()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popular = F.row_number().over(Window.orderBy(F.desc("buyers"), F.asc("product_id")))
    # One row per product of the catalogue, in one task.
    catalogue = (products.select("product_id").distinct().join(buyers, "product_id", "left")
                 .select("product_id", F.coalesce("buyers", F.lit(0)).alias("buyers"))
                 .withColumn("place", popular).checkpoint())

    own = bought.join(catalogue, "product_id").groupBy("customer_id").agg(F.collect_list("place").alias("places"))
    upto = F.least(F.size("places") + k, F.lit(catalogue.count()))
    lacking = F.slice(F.array_except(F.sequence(F.lit(1), upto), "places"), 1, k)
    common = (own.select("customer_id", F.explode(lacking).alias("place")).join(catalogue, "place")
              .select("customer_id", "product_id", F.lit(1.0).alias("lift")))
    near = (bought.join(_neighbours(orders, items, before, neighbours), "product_id")
            .select("customer_id", F.col("near").alias("product_id"), "lift")
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(bought, ["customer_id", "product_id"], "left_anti")
            .select("customer_id", "product_id", "lift"))
    scored = (common.union(near).groupBy("customer_id", "product_id").agg(F.max("lift").alias("lift"))
              .join(catalogue, "product_id").withColumn("score", F.col("lift") * F.col("buyers")))
    return top_k_per_group(scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], k).select(
        "customer_id", "rank", "product_id")
