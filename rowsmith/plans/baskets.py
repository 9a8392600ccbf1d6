"""Market-basket jobs: products bought together in the same order.

A basket is the set of distinct products of one order id. Pair counting joins the basket
table with itself on the order id; the self-join is partitioned by order id, and an order
with an unusually large basket is split across tasks by adaptive skew-join handling rather
than landing in one task. Pairs are then counted with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.operators.relational import top_k


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order, product) rows."""
    return (items.select(F.col("order_item_order_id").alias("order_id"),
                         F.col("order_item_product_id").alias("product"))
            .distinct())


def _pair_counts(b: DataFrame) -> DataFrame:
    left = b.select("order_id", F.col("product").alias("product_a"))
    right = b.select("order_id", F.col("product").alias("product_b"))
    return (left.join(right, "order_id")
            .where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def _pair_count_floor(b: DataFrame, single: DataFrame, k: int) -> Column:
    """A count that the k-th most frequent pair is known to reach (1 if unknown).

    Pairs are counted exactly among the few most frequent products only; if k of them
    exist, the k-th best count among them is a lower bound for the true k-th best count.
    It is a scalar subquery of the main plan, so the basket shuffle is shared with it.
    """
    m = int(math.ceil((1 + math.sqrt(1 + 8 * k)) / 2)) * 2
    leaders = single.orderBy(F.desc("n_x"), F.asc("product")).limit(m).select("product")
    probe = _pair_counts(b.join(F.broadcast(leaders), "product", "left_semi"))
    kth = probe.orderBy(F.desc("n_orders")).limit(k).agg(
        F.when(F.count(F.lit(1)) == k, F.min("n_orders")).otherwise(F.lit(1)).alias("floor"))
    return kth.scalar()


def frequent_pairs(items: DataFrame, k: int = 100) -> DataFrame:
    """The k product pairs found together in most baskets, ties by (product_a, product_b).

    A pair can be bought together at most as often as its rarer product is bought, so once
    some k pairs are known to reach a count c, products bought fewer than c times cannot be
    in the answer and are dropped before the basket self-join. The result is exact.
    """
    b = baskets(items)
    single = b.groupBy("product").agg(F.count(F.lit(1)).alias("n_x"))
    floor = _pair_count_floor(b, single, k)
    candidates = single.where(F.col("n_x") >= floor).select("product")
    counts = _pair_counts(b.join(candidates, "product", "left_semi"))
    order = [F.desc("n_orders"), F.asc("product_a"), F.asc("product_b")]
    top = top_k(counts, order, k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "product_a", "product_b", "n_orders"))


def association_rules(items: DataFrame, min_support: float = 0.001,
                      min_confidence: float = 0.05) -> DataFrame:
    """Rules a -> b with support = n_both / N, confidence = n_both / n(a), lift = conf * N / n(b).

    A rule's support can reach ``min_support`` only if both products alone do, so products
    below it are removed before pairs are formed (the a-priori property); this is exact and
    shrinks the self-join to frequent products. Thresholds are compared as exact decimals.
    """
    b = baskets(items)
    n_baskets = b.select(F.count_distinct("order_id")).scalar()
    single = b.groupBy("product").agg(F.count(F.lit(1)).alias("n_x"))
    support = F.lit(min_support).cast("decimal(20,10)")
    confidence = F.lit(min_confidence).cast("decimal(20,10)")
    frequent = single.where(F.col("n_x") >= support * n_baskets)
    fb = b.join(frequent.select("product"), "product", "left_semi")
    pairs = _pair_counts(fb)
    both_ways = (pairs.select(F.col("product_a").alias("antecedent"),
                              F.col("product_b").alias("consequent"), F.col("n_orders").alias("n_both"))
                 .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                           F.col("product_a").alias("consequent"),
                                           F.col("n_orders").alias("n_both"))))
    na = single.select(F.col("product").alias("antecedent"), F.col("n_x").alias("n_a"))
    nb = single.select(F.col("product").alias("consequent"), F.col("n_x").alias("n_b"))
    rules = both_ways.join(na, "antecedent").join(nb, "consequent")
    n = n_baskets.cast("double")
    return (rules
            .where(F.col("n_both") >= support * n_baskets)
            .where(F.col("n_both") >= confidence * F.col("n_a"))
            .select("antecedent", "consequent", "n_both",
                    (F.col("n_both") / n).alias("support"),
                    (F.col("n_both") / F.col("n_a")).alias("confidence"),
                    (F.col("n_both") / F.col("n_a") * n / F.col("n_b")).alias("lift")))
