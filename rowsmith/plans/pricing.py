"""Explaining prices that differ from the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one text becomes the other by a single slip of the hand: a character inserted,
    removed or replaced, or two neighbouring ones swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & swapped)


def explain_prices(items: DataFrame, products: DataFrame, min_lines: int = 3,
                   min_share: str = "0.05") -> DataFrame:
    """Why each order line's price differs from the catalogue; null where it doesn't.

    The first that holds: ``unknown_product``, ``no_price``, ``older_price`` (at least
    ``min_lines`` lines of the product and ``min_share`` of its priced lines charge the same),
    ``typing_error`` (one cent off, or one slip of the hand in the price as whole cents),
    ``markdown`` (cheaper) or ``unexplained``. Copies of an order line count once.

    The reason depends on the product and the price alone. So it is found once for each of
    these, after lines are counted by them, and then joined to the lines.
    """
    lines = items.select("order_item_id", F.col("order_item_product_id").alias("product_id"),
                         F.col("order_item_product_price").alias("charged_price")).dropDuplicates(["order_item_id"])
    prices = lines.groupBy("product_id", "charged_price").agg(F.count("*").alias("n"))
    priced = F.sum(F.when(F.col("charged_price").isNotNull(), F.col("n"))).over(Window.partitionBy("product_id"))
    catalogue = products.select("product_id", F.col("product_price").alias("catalogue_price"),
                                F.lit(True).alias("known"))
    cents = lambda c: (F.col(c) * 100).cast("decimal(20,0)").cast("string")
    charged, listed = F.col("charged_price"), F.col("catalogue_price")
    typed = (F.abs(charged - listed) == F.lit("0.01").cast("decimal(18,2)")) | one_slip_apart(
        cents("charged_price"), cents("catalogue_price"))
    usual = (F.col("n") >= min_lines) & (F.col("n") >= F.lit(min_share).cast("decimal(10,6)") * F.col("priced"))
    reason = (F.when(F.col("known").isNull(), "unknown_product").when(charged.isNull(), "no_price")
              .when(charged == listed, F.lit(None)).when(usual, "older_price").when(typed, "typing_error")
              .when(charged < listed, "markdown").otherwise("unexplained"))
    explained = prices.withColumn("priced", priced).join(catalogue, "product_id", "left").select(
        F.col("product_id").alias("p"), F.col("charged_price").alias("c"), "catalogue_price", reason.alias("reason"))
    same = (F.col("product_id") == F.col("p")) & F.col("charged_price").eqNullSafe(F.col("c"))
    return lines.join(explained, same).select(
        "order_item_id", "product_id", "charged_price", "catalogue_price", "reason")
