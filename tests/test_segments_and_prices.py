"""Exact cuts, customer segments, partner prices and recommendations on small made-up tables."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.text import format_line
from rowsmith.operators.quantiles import exact_cuts
from rowsmith.plans.pricing import explain_prices, one_slip_apart
from rowsmith.plans.recommend import recommend


@pytest.mark.parametrize("values", [
    [1], [5] * 40, [0] * 90 + [1, 2, 3], [None, 3, None, -2, 8],
    [random.Random(1).randrange(300) for _ in range(1000)],
])
def test_cuts_match_counting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    known = [v for v in values if v is not None]
    cuts = exact_cuts(df, ["v"], parts=5, ranges=7).first()["cuts"]
    for v in known:
        below = sum(w < v for w in known)
        assert sum(cut < v for cut in cuts) == 5 * below // len(known)


def test_cuts_of_no_rows(spark):
    assert exact_cuts(spark.createDataFrame([], "v int"), ["v"]).count() == 0


@pytest.mark.parametrize("a, b, expected", [
    ("1999", "1999", True), ("1999", "199", True), ("1999", "19999", True), ("1999", "1899", True),
    ("1999", "9199", True), ("1234", "2143", False), ("1234", "1342", False), ("0", "5", True), ("10", "01", True),
])
def test_slips(spark, a, b, expected):
    assert spark.range(1).select(one_slip_apart(F.lit(a), F.lit(b))).first()[0] is expected


def test_reasons_of_prices(spark):
    # Invented order lines: one product, each kind of price once, and three lines at an older price.
    charged = ["20.00", "19.99", "2.00", "11.50", "31.70", None] + ["17.30"] * 3
    rows = [(i, 1, 1, 1, None, Decimal(p) if p else None) for i, p in enumerate(charged)] + [(99, 1, 2, 1, None, None)]
    schema = ("order_item_id long, order_item_order_id long, order_item_product_id long, order_item_quantity int, "
              "order_item_subtotal decimal(18,2), order_item_product_price decimal(18,2)")
    items = spark.createDataFrame(rows + rows, schema)
    products = spark.createDataFrame([(1, Decimal("20.00"))], "product_id long, product_price decimal(18,2)")
    found = {r["order_item_id"]: r["reason"] for r in explain_prices(items, products).collect()}
    assert found == {0: None, 1: "typing_error", 2: "typing_error", 3: "markdown", 4: "unexplained",
                     5: "no_price", 6: "older_price", 7: "older_price", 8: "older_price", 99: "unknown_product"}


def test_recommendations_follow_what_is_bought_together(spark):
    # Invented orders: products 1 and 2 always go together, as do 3 and 4; 5 to 9 are popular.
    r = random.Random(3)
    orders, items = [], []
    for order in range(2000):
        customer = order // 4
        orders.append((order, datetime(2021, 1, 1), customer, "COMPLETE"))
        pair = [1, 2] if customer % 10 == 0 else [3, 4] if customer % 10 == 1 else []
        items += [(order, p) for p in pair + r.sample(range(5, 10), 2)]
    for customer, product in ((5000, 1), (5001, 3)):
        orders.append((customer, datetime(2021, 1, 1), customer, None))
        items.append((customer, product))
    orders.append((9000, datetime(2021, 8, 1), 9000, "COMPLETE"))
    orders = spark.createDataFrame(orders, "order_id long, order_date timestamp_ntz, order_customer_id long, "
                                           "order_status string")
    items = spark.createDataFrame(items + [(9000, 1)], "order_item_order_id long, order_item_product_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 11)], "product_id long")
    found = recommend(orders, items, products, "2021-07-01", k=3).collect()
    best = {r["customer_id"]: r["product_id"] for r in found if r["rank"] == 1}
    assert best[5000] == 2 and best[5001] == 4
    assert 9000 not in best
    bought = {(o // 4, p) for o, p in items.where("order_item_order_id < 2000").collect()}
    assert not bought & {(r["customer_id"], r["product_id"]) for r in found}
    everything = recommend(orders, items, products, "2021-07-01", k=20).where("customer_id = 5000")
    assert sorted(r["product_id"] for r in everything.collect()) == list(range(2, 11))


def test_lines_show_large_numbers_in_plain_digits(spark):
    row = spark.createDataFrame([(12345678.9, 2.5, 1e-5, 3.0e9, "1E5", None)],
                                "a double, b double, c double, d double, e string, f double")
    line = row.select(format_line(row.columns, "|")).first()[0]
    assert line == "12345678.9|2.5|0.00001|3000000000.0|1E5|"
