"""Retail jobs over customers, orders, order items and the product catalogue.

Revenue is summed as exact decimals. An order item pairs with every qualifying order row of
its order id, so repeated order rows count again, as the raw exports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import month_index, month_key
from rowsmith.functions.text import format_line, name_key
from rowsmith.operators.relational import join_anti, join_lookup, top_k_per_group
from rowsmith.operators.validation import first_failing_rule
from rowsmith.session import ensure_checkpoint_dir

# Order statuses whose revenue counts as earned; compared exactly, case and spaces included.
EARNED_STATUSES = ("COMPLETE", "CLOSED")

# Every order status the shop records, as written by the source system.
KNOWN_STATUSES = ("CLOSED", "COMPLETE", "PENDING_PAYMENT", "PROCESSING", "PENDING",
                  "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW")

MONEY = "decimal(38,2)"


def earned_orders(orders: DataFrame, statuses=EARNED_STATUSES) -> DataFrame:
    """Order rows whose status is exactly one of ``statuses`` and whose date is known."""
    return orders.where(F.col("order_status").isin(list(statuses)) & F.col("order_date").isNotNull())


def earned_pairs(orders: DataFrame, items: DataFrame, statuses=EARNED_STATUSES) -> DataFrame:
    """Each order item joined to every earned order row of its order id."""
    o = earned_orders(orders, statuses).select(
        F.col("order_id"), "order_date", "order_customer_id")
    i = items.select(F.col("order_item_order_id").alias("order_id"), "order_item_product_id",
                     "order_item_quantity", "order_item_subtotal")
    return i.join(o, "order_id", "inner")


# Customers

def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order row of any status, sorted by last name, first name, id.

    Written as an anti join, which Spark does not derive from an outer join plus a null test.
    """
    c = customers.select("customer_id", "customer_lname", "customer_fname")
    active = orders.select(F.col("order_customer_id").alias("customer_id"))
    return (join_anti(c, active, "customer_id")
            .withColumn("line", format_line(["customer_lname", "customer_fname"], ", "))
            .orderBy("customer_lname", "customer_fname", "customer_id"))


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows, distinct orders and first/last order day of every customer, zero when none."""
    per_customer = (orders.groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count(F.lit(1)).alias("n_order_rows"),
                         F.count_distinct("order_id").alias("n_orders"),
                         F.min(F.to_date("order_date")).alias("first_order_day"),
                         F.max(F.to_date("order_date")).alias("last_order_day")))
    return (customers.select("customer_id")
            .join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n_order_rows", F.lit(0)).cast("bigint").alias("n_order_rows"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    "first_order_day", "last_order_day"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_distinct("customer_city").alias("n_cities")))


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) shared by two or more customer ids."""
    keyed = (customers
             .select(name_key("customer_fname").alias("fname_key"),
                     name_key("customer_lname").alias("lname_key"), "customer_id")
             .where(F.col("fname_key").isNotNull() & F.col("lname_key").isNotNull()
                    & F.col("customer_id").isNotNull()))
    return (keyed.groupBy("fname_key", "lname_key")
            .agg(F.count_distinct("customer_id").alias("n_customers"),
                 F.min("customer_id").alias("min_customer_id"),
                 F.max("customer_id").alias("max_customer_id"))
            .where(F.col("n_customers") >= 2))


# Orders and items

def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows, money total and units of every order id (items aggregated once per id)."""
    ids = orders.select("order_id").distinct()
    per_order = (items.groupBy(F.col("order_item_order_id").alias("order_id"))
                 .agg(F.count(F.lit(1)).alias("n_item_rows"),
                      F.sum("order_item_subtotal").cast(MONEY).alias("order_total"),
                      F.sum("order_item_quantity").cast("bigint").alias("n_units")))
    return (ids.join(per_order, "order_id", "left")
            .select("order_id", F.coalesce("n_item_rows", F.lit(0)).cast("bigint").alias("n_item_rows"),
                    "order_total", "n_units"))


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    sold = items.select(F.col("order_item_product_id").alias("product_id"))
    return (join_anti(products.select("product_id", "product_name", "product_category_id"),
                      sold, "product_id")
            .orderBy("product_id"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    with_items = items.select(F.col("order_item_order_id").alias("order_id"))
    return join_anti(orders.distinct(), with_items, "order_id")


def order_status_counts_daily(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.to_date("order_date").alias("order_day"), "order_status")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
    return (o.groupBy(month_key("order_date").alias("order_month"))
            .agg(F.count_distinct("order_customer_id").alias("n_customers"),
                 F.count_distinct("order_id").alias("n_orders")))


def customer_first_order_cohort(orders: DataFrame) -> DataFrame:
    """Distinct customers per (first-order month, months since then)."""
    o = (orders.where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
         .select("order_customer_id", month_index("order_date").alias("m")))
    active = o.distinct()
    first = active.groupBy("order_customer_id").agg(F.min("m").alias("cohort_m"))
    return (active.join(first, "order_customer_id")
            .groupBy(((F.col("cohort_m") / 12).cast("int") * 100 + F.col("cohort_m") % 12 + 1)
                     .cast("int").alias("cohort_month"),
                     (F.col("m") - F.col("cohort_m")).cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("n_customers")))


# Revenue

def product_revenue_by_day(orders: DataFrame, items: DataFrame, products: DataFrame,
                           statuses=EARNED_STATUSES) -> DataFrame:
    """Revenue per calendar day and product id, with the product name.

    Aggregation happens before the name lookup, so the product join sees one row per
    (day, product) rather than one per item; grouping is by id because names repeat.
    """
    pairs = earned_pairs(orders, items, statuses)
    per_day = (pairs.groupBy(F.to_date("order_date").alias("order_day"),
                             F.col("order_item_product_id").alias("product_id"))
               .agg(F.sum("order_item_subtotal").alias("revenue")))
    named = join_lookup(per_day, products, "product_id", ["product_name"])
    return (named.select("order_day", "product_id",
                         F.round("revenue", 2).cast("double").alias("revenue"), "product_name"))


def daily_revenue_per_product(orders: DataFrame, items: DataFrame, products: DataFrame,
                              statuses=EARNED_STATUSES) -> DataFrame:
    """:func:`product_revenue_by_day` sorted for output: by day and falling revenue."""
    return product_revenue_by_day(orders, items, products, statuses).orderBy(
        F.asc("order_day"), F.desc_nulls_last("revenue"), F.asc("product_name"), F.asc("product_id"))


def top_products_per_day(daily_product_revenue: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(daily_product_revenue, ["order_day"],
                             [F.desc_nulls_last("revenue"), F.asc("product_id")], k)
    return ranked.select("order_day", "rank", "product_id", "product_name", "revenue")


def daily_revenue(orders: DataFrame, items: DataFrame, statuses=EARNED_STATUSES) -> DataFrame:
    """Revenue and distinct earned orders per day; days with orders but no items show 0.00."""
    earned = earned_orders(orders, statuses).select("order_id", F.to_date("order_date").alias("order_day"))
    n_orders = earned.groupBy("order_day").agg(F.count_distinct("order_id").alias("n_orders"))
    i = items.select(F.col("order_item_order_id").alias("order_id"), "order_item_subtotal")
    revenue = (i.join(earned, "order_id").groupBy("order_day")
               .agg(F.sum("order_item_subtotal").alias("revenue")))
    return (n_orders.join(revenue, "order_day", "left")
            .select("order_day", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                    "n_orders")
            .orderBy("order_day"))


def daily_revenue_running_total(daily: DataFrame) -> DataFrame:
    """Cumulative revenue overall and within the month.

    Month-to-date is a window per month (at most 31 rows each). The overall total adds the
    sum of all earlier months, computed over one row per calendar month, so no window ever
    spans the whole day series. The daily table (one row per day) is checkpointed because it
    is read twice and is expensive to derive.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    d = daily.select("order_day", "revenue", month_key("order_day").alias("_month")).checkpoint()
    mtd = d.withColumn("month_to_date", F.sum("revenue").over(
        Window.partitionBy("_month").orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    months = d.groupBy("_month").agg(F.sum("revenue").alias("_month_total"))
    before = months.select("_month", F.coalesce(F.sum("_month_total").over(
        Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    return (mtd.join(before, "_month")
            .select("order_day", F.col("revenue").cast(MONEY).alias("revenue"),
                    (F.col("_before") + F.col("month_to_date")).cast(MONEY).alias("running_total"),
                    F.col("month_to_date").cast(MONEY).alias("month_to_date")))


def revenue_per_state_month(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue and buying customers per state.

    Revenue is summed per month and customer before the join, so a customer with a large share
    of all orders is one row a month there.
    """
    c = customers.select(F.col("customer_id").alias("order_customer_id"), "customer_state")
    spent = (earned_pairs(orders, items)
             .groupBy(month_key("order_date").alias("order_month"), "order_customer_id")
             .agg(F.sum("order_item_subtotal").alias("spent")))
    return (spent.join(c, "order_customer_id").groupBy("order_month", "customer_state")
            .agg(F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.count_distinct("order_customer_id").alias("n_customers")))


def revenue_by_department_month(orders: DataFrame, items: DataFrame, products: DataFrame,
                                categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly revenue per department through product -> category -> department.

    Items are first reduced to (month, product); the catalogue tree is then attached to
    that much smaller table.
    """
    pairs = earned_pairs(orders, items)
    per_product = (pairs.groupBy(month_key("order_date").alias("order_month"),
                                 F.col("order_item_product_id").alias("product_id"))
                   .agg(F.sum("order_item_subtotal").alias("revenue"),
                        F.count(F.lit(1)).alias("n_pairs")))
    p = products.select("product_id", F.col("product_category_id").alias("category_id"))
    c = categories.select("category_id", F.col("category_department_id").alias("department_id"))
    tree = (per_product.join(p, "product_id")
            .join(c, "category_id")
            .join(departments.select("department_id", "department_name"), "department_id"))
    return (tree.groupBy("order_month", "department_id", "department_name")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.sum("n_pairs").cast("bigint").alias("n_pairs"))
            .select("order_month", "department_id", "department_name", "revenue", "n_pairs"))


def revenue_by_category_day(orders: DataFrame, items: DataFrame, products: DataFrame,
                            categories: DataFrame) -> DataFrame:
    pairs = earned_pairs(orders, items)
    per_product = (pairs.groupBy(F.to_date("order_date").alias("order_day"),
                                 F.col("order_item_product_id").alias("product_id"))
                   .agg(F.sum("order_item_subtotal").alias("revenue"),
                        F.sum("order_item_quantity").alias("units")))
    p = products.select("product_id", F.col("product_category_id").alias("category_id"))
    c = categories.select("category_id", "category_name")
    tree = per_product.join(p, "product_id").join(c, "category_id")
    return (tree.groupBy("order_day", "category_id", "category_name")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
            .select("order_day", "category_id", "category_name", "revenue", "units"))


def top_customers_by_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame,
                             k: int = 10) -> DataFrame:
    """The k customer ids with most earned revenue; names attached after the cut."""
    pairs = earned_pairs(orders, items)
    per_customer = (pairs.groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.sum("order_item_subtotal").cast(MONEY).alias("revenue")))
    top = per_customer.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))).cast("int"))
    names = customers.select("customer_id", "customer_fname", "customer_lname")
    return (ranked.join(names, "customer_id", "left")
            .select("rank", "customer_id", "customer_fname", "customer_lname", "revenue"))


# Catalogue

def category_price_stats(products: DataFrame, categories: DataFrame) -> DataFrame:
    stats = (products.groupBy(F.col("product_category_id").alias("category_id"))
             .agg(F.count(F.lit(1)).alias("n_products"),
                  F.min("product_price").alias("min_price"),
                  F.max("product_price").alias("max_price"),
                  (F.sum("product_price").cast("double") / F.count("product_price")).alias("avg_price"),
                  F.count(F.when(F.col("product_price") == 0, F.lit(1))).alias("n_zero_price")))
    c = categories.select("category_id", "category_name")
    return (stats.join(c, "category_id", "left")
            .select("category_id", "category_name", "n_products", "min_price", "max_price",
                    "avg_price", "n_zero_price"))


# Validation

def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order id with row and version counts and the first failing rule."""
    versions = orders.groupBy("order_id", "order_date", "order_customer_id", "order_status").agg(
        F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.first("order_date").alias("order_date"),
        F.first("order_customer_id").alias("order_customer_id"),
        F.first("order_status").alias("order_status"))
    known = (customers.select(F.col("customer_id").alias("order_customer_id"))
             .distinct().withColumn("_known", F.lit(True)))
    checked = per_id.join(known, "order_customer_id", "left")
    reason = first_failing_rule([
        ("conflicting_versions", F.col("n_versions") > 1),
        ("null_date", F.col("order_date").isNull()),
        ("null_customer", F.col("order_customer_id").isNull()),
        ("null_status", F.col("order_status").isNull()),
        ("unknown_status", ~F.col("order_status").isin(list(KNOWN_STATUSES))),
        ("unknown_customer", F.col("_known").isNull()),
    ])
    return checked.select("order_id", "n_rows", "n_versions", reason.alias("reason"),
                          "order_date", "order_customer_id", "order_status")


def validate_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    cols = ["order_item_id", "order_item_order_id", "order_item_product_id",
            "order_item_quantity", "order_item_subtotal", "order_item_product_price"]
    versions = items.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_item_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[F.first(c).alias(c) for c in cols[1:]])
    known_orders = (orders.select(F.col("order_id").alias("order_item_order_id")).distinct()
                    .withColumn("_order_known", F.lit(True)))
    known_products = (products.select(F.col("product_id").alias("order_item_product_id")).distinct()
                      .withColumn("_product_known", F.lit(True)))
    checked = (per_id.join(known_orders, "order_item_order_id", "left")
               .join(known_products, "order_item_product_id", "left"))
    reason = first_failing_rule([
        ("conflicting_versions", F.col("n_versions") > 1),
        ("null_quantity", F.col("order_item_quantity").isNull()),
        ("null_subtotal", F.col("order_item_subtotal").isNull()),
        ("null_price", F.col("order_item_product_price").isNull()),
        ("subtotal_mismatch", F.col("order_item_subtotal")
         != F.col("order_item_quantity").cast("decimal(18,0)") * F.col("order_item_product_price")),
        ("unknown_order", F.col("_order_known").isNull()),
        ("unknown_product", F.col("_product_known").isNull()),
    ])
    return checked.select("order_item_id", "n_rows", "n_versions", reason.alias("reason"),
                          *cols[1:])


# Approximate reports

def approx_distinct_customers_per_month(orders: DataFrame) -> DataFrame:
    """Distinct ordering customers per month by HyperLogLog++, exact for small months."""
    from rowsmith.operators.sketches import approx_distinct
    o = (orders.where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
         .select(month_key("order_date").alias("order_month"), "order_customer_id"))
    return approx_distinct(o, ["order_month"], "order_customer_id", "approx_customers")


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per month of first order date."""
    from rowsmith.operators.quantiles import approx_quantiles
    totals = order_totals(orders, items).where(F.col("order_total").isNotNull())
    first_day = (orders.where(F.col("order_date").isNotNull())
                 .groupBy("order_id").agg(F.min("order_date").alias("first_date")))
    dated = totals.join(first_day, "order_id").select(
        month_key("first_date").alias("order_month"), "order_total")
    qs = approx_quantiles("order_total", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"])
    return (dated.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("n_orders"), *qs)
            .select("order_month", "n_orders", *[F.col(c).cast(MONEY).alias(c)
                                                 for c in ["p25", "p50", "p75", "p99"]]))


def product_price_consistency(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product with order lines: lines, lines priced unlike the catalogue, and
    the range of line prices.

    Lines are first reduced to (product, line price) counts, so a best-selling product
    costs one row per distinct price per task before the catalogue join.
    """
    by_price = (items.groupBy(F.col("order_item_product_id").alias("product_id"),
                              F.col("order_item_product_price").alias("item_price"))
                .agg(F.count(F.lit(1)).alias("n")))
    priced = by_price.join(products.select("product_id", F.col("product_price").alias("catalogue_price")),
                           "product_id")
    return (priced.groupBy("product_id", "catalogue_price")
            .agg(F.sum("n").cast("bigint").alias("n_items"),
                 F.coalesce(F.sum(F.when(F.col("item_price") != F.col("catalogue_price"), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("n_mismatched"),
                 F.min("item_price").alias("min_item_price"),
                 F.max("item_price").alias("max_item_price")))
