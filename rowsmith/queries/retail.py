"""Retail queries over ``customers``, ``retail_orders``, ``order_items``, ``products``,
``categories`` and ``departments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans import pricing, retail, segments
from rowsmith.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no order row of any status: id, last and first name as stored and the
    'last, first' line, sorted by last name, first name and id.
    """
    return retail.inactive_customers(_t(spark, tables_dir, "customers"),
                                     _t(spark, tables_dir, "retail_orders"))


def inactive_customers_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inactive customers computed by one SQL statement over registered views; same rows
    and order.
    """
    from rowsmith.plans.sql_jobs import inactive_customers_sql as run
    return run(spark, _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "retail_orders"))


def daily_revenue_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of COMPLETE and CLOSED orders per calendar day and product id (rounded to
    cents), with the product name, sorted by day and falling revenue.
    """
    return retail.daily_revenue_per_product(_t(spark, tables_dir, "retail_orders"),
                                            _t(spark, tables_dir, "order_items"),
                                            _t(spark, tables_dir, "products"))


def top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products with most revenue on every day, ranked 1 to 3 (ties by product
    id).
    """
    return retail.top_products_per_day(retail.product_revenue_by_day(
        _t(spark, tables_dir, "retail_orders"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products")))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct earned orders per calendar day, in day order; days with earned
    orders but no items show 0.00.
    """
    return retail.daily_revenue(_t(spark, tables_dir, "retail_orders"),
                                _t(spark, tables_dir, "order_items"))


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with its running total and month-to-date total."""
    return retail.daily_revenue_running_total(daily_revenue(spark, tables_dir))


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows, distinct orders and first and last order day of every customer, zero and
    null when none.
    """
    return retail.customer_order_counts(_t(spark, tables_dir, "customers"),
                                        _t(spark, tables_dir, "retail_orders"))


def customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and distinct cities per state."""
    return retail.customers_by_state(_t(spark, tables_dir, "customers"))


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last name keys (trimmed, lower-cased) shared by two or more customer ids."""
    return retail.namesake_customers(_t(spark, tables_dir, "customers"))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows, money total and units of every order id."""
    return retail.order_totals(_t(spark, tables_dir, "retail_orders"),
                               _t(spark, tables_dir, "order_items"))


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products that appear in no order item, by product id."""
    return retail.products_never_sold(_t(spark, tables_dir, "products"),
                                      _t(spark, tables_dir, "order_items"))


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order rows whose order id has no item rows."""
    return retail.orders_without_items(_t(spark, tables_dir, "retail_orders"),
                                       _t(spark, tables_dir, "order_items"))


def order_status_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per calendar day and recorded status."""
    return retail.order_status_counts_daily(_t(spark, tables_dir, "retail_orders"))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering customers and distinct orders per calendar month."""
    return retail.monthly_active_customers(_t(spark, tables_dir, "retail_orders"))


def customer_first_order_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per first-order month and months since then."""
    return retail.customer_first_order_cohort(_t(spark, tables_dir, "retail_orders"))


def revenue_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned revenue and distinct customers per month and customer state."""
    return retail.revenue_per_state_month(_t(spark, tables_dir, "retail_orders"),
                                          _t(spark, tables_dir, "order_items"),
                                          _t(spark, tables_dir, "customers"))


def revenue_by_department_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned revenue and item-order pairs per month and store department."""
    return retail.revenue_by_department_month(
        _t(spark, tables_dir, "retail_orders"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories"),
        _t(spark, tables_dir, "departments"))


def revenue_by_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned revenue and units per day and product category."""
    return retail.revenue_by_category_day(
        _t(spark, tables_dir, "retail_orders"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "categories"))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer ids with most earned revenue, ranked, with their names."""
    return retail.top_customers_by_revenue(_t(spark, tables_dir, "retail_orders"),
                                           _t(spark, tables_dir, "order_items"),
                                           _t(spark, tables_dir, "customers"))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product count, price range, mean price and zero-price count per category."""
    return retail.category_price_stats(_t(spark, tables_dir, "products"),
                                       _t(spark, tables_dir, "categories"))


def retail_orders_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order id with its row and version counts and the first rule it fails (null when
    valid).
    """
    checked = retail.validate_orders(_t(spark, tables_dir, "retail_orders"),
                                     _t(spark, tables_dir, "customers"))
    return checked.select("order_id", "n_rows", "n_versions", "reason")


def order_items_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order item id with its row and version counts and the first rule it fails (null
    when valid).
    """
    checked = retail.validate_order_items(_t(spark, tables_dir, "order_items"),
                                          _t(spark, tables_dir, "retail_orders"),
                                          _t(spark, tables_dir, "products"))
    return checked.select("order_item_id", "n_rows", "n_versions", "reason")


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from 1 to 5 for recency, number of orders and revenue of every buying customer."""
    return segments.rfm_segments(_t(spark, tables_dir, "retail_orders"), _t(spark, tables_dir, "order_items"))


def partner_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each partner order line's price differs from the catalogue, null where it doesn't."""
    return pricing.explain_prices(_t(spark, tables_dir, "partner_order_items"), _t(spark, tables_dir, "products"))


# The same results in plain SQL over views named after the tables.

INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_lname, c.customer_fname,
       c.customer_lname || ', ' || c.customer_fname AS line
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = c.customer_id)
ORDER BY c.customer_lname, c.customer_fname, c.customer_id
"""

EARNED_PAIRS_SQL = """
SELECT i.*, o.order_date, o.order_customer_id
FROM order_items i JOIN retail_orders o ON o.order_id = i.order_item_order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
"""

DAILY_REVENUE_PER_PRODUCT_SQL = f"""
WITH pairs AS ({EARNED_PAIRS_SQL}),
per_day AS (
  SELECT CAST(order_date AS DATE) AS order_day, order_item_product_id AS product_id,
         SUM(order_item_subtotal) AS revenue
  FROM pairs GROUP BY 1, 2)
SELECT d.order_day, d.product_id, CAST(ROUND(d.revenue, 2) AS DOUBLE) AS revenue, p.product_name
FROM per_day d JOIN products p ON p.product_id = d.product_id
ORDER BY d.order_day, revenue DESC NULLS LAST, p.product_name, d.product_id
"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH d AS ({DAILY_REVENUE_PER_PRODUCT_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_day
                                   ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM d)
SELECT order_day, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue FROM r WHERE rank <= 3
"""

DAILY_REVENUE_SQL = """
WITH earned AS (
  SELECT order_id, CAST(order_date AS DATE) AS order_day FROM retail_orders
  WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_date IS NOT NULL),
n AS (SELECT order_day, COUNT(DISTINCT order_id) AS n_orders FROM earned GROUP BY 1),
r AS (SELECT e.order_day, SUM(i.order_item_subtotal) AS revenue
      FROM order_items i JOIN earned e ON e.order_id = i.order_item_order_id GROUP BY 1)
SELECT n.order_day, CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue, n.n_orders
FROM n LEFT JOIN r ON r.order_day = n.order_day
ORDER BY n.order_day
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS ({DAILY_REVENUE_SQL})
SELECT order_day, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_day) AS DECIMAL(38,2)) AS running_total,
       CAST(SUM(revenue) OVER (PARTITION BY year(order_day), month(order_day) ORDER BY order_day)
            AS DECIMAL(38,2)) AS month_to_date
FROM d
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, COUNT(o.order_customer_id) AS n_order_rows,
       COUNT(DISTINCT o.order_id) AS n_orders,
       MIN(CAST(o.order_date AS DATE)) AS first_order_day,
       MAX(CAST(o.order_date AS DATE)) AS last_order_day
FROM customers c LEFT JOIN retail_orders o ON o.order_customer_id = c.customer_id
GROUP BY c.customer_id
"""

CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, COUNT(*) AS n_customers, COUNT(DISTINCT customer_city) AS n_cities
FROM customers GROUP BY customer_state
"""

NAMESAKE_CUSTOMERS_SQL = """
SELECT lower(trim(customer_fname)) AS fname_key, lower(trim(customer_lname)) AS lname_key,
       COUNT(DISTINCT customer_id) AS n_customers, MIN(customer_id) AS min_customer_id,
       MAX(customer_id) AS max_customer_id
FROM customers
WHERE customer_fname IS NOT NULL AND customer_lname IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT customer_id) >= 2
"""

ORDER_TOTALS_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM retail_orders),
per AS (SELECT order_item_order_id AS order_id, COUNT(*) AS n_item_rows,
               SUM(order_item_subtotal) AS order_total, SUM(order_item_quantity) AS n_units
        FROM order_items GROUP BY 1)
SELECT ids.order_id, COALESCE(per.n_item_rows, 0) AS n_item_rows,
       CAST(per.order_total AS DECIMAL(38,2)) AS order_total, CAST(per.n_units AS BIGINT) AS n_units
FROM ids LEFT JOIN per ON per.order_id = ids.order_id
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name, product_category_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_product_id = p.product_id)
ORDER BY product_id
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, order_date, order_customer_id, order_status FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""

ORDER_STATUS_COUNTS_DAILY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, order_status, COUNT(*) AS n_rows
FROM retail_orders GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month,
       COUNT(DISTINCT order_customer_id) AS n_customers, COUNT(DISTINCT order_id) AS n_orders
FROM retail_orders
WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL
GROUP BY 1
"""

CUSTOMER_FIRST_ORDER_COHORT_SQL = """
WITH a AS (SELECT DISTINCT order_customer_id AS c, year(order_date) * 12 + month(order_date) - 1 AS m
           FROM retail_orders WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL),
f AS (SELECT c, MIN(m) AS cm FROM a GROUP BY c)
SELECT CAST((f.cm // 12) * 100 + f.cm % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - f.cm AS INTEGER) AS month_offset, COUNT(*) AS n_customers
FROM a JOIN f USING (c) GROUP BY 1, 2
"""

REVENUE_PER_STATE_MONTH_SQL = f"""
WITH pairs AS ({EARNED_PAIRS_SQL})
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month, c.customer_state,
       CAST(COALESCE(SUM(order_item_subtotal), 0) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT order_customer_id) AS n_customers
FROM pairs JOIN customers c ON c.customer_id = pairs.order_customer_id
GROUP BY 1, 2
"""

REVENUE_BY_DEPARTMENT_MONTH_SQL = f"""
WITH pairs AS ({EARNED_PAIRS_SQL})
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month,
       d.department_id, d.department_name,
       CAST(COALESCE(SUM(order_item_subtotal), 0) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS n_pairs
FROM pairs JOIN products p ON p.product_id = pairs.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
GROUP BY 1, 2, 3
"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""
WITH pairs AS ({EARNED_PAIRS_SQL})
SELECT CAST(order_date AS DATE) AS order_day, c.category_id, c.category_name,
       CAST(COALESCE(SUM(order_item_subtotal), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(order_item_quantity), 0) AS BIGINT) AS units
FROM pairs JOIN products p ON p.product_id = pairs.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH pairs AS ({EARNED_PAIRS_SQL}),
per AS (SELECT order_customer_id AS customer_id, CAST(SUM(order_item_subtotal) AS DECIMAL(38,2)) AS revenue
        FROM pairs GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS rank FROM per)
SELECT CAST(r.rank AS INTEGER) AS rank, r.customer_id, c.customer_fname, c.customer_lname, r.revenue
FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rank <= 10
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT p.product_category_id AS category_id, c.category_name, COUNT(*) AS n_products,
       MIN(p.product_price) AS min_price, MAX(p.product_price) AS max_price,
       CAST(AVG(p.product_price) AS DOUBLE) AS avg_price,
       COUNT(*) FILTER (WHERE p.product_price = 0) AS n_zero_price
FROM products p LEFT JOIN categories c ON c.category_id = p.product_category_id
GROUP BY 1, 2
"""

RETAIL_ORDERS_VALIDATE_SQL = """
WITH v AS (SELECT order_id, order_date, order_customer_id, order_status, COUNT(*) AS n
           FROM retail_orders GROUP BY ALL),
per AS (SELECT order_id, SUM(n) AS n_rows, COUNT(*) AS n_versions,
               ANY_VALUE(order_date) AS d, ANY_VALUE(order_customer_id) AS c,
               ANY_VALUE(order_status) AS s,
               BOOL_OR(order_date IS NULL) AS nd, BOOL_OR(order_customer_id IS NULL) AS nc,
               BOOL_OR(order_status IS NULL) AS ns
        FROM v GROUP BY order_id)
SELECT order_id, CAST(n_rows AS BIGINT) AS n_rows, n_versions,
  CASE WHEN n_versions > 1 THEN 'conflicting_versions'
       WHEN nd THEN 'null_date'
       WHEN nc THEN 'null_customer'
       WHEN ns THEN 'null_status'
       WHEN s NOT IN ('CLOSED', 'COMPLETE', 'PENDING_PAYMENT', 'PROCESSING', 'PENDING', 'ON_HOLD',
                      'SUSPECTED_FRAUD', 'CANCELED', 'PAYMENT_REVIEW') THEN 'unknown_status'
       WHEN NOT EXISTS (SELECT 1 FROM customers k WHERE k.customer_id = per.c) THEN 'unknown_customer'
  END AS reason
FROM per
"""

ORDER_ITEMS_VALIDATE_SQL = """
WITH v AS (SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
                  order_item_subtotal, order_item_product_price, COUNT(*) AS n
           FROM order_items GROUP BY ALL),
per AS (SELECT order_item_id, SUM(n) AS n_rows, COUNT(*) AS n_versions,
               ANY_VALUE(order_item_order_id) AS o, ANY_VALUE(order_item_product_id) AS p,
               ANY_VALUE(order_item_subtotal) AS st, ANY_VALUE(order_item_quantity) AS q,
               ANY_VALUE(order_item_product_price) AS pr,
               BOOL_OR(order_item_quantity IS NULL) AS nq, BOOL_OR(order_item_subtotal IS NULL) AS nst,
               BOOL_OR(order_item_product_price IS NULL) AS npr
        FROM v GROUP BY order_item_id)
SELECT order_item_id, CAST(n_rows AS BIGINT) AS n_rows, n_versions,
  CASE WHEN n_versions > 1 THEN 'conflicting_versions'
       WHEN nq THEN 'null_quantity'
       WHEN nst THEN 'null_subtotal'
       WHEN npr THEN 'null_price'
       WHEN st <> q * pr THEN 'subtotal_mismatch'
       WHEN NOT EXISTS (SELECT 1 FROM retail_orders r WHERE r.order_id = per.o) THEN 'unknown_order'
       WHEN NOT EXISTS (SELECT 1 FROM products k WHERE k.product_id = per.p) THEN 'unknown_product'
  END AS reason
FROM per
"""


def approx_distinct_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (within 5%, exact below 100)."""
    return retail.approx_distinct_customers_per_month(_t(spark, tables_dir, "retail_orders"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per month of first order
    date.
    """
    return retail.approx_order_value_quantiles(_t(spark, tables_dir, "retail_orders"),
                                               _t(spark, tables_dir, "order_items"))


ORDER_STATUS_COUNTS_SQL = "SELECT order_status, COUNT(*) AS n_rows FROM retail_orders GROUP BY 1"


def product_price_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with order lines: lines, lines priced unlike the catalogue, and the range of
    line prices."""
    return retail.product_price_consistency(_t(spark, tables_dir, "order_items"),
                                            _t(spark, tables_dir, "products"))


PRODUCT_PRICE_CONSISTENCY_SQL = """
SELECT i.order_item_product_id AS product_id, p.product_price AS catalogue_price,
       COUNT(*) AS n_items,
       COUNT(*) FILTER (WHERE i.order_item_product_price <> p.product_price) AS n_mismatched,
       MIN(i.order_item_product_price) AS min_item_price, MAX(i.order_item_product_price) AS max_item_price
FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
GROUP BY 1, 2
"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH c AS (SELECT order_customer_id AS customer_id, MAX(CAST(order_date AS DATE)) AS last_order_day,
                  COUNT(DISTINCT order_id) AS n_orders
           FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_date IS NOT NULL GROUP BY 1),
m AS (SELECT order_customer_id AS customer_id, SUM(order_item_subtotal) AS revenue
      FROM ({EARNED_PAIRS_SQL}) GROUP BY 1),
v AS (SELECT c.*, COALESCE(revenue, 0) AS revenue FROM c LEFT JOIN m USING (customer_id))
SELECT customer_id, last_order_day, n_orders, revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_day) - 1) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY n_orders) - 1) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM v
"""

# Damerau-Levenshtein distance 1 is one character inserted, removed, replaced or swapped with the next.
PARTNER_PRICE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_product_id AS product_id,
                  order_item_product_price AS charged_price FROM partner_order_items),
n AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id, charged_price) AS same,
             COUNT(charged_price) OVER (PARTITION BY product_id) AS priced FROM l)
SELECT order_item_id, n.product_id, charged_price, product_price AS catalogue_price,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN charged_price IS NULL THEN 'no_price'
            WHEN charged_price = product_price THEN NULL
            WHEN same >= 3 AND same * 20 >= priced THEN 'older_price'
            WHEN abs(charged_price - product_price) = 0.01
              OR damerau_levenshtein(CAST(CAST(charged_price * 100 AS BIGINT) AS VARCHAR),
                                     CAST(CAST(product_price * 100 AS BIGINT) AS VARCHAR)) = 1 THEN 'typing_error'
            WHEN charged_price < product_price THEN 'markdown'
            ELSE 'unexplained' END AS reason
FROM n LEFT JOIN products p ON p.product_id = n.product_id
"""
