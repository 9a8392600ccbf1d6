"""Every query with a SQL statement of its result is compared with DuckDB at sf0.01."""

import pytest

from rowsmith.queries import feeds as qf
from rowsmith.queries import incidents as qi
from rowsmith.queries import quotes as qq
from rowsmith.queries import retail as qr
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

# (query, SQL of its result, whether row order is part of the result)
CASES = [
    (qr.inactive_customers, qr.INACTIVE_CUSTOMERS_SQL, True),
    (qr.inactive_customers_sql, qr.INACTIVE_CUSTOMERS_SQL, True),
    (qr.daily_revenue_per_product, qr.DAILY_REVENUE_PER_PRODUCT_SQL, True),
    (qr.top_products_per_day, qr.TOP_PRODUCTS_PER_DAY_SQL, False),
    (qr.daily_revenue, qr.DAILY_REVENUE_SQL, True),
    (qr.daily_revenue_running_total, qr.DAILY_REVENUE_RUNNING_TOTAL_SQL, False),
    (qr.customer_order_counts, qr.CUSTOMER_ORDER_COUNTS_SQL, False),
    (qr.customers_by_state, qr.CUSTOMERS_BY_STATE_SQL, False),
    (qr.namesake_customers, qr.NAMESAKE_CUSTOMERS_SQL, False),
    (qr.order_totals, qr.ORDER_TOTALS_SQL, False),
    (qr.products_never_sold, qr.PRODUCTS_NEVER_SOLD_SQL, True),
    (qr.orders_without_items, qr.ORDERS_WITHOUT_ITEMS_SQL, False),
    (qr.order_status_counts_daily, qr.ORDER_STATUS_COUNTS_DAILY_SQL, False),
    (qr.monthly_active_customers, qr.MONTHLY_ACTIVE_CUSTOMERS_SQL, False),
    (qr.customer_first_order_cohort, qr.CUSTOMER_FIRST_ORDER_COHORT_SQL, False),
    (qr.revenue_per_state_month, qr.REVENUE_PER_STATE_MONTH_SQL, False),
    (qr.revenue_by_department_month, qr.REVENUE_BY_DEPARTMENT_MONTH_SQL, False),
    (qr.revenue_by_category_day, qr.REVENUE_BY_CATEGORY_DAY_SQL, False),
    (qr.top_customers_by_revenue, qr.TOP_CUSTOMERS_BY_REVENUE_SQL, False),
    (qr.category_price_stats, qr.CATEGORY_PRICE_STATS_SQL, False),
    (qr.retail_orders_validate, qr.RETAIL_ORDERS_VALIDATE_SQL, False),
    (qr.order_items_validate, qr.ORDER_ITEMS_VALIDATE_SQL, False),
    (qi.crime_current_records, qi.CURRENT_RECORDS_SQL, False),
    (qi.monthly_count_by_type, qi.MONTHLY_COUNT_BY_TYPE_SQL, True),
    (qi.monthly_count_by_type_sql, qi.MONTHLY_COUNT_BY_TYPE_SQL, True),
    (qi.top_types_by_location_prefix, qi.TOP_TYPES_BY_LOCATION_PREFIX_SQL, True),
    (qi.top_types_by_location_sql, qi.TOP_TYPES_BY_LOCATION_SQL, True),
    (qi.type_counts_by_location_sql, qi.TYPE_COUNTS_BY_LOCATION_SQL, True),
    (qi.crime_count_all, qi.CRIME_COUNT_ALL_SQL, False),
    (qi.crime_field_completeness, qi.CRIME_FIELD_COMPLETENESS_SQL, False),
    (qi.report_lag_by_type, qi.REPORT_LAG_BY_TYPE_SQL, False),
    (qi.location_desc_normalized_counts, qi.LOCATION_DESC_NORMALIZED_COUNTS_SQL, False),
    (qi.top_blocks_per_year, qi.TOP_BLOCKS_PER_YEAR_SQL, False),
    (qi.arrest_rate_by_type_year, qi.ARREST_RATE_BY_TYPE_YEAR_SQL, False),
    (qi.crimes_by_hour_of_day, qi.CRIMES_BY_HOUR_OF_DAY_SQL, False),
    (qi.top_types_per_district, qi.TOP_TYPES_PER_DISTRICT_SQL, False),
    (qi.domestic_share_by_month, qi.DOMESTIC_SHARE_BY_MONTH_SQL, False),
    (qi.community_area_year_counts, qi.COMMUNITY_AREA_YEAR_COUNTS_SQL, False),
    (qi.type_year_over_year, qi.TYPE_YEAR_OVER_YEAR_SQL, False),
    (qi.crimes_within_radius, qi.CRIMES_WITHIN_RADIUS_SQL, False),
    (qi.grid_hotspots, qi.GRID_HOTSPOTS_SQL, False),
    (qi.case_number_conflicts, qi.CASE_NUMBER_CONFLICTS_SQL, False),
    (qi.crime_monthly_rolling_12, qi.CRIME_MONTHLY_ROLLING_12_SQL, False),
    (qi.near_repeat_burglaries, qi.NEAR_REPEAT_BURGLARIES_SQL, False),
    (qr.customer_rfm_segments, qr.CUSTOMER_RFM_SEGMENTS_SQL, False),
    (qr.partner_price_check, qr.PARTNER_PRICE_CHECK_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_query_matches_sql(spark, tables_dir, odd_dir, query, sql, ordered, which):
    folder = tables_dir if which == "tables" else odd_dir
    got = rows_of_spark(query(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert_same_rows(got, want, ordered)


QUOTE_CASES = [
    (qq.ticker_csv_to_parquet, qq.TICKER_CSV_TO_PARQUET_SQL),
    (qq.ticker_parquet_readback, qq.TICKER_CSV_TO_PARQUET_SQL),
    (qq.ticker_quarantine, qq.TICKER_QUARANTINE_SQL),
    (qq.ticker_clean_quotes, qq.TICKER_CLEAN_QUOTES_SQL),
    (qq.ticker_daily_returns, qq.TICKER_DAILY_RETURNS_SQL),
    (qq.ticker_moving_average_20, qq.TICKER_MOVING_AVERAGE_20_SQL),
    (qq.ticker_monthly_ohlc, qq.TICKER_MONTHLY_OHLC_SQL),
    (qq.ticker_top_volume_by_year, qq.TICKER_TOP_VOLUME_BY_YEAR_SQL),
    (qq.ticker_price_anomalies, qq.TICKER_PRICE_ANOMALIES_SQL),
    (qq.ticker_yearly_volatility, qq.TICKER_YEARLY_VOLATILITY_SQL),
    (qq.ticker_52_week_high, qq.TICKER_52_WEEK_HIGH_SQL),
    (qf.crime_feed_ingest, qf.CRIME_FEED_INGEST_SQL),
    (qf.crime_feed_quarantine, qf.CRIME_FEED_QUARANTINE_SQL),
    (qf.crime_feed_upsert, qf.CRIME_FEED_UPSERT_SQL),
    (qf.crime_record_history, qf.CRIME_RECORD_HISTORY_SQL),
    (qq.ticker_market_beta, qq.TICKER_MARKET_BETA_SQL),
    (qf.crime_feed_file_summary, qf.CRIME_FEED_FILE_SUMMARY_SQL),
    (qq.ticker_coverage, qq.TICKER_COVERAGE_SQL),
    (qr.product_price_consistency, qr.PRODUCT_PRICE_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("query,sql", QUOTE_CASES, ids=[c[0].__name__ for c in QUOTE_CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_quote_query_matches_sql(spark, tables_dir, odd_dir, query, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck(folder), sql))
