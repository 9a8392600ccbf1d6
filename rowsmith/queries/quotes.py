"""Stock quote queries over ``ticker_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans import quotes
from rowsmith.session import scratch_path
from rowsmith.sinks import write_parquet
from rowsmith.sources import scan_parquet
from rowsmith.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_lines")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.clean_quotes(_lines(spark, tables_dir))


def ticker_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote line typed leniently: invalid or missing fields are null, extra fields
    ignored.
    """
    return quotes.quotes_lenient(_lines(spark, tables_dir))


def ticker_parquet_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the quote lines (lenient), write one Parquet file, and read it back."""
    target = scratch_path(spark, "quotes-parquet")
    write_parquet(quotes.quotes_lenient(_lines(spark, tables_dir)), target, max_files=1)
    return scan_parquet(spark, target)


def ticker_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote line with its typed fields (when well formed) and the reason it is not."""
    return quotes.quotes_checked(_lines(spark, tables_dir)).drop("value")


def ticker_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted quote per ticker and trading day; later corrections win."""
    return _clean(spark, tables_dir)


def ticker_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return of every ticker and trading day."""
    return quotes.daily_returns(_clean(spark, tables_dir))


def ticker_moving_average_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-trading-day moving average of the close."""
    return quotes.moving_average(_clean(spark, tables_dir), 20)


def ticker_monthly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly open, high, low, close, volume and trading days per ticker."""
    return quotes.monthly_ohlc(_clean(spark, tables_dir))


def ticker_top_volume_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most traded tickers of each year, ranked."""
    return quotes.top_volume_by_year(_clean(spark, tables_dir))


def ticker_price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted quotes whose prices or volume are inconsistent, with the first rule broken."""
    return quotes.price_anomalies(_clean(spark, tables_dir))


def ticker_yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of daily returns per ticker and year."""
    return quotes.yearly_volatility(quotes.daily_returns(_clean(spark, tables_dir)))


def ticker_ewma_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted moving average of the close (weight 0.1 on the newest day)."""
    return quotes.ewma_close(_clean(spark, tables_dir))


def ticker_52_week_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 52-week high on every trading day and whether the day set a new one."""
    return quotes.high_52_week(_clean(spark, tables_dir))


def ticker_market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each ticker's daily returns move with the market's, per calendar year."""
    return quotes.market_beta(quotes.daily_returns(_clean(spark, tables_dir)))


# The same results in plain SQL over a view named ``ticker_lines``.

_DEC = r"'^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_INT = r"'^-?[0-9]+$'"


def _num(expr: str, kind: str) -> str:
    pattern = _DEC if kind == "DOUBLE" else _INT
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN TRY_CAST({expr} AS {kind}) END"


QUOTE_FIELDS_SQL = f"""
SELECT file_name, line_number, len(f) AS n, f[1] AS stockticker, f[2] AS transactiondate,
       {_num('f[3]', 'DOUBLE')} AS openprice, {_num('f[4]', 'DOUBLE')} AS highprice,
       {_num('f[5]', 'DOUBLE')} AS lowprice, {_num('f[6]', 'DOUBLE')} AS closeprice,
       {_num('f[7]', 'BIGINT')} AS volume
FROM (SELECT file_name, line_number, string_split(value, ',') AS f FROM ticker_lines)
"""

TICKER_CSV_TO_PARQUET_SQL = f"""
SELECT file_name, line_number, stockticker, transactiondate, openprice, highprice, lowprice,
       closeprice, volume FROM ({QUOTE_FIELDS_SQL})
"""

TICKER_QUARANTINE_SQL = f"""
WITH q AS (SELECT *, CASE WHEN n <> 7 THEN 'field_count'
                          WHEN openprice IS NULL OR highprice IS NULL OR lowprice IS NULL
                               OR closeprice IS NULL OR volume IS NULL THEN 'bad_number' END AS reason
           FROM ({QUOTE_FIELDS_SQL}))
SELECT file_name, line_number,
       CASE WHEN reason IS NULL THEN stockticker END AS stockticker,
       CASE WHEN reason IS NULL THEN transactiondate END AS transactiondate,
       CASE WHEN reason IS NULL THEN openprice END AS openprice,
       CASE WHEN reason IS NULL THEN highprice END AS highprice,
       CASE WHEN reason IS NULL THEN lowprice END AS lowprice,
       CASE WHEN reason IS NULL THEN closeprice END AS closeprice,
       CASE WHEN reason IS NULL THEN volume END AS volume,
       reason
FROM q
"""

TICKER_CLEAN_QUOTES_SQL = f"""
WITH g AS (SELECT *, try_strptime(transactiondate, '%d-%b-%Y') AS td FROM ({TICKER_QUARANTINE_SQL})
           WHERE reason IS NULL AND regexp_full_match(transactiondate,
             '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stockticker, td ORDER BY file_name DESC, line_number DESC) AS rn
      FROM g WHERE td IS NOT NULL)
SELECT stockticker, CAST(td AS DATE) AS trade_date, openprice, highprice, lowprice, closeprice, volume
FROM r WHERE rn = 1
"""

TICKER_DAILY_RETURNS_SQL = f"""
WITH c AS ({TICKER_CLEAN_QUOTES_SQL}),
l AS (SELECT stockticker, trade_date, closeprice,
             LAG(closeprice) OVER (PARTITION BY stockticker ORDER BY trade_date) AS prev_close FROM c)
SELECT *, CASE WHEN prev_close <> 0 THEN closeprice / prev_close - 1 END AS daily_return FROM l
"""

TICKER_MOVING_AVERAGE_20_SQL = f"""
SELECT stockticker, trade_date,
       CAST(COUNT(*) OVER w AS INTEGER) AS n_window, AVG(closeprice) OVER w AS ma20
FROM ({TICKER_CLEAN_QUOTES_SQL})
WINDOW w AS (PARTITION BY stockticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TICKER_MONTHLY_OHLC_SQL = f"""
SELECT stockticker, CAST(year(trade_date) * 100 + month(trade_date) AS INTEGER) AS trade_month,
       arg_min(openprice, trade_date) AS open, MAX(highprice) AS high, MIN(lowprice) AS low,
       arg_max(closeprice, trade_date) AS close, CAST(SUM(volume) AS BIGINT) AS volume,
       CAST(COUNT(*) AS INTEGER) AS n_days
FROM ({TICKER_CLEAN_QUOTES_SQL}) GROUP BY 1, 2
"""

TICKER_TOP_VOLUME_BY_YEAR_SQL = f"""
WITH t AS (SELECT CAST(year(trade_date) AS INTEGER) AS year, stockticker,
                  CAST(SUM(volume) AS BIGINT) AS total_volume
           FROM ({TICKER_CLEAN_QUOTES_SQL}) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_volume DESC, stockticker) AS rank FROM t)
SELECT year, CAST(rank AS INTEGER) AS rank, stockticker, total_volume FROM r WHERE rank <= 5
"""

TICKER_PRICE_ANOMALIES_SQL = f"""
SELECT stockticker, trade_date, anomaly FROM (
  SELECT stockticker, trade_date,
         CASE WHEN highprice < lowprice THEN 'high_below_low'
              WHEN openprice < lowprice OR openprice > highprice THEN 'open_outside_range'
              WHEN closeprice < lowprice OR closeprice > highprice THEN 'close_outside_range'
              WHEN volume = 0 THEN 'zero_volume' END AS anomaly
  FROM ({TICKER_CLEAN_QUOTES_SQL})) WHERE anomaly IS NOT NULL
"""

TICKER_YEARLY_VOLATILITY_SQL = f"""
SELECT stockticker, CAST(year(trade_date) AS INTEGER) AS year, COUNT(*) AS n_returns,
       AVG(daily_return) AS mean_return,
       CASE WHEN COUNT(*) >= 2 THEN STDDEV_SAMP(daily_return) END AS volatility
FROM ({TICKER_DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL GROUP BY 1, 2
"""

TICKER_52_WEEK_HIGH_SQL = f"""
SELECT stockticker, trade_date, MAX(highprice) OVER w AS high_52w,
       CASE WHEN MAX(highprice) OVER e IS NULL THEN TRUE ELSE highprice > MAX(highprice) OVER e END AS is_new_high
FROM ({TICKER_CLEAN_QUOTES_SQL})
WINDOW w AS (PARTITION BY stockticker ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW),
       e AS (PARTITION BY stockticker ORDER BY trade_date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

TICKER_LATEST_CLOSE_SQL = f"""
SELECT stockticker, trade_date AS last_trade_date, closeprice AS last_close FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stockticker ORDER BY trade_date DESC) AS rn
  FROM ({TICKER_CLEAN_QUOTES_SQL})) WHERE rn = 1
"""


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last trading day, days quoted and weekdays without a quote, per ticker."""
    return quotes.coverage(_clean(spark, tables_dir))


TICKER_COVERAGE_SQL = f"""
WITH s AS (SELECT stockticker, MIN(trade_date) AS first_date, MAX(trade_date) AS last_date,
                  COUNT(*) AS n_days FROM ({TICKER_CLEAN_QUOTES_SQL}) GROUP BY 1)
SELECT stockticker, first_date, last_date, n_days,
       (SELECT COUNT(*) FROM generate_series(s.first_date::TIMESTAMP, s.last_date::TIMESTAMP, INTERVAL 1 DAY) g(d)
        WHERE dayofweek(d) NOT IN (0, 6)) - n_days AS n_missing_weekdays
FROM s
"""

TICKER_MARKET_BETA_SQL = f"""
WITH r AS (SELECT stockticker, trade_date, daily_return FROM ({TICKER_DAILY_RETURNS_SQL})
           WHERE daily_return IS NOT NULL),
m AS (SELECT *, AVG(daily_return) OVER (PARTITION BY trade_date) AS market FROM r)
SELECT stockticker, CAST(year(trade_date) AS INTEGER) AS year, COUNT(*) AS n_returns,
       CASE WHEN COUNT(*) >= 2 AND MIN(market) < MAX(market)
            THEN COVAR_POP(daily_return, market) / VAR_POP(market) END AS beta
FROM m GROUP BY 1, 2
"""
