"""End-of-day stock quote jobs over raw quote lines.

A quote line is ``stockticker,transactiondate,open,high,low,close,volume`` split on every
comma (quotes mean nothing). Prices are doubles and volume a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.csvline import parse_double, parse_long, plain_fields, with_fields
from rowsmith.functions.dates import quote_date
from rowsmith.operators.relational import top_k_per_group
from rowsmith.operators.validation import first_failing_rule
from rowsmith.operators.versions import latest_per_key
from rowsmith.schemas import QUOTE_COLUMNS

_PRICE_COLUMNS = ["openprice", "highprice", "lowprice", "closeprice"]


def _typed_fields(lines: DataFrame) -> DataFrame:
    split = with_fields(lines.select("file_name", "line_number", "value"), plain_fields("value"))
    f = F.col("_f")
    return split.select(
        "file_name", "line_number", "value", F.size(f).alias("_n"),
        F.get(f, 0).alias("stockticker"), F.get(f, 1).alias("transactiondate"),
        *[parse_double(F.get(f, i + 2)).alias(c) for i, c in enumerate(_PRICE_COLUMNS)],
        parse_long(F.get(f, 6)).alias("volume"),
    )


def _malformed(df: DataFrame) -> Column:
    bad_number = F.lit(False)
    for c in _PRICE_COLUMNS:
        bad_number = bad_number | F.col(c).isNull()
    bad_number = bad_number | F.col("volume").isNull()
    return first_failing_rule([("field_count", F.col("_n") != 7), ("bad_number", bad_number)])


def quotes_lenient(lines: DataFrame) -> DataFrame:
    """One typed row per line: missing or invalid fields are null, extra fields ignored."""
    return _typed_fields(lines).select("file_name", "line_number", *QUOTE_COLUMNS)


def quotes_strict(lines: DataFrame) -> DataFrame:
    """As :func:`quotes_lenient`, but the job fails on the first malformed line."""
    typed = _typed_fields(lines)
    reason = _malformed(typed)
    ticker = F.when(reason.isNotNull(), F.raise_error(F.concat(
        F.lit("malformed quote line "), F.col("file_name"), F.lit(":"),
        F.col("line_number").cast("string"), F.lit(" ("), reason, F.lit(")"))))\
        .otherwise(F.col("stockticker"))
    return typed.select("file_name", "line_number", ticker.alias("stockticker"),
                        *[c for c in QUOTE_COLUMNS if c != "stockticker"])


def quotes_checked(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields (null unless well formed) and the reason it is not."""
    typed = _typed_fields(lines)
    reason = _malformed(typed)
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "file_name", "line_number",
        *[F.when(ok, F.col(c)).alias(c) for c in QUOTE_COLUMNS],
        "reason", "value")


def clean_quotes(lines: DataFrame) -> DataFrame:
    """One trusted quote per (ticker, trading day): the latest line in (file, line) order wins.

    A ticker's series has at most one row per calendar day, which bounds every per-ticker
    window computed from it.
    """
    typed = _typed_fields(lines)
    good = (typed.withColumn("reason", _malformed(typed))
            .withColumn("trade_date", quote_date("transactiondate"))
            .where(F.col("reason").isNull() & F.col("trade_date").isNotNull()))
    cols = ["stockticker", "trade_date", "openprice", "highprice", "lowprice", "closeprice", "volume"]
    return latest_per_key(good, ["stockticker", "trade_date"],
                          [F.col("file_name"), F.col("line_number")],
                          cols + ["file_name", "line_number"]).select(*cols)


def _by_ticker() -> Window:
    return Window.partitionBy("stockticker").orderBy("trade_date")


def daily_returns(clean: DataFrame) -> DataFrame:
    prev = F.lag("closeprice").over(_by_ticker())
    return (clean.select("stockticker", "trade_date", "closeprice", prev.alias("prev_close"))
            .withColumn("daily_return", F.when(F.col("prev_close") != 0,
                                               F.col("closeprice") / F.col("prev_close") - 1)))


def moving_average(clean: DataFrame, days: int = 20) -> DataFrame:
    w = _by_ticker().rowsBetween(-(days - 1), 0)
    return clean.select("stockticker", "trade_date",
                        F.count(F.lit(1)).over(w).cast("int").alias("n_window"),
                        F.avg("closeprice").over(w).alias("ma20"))


def monthly_ohlc(clean: DataFrame) -> DataFrame:
    month = (F.year("trade_date") * 100 + F.month("trade_date")).cast("int")
    return (clean.groupBy("stockticker", month.alias("trade_month"))
            .agg(F.min_by("openprice", "trade_date").alias("open"),
                 F.max("highprice").alias("high"),
                 F.min("lowprice").alias("low"),
                 F.max_by("closeprice", "trade_date").alias("close"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))


def top_volume_by_year(clean: DataFrame, k: int = 5) -> DataFrame:
    totals = (clean.groupBy(F.year("trade_date").alias("year"), "stockticker")
              .agg(F.sum("volume").cast("bigint").alias("total_volume")))
    return (top_k_per_group(totals, ["year"], [F.desc("total_volume"), F.asc("stockticker")], k)
            .select("year", "rank", "stockticker", "total_volume"))


def price_anomalies(clean: DataFrame) -> DataFrame:
    anomaly = first_failing_rule([
        ("high_below_low", F.col("highprice") < F.col("lowprice")),
        ("open_outside_range", (F.col("openprice") < F.col("lowprice"))
         | (F.col("openprice") > F.col("highprice"))),
        ("close_outside_range", (F.col("closeprice") < F.col("lowprice"))
         | (F.col("closeprice") > F.col("highprice"))),
        ("zero_volume", F.col("volume") == 0),
    ])
    return (clean.select("stockticker", "trade_date", anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


def yearly_volatility(returns: DataFrame) -> DataFrame:
    r = returns.where(F.col("daily_return").isNotNull())
    return (r.groupBy("stockticker", F.year("trade_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 F.avg("daily_return").alias("mean_return"),
                 F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("daily_return")).alias("volatility")))


def market_beta(returns: DataFrame) -> DataFrame:
    """Yearly beta of each ticker: how strongly its daily returns move with the market's.

    The market return of a day is the mean over all tickers with a return that day, the ticker
    itself included. Beta is null for fewer than two returns, or if the market stood still at
    the same return on all of a ticker's days. The market has one row per trading day, so the
    join back is small however many tickers there are.
    """
    r = returns.where(F.col("daily_return").isNotNull()).select("stockticker", "trade_date", "daily_return")
    market = r.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    moves = F.min("market_return") < F.max("market_return")
    return (r.join(market, "trade_date").groupBy("stockticker", F.year("trade_date").alias("year"))
            .agg(F.count("*").alias("n_returns"),
                 F.when((F.count("*") >= 2) & moves, F.covar_pop("daily_return", "market_return")
                        / F.var_pop("market_return")).alias("beta")))


def high_52_week(clean: DataFrame) -> DataFrame:
    """Trailing 364-day high, and whether the day's high beats every earlier one in that span."""
    day = F.datediff(F.col("trade_date"), F.lit("1970-01-01"))
    w = Window.partitionBy("stockticker").orderBy(day)
    window_high = F.max("highprice").over(w.rangeBetween(-364, 0))
    earlier_high = F.max("highprice").over(w.rangeBetween(-364, -1))
    return clean.select(
        "stockticker", "trade_date", window_high.alias("high_52w"),
        F.when(earlier_high.isNull(), F.lit(True))
        .otherwise(F.col("highprice") > earlier_high).alias("is_new_high"))


EWMA_SCHEMA = "stockticker string, trade_date date, ewma double"


def _ewma_group(alpha: float):
    def run(pdf):
        import pandas as pd
        pdf = pdf.sort_values("trade_date")
        out = pd.DataFrame({"stockticker": pdf["stockticker"], "trade_date": pdf["trade_date"]})
        out["ewma"] = pdf["closeprice"].ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return out
    return run


def ewma_close(clean: DataFrame, alpha: float = 0.1) -> DataFrame:
    """``ewma_t = alpha * close_t + (1 - alpha) * ewma_(t-1)``, seeded with the first close.

    The recurrence is sequential in trading days, which no windowed aggregate expresses
    exactly, so each ticker's series (one row per trading day, hence bounded by the calendar)
    is evaluated in one vectorised pandas call via ``applyInPandas``.
    """
    return (clean.select("stockticker", "trade_date", "closeprice")
            .groupBy("stockticker").applyInPandas(_ewma_group(alpha), EWMA_SCHEMA))


def coverage(clean: DataFrame) -> DataFrame:
    """First and last trading day, days quoted and weekdays without a quote, per ticker.

    The weekday count walks the ticker's own date range, which the calendar bounds.
    """
    span = (clean.groupBy("stockticker")
            .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_days")))
    weekdays = F.size(F.filter(F.sequence("first_date", "last_date"),
                               lambda d: ~F.dayofweek(d).isin(1, 7)))
    return span.select("stockticker", "first_date", "last_date", "n_days",
                       (weekdays.cast("bigint") - F.col("n_days")).alias("n_missing_weekdays"))
