"""Sketch-based and sampled queries, checked against exact brute-force answers."""

import math

import pandas as pd
from pyspark.sql import functions as F

from rowsmith.plans.incidents import current_records, lag_records
from rowsmith.queries import incidents as qi
from rowsmith.queries import quotes as qq
from rowsmith.queries import retail as qr
from rowsmith.tables import read_table
from tests.compare import duck


def _within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_blocks(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        got = {r.crime_type: r.approx_blocks for r in qi.approx_distinct_blocks_per_type(spark, folder).collect()}
        exact = dict(duck(folder).execute(
            "SELECT COALESCE(crime_type, ''), COUNT(DISTINCT block) FROM crimes GROUP BY 1").fetchall())
        assert got.keys() == exact.keys()
        for k, v in exact.items():
            assert _within(got[k], v), (k, got[k], v)


def test_approx_distinct_customers_per_month(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        got = {r.order_month: r.approx_customers
               for r in qr.approx_distinct_customers_per_month(spark, folder).collect()}
        exact = dict(duck(folder).execute(
            "SELECT year(order_date) * 100 + month(order_date), COUNT(DISTINCT order_customer_id) "
            "FROM retail_orders WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL "
            "GROUP BY 1").fetchall())
        assert got.keys() == exact.keys()
        for k, v in exact.items():
            assert _within(got[k], v), (k, got[k], v)


def test_heavy_beats(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        got = {r.beat: r.est_count for r in qi.approx_heavy_beats(spark, folder).collect()}
        con = duck(folder)
        n = con.execute("SELECT COUNT(*) FROM crimes").fetchall()[0][0]
        exact = dict(con.execute("SELECT beat, COUNT(*) FROM crimes GROUP BY 1").fetchall())
        for beat, c in exact.items():
            if c >= 0.01 * n:
                assert beat in got
            if c < 0.009 * n:
                assert beat not in got
        for beat, est in got.items():
            assert abs(est - exact[beat]) <= 0.001 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_report_lag_quantiles(spark, tables_dir):
    got = qi.approx_report_lag_quantiles(spark, tables_dir).collect()
    values = (lag_records(current_records(read_table(spark, tables_dir, "crimes")))
              .toPandas().groupby("crime_type")["lag_hours"].apply(list).to_dict())
    assert {r.crime_type for r in got} == set(values)
    for r in got:
        vs = values[r.crime_type]
        assert r.n_records == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vs, q, v), (r.crime_type, q, v)


def test_approx_order_value_quantiles(spark, tables_dir):
    got = qr.approx_order_value_quantiles(spark, tables_dir).collect()
    totals = duck(tables_dir).execute(f"""
        WITH t AS ({qr.ORDER_TOTALS_SQL}),
        d AS (SELECT order_id, MIN(order_date) AS d FROM retail_orders WHERE order_date IS NOT NULL GROUP BY 1)
        SELECT year(d.d) * 100 + month(d.d) AS m, t.order_total FROM t JOIN d USING (order_id)
        WHERE t.order_total IS NOT NULL""").fetchdf()
    by_month = totals.groupby("m")["order_total"].apply(lambda s: [float(x) for x in s]).to_dict()
    assert {r.order_month for r in got} == set(by_month)
    for r in got:
        vs = by_month[r.order_month]
        assert r.n_orders == len(vs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vs, q, float(v)), (r.order_month, q, v)


def test_sample_by_type_bounds_and_rerun(spark, tables_dir):
    sample = qi.crime_sample_by_type(spark, tables_dir)
    current = current_records(read_table(spark, tables_dir, "crimes"))
    ids = [r.id for r in sample.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert sample.exceptAll(current).count() == 0
    per_type = dict(sample.groupBy(F.coalesce("crime_type", F.lit(""))).count().collect())
    totals = dict(current.groupBy(F.coalesce("crime_type", F.lit(""))).count().collect())
    for t, n in totals.items():
        k = per_type.get(t, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(ids) == sorted(r.id for r in qi.crime_sample_by_type(spark, tables_dir).collect())


def test_ewma_matches_recurrence(spark, tables_dir):
    got = qq.ticker_ewma_close(spark, tables_dir).toPandas()
    clean = qq.ticker_clean_quotes(spark, tables_dir).toPandas().sort_values(["stockticker", "trade_date"])
    expected = []
    for ticker, g in clean.groupby("stockticker"):
        e = None
        for d, c in zip(g["trade_date"], g["closeprice"]):
            e = c if e is None else 0.1 * c + 0.9 * e
            expected.append((ticker, d, e))
    want = pd.DataFrame(expected, columns=["stockticker", "trade_date", "ewma"])
    merged = want.merge(got, on=["stockticker", "trade_date"], how="outer", suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    assert ((merged["ewma_w"] - merged["ewma_g"]).abs() <= 1e-9 * merged["ewma_w"].abs().clip(lower=1)).all()


def test_exact_median_by_group_brute_force(spark):
    import random
    from rowsmith.operators.quantiles import exact_median_by_group
    rng = random.Random(7)
    # Made-up values: a hot group with many rows and repeats, small groups, nulls.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(20000)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 2.0)]
    rows += [("even", float(x)) for x in (5, 1, 9, 7)] + [("apart", 0.5), ("apart", 400.0)]
    rows += [("equal", 30.0)] * 5000
    df = spark.createDataFrame(rows, "g string, v double")
    import statistics
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        want[g] = statistics.median(vals)
    for width in (1.0, 24.0, 1e6):
        got = {r.g: r.median for r in exact_median_by_group(df, ["g"], "v", width=width).collect()}
        assert got == want
