"""Plan shapes that matter at scale, and laws the results must obey."""

import re

from pyspark.sql import functions as F

from rowsmith.plans import feeds, households, incidents, retail
from rowsmith.operators.relational import top_k_per_group
from rowsmith.operators.versions import latest_per_key
from rowsmith.queries import feeds as qf
from rowsmith.queries import incidents as qi
from rowsmith.queries import quotes as qq
from rowsmith.queries import retail as qr
from rowsmith.tables import TextExports, read_table


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_relational_queries(spark, tables_dir):
    for q in (qr.inactive_customers, qr.daily_revenue_per_product, qi.monthly_count_by_type,
              qi.crime_current_records, qf.crime_feed_upsert, qq.ticker_clean_quotes,
              qi.report_lag_by_type):
        plan = _plan(q(spark, tables_dir))
        assert "EvalPython" not in plan and "InPandas" not in plan, q.__name__


def test_inactive_customers_plan_is_anti_join(spark, tables_dir):
    plan = _plan(qr.inactive_customers(spark, tables_dir))
    assert "LeftAnti" in plan and "LeftOuter" not in plan


def test_top_three_is_take_ordered(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(qi.top_types_by_location_prefix(spark, tables_dir))


def test_top_k_per_group_limits_before_shuffle(spark, tables_dir):
    counts = (read_table(spark, tables_dir, "crimes").groupBy("district", "crime_type")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["district"], [F.desc("n"), F.asc("crime_type")], 3)
    assert "WindowGroupLimit" in _plan(ranked)


def test_latest_version_combines_before_shuffle(spark, tables_dir):
    plan = qi.crime_current_records(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_sql_and_dataframe_forms_agree_row_for_row(spark, tables_dir):
    assert qr.inactive_customers(spark, tables_dir).collect() == qr.inactive_customers_sql(spark, tables_dir).collect()
    assert qi.monthly_count_by_type(spark, tables_dir).collect() == \
        qi.monthly_count_by_type_sql(spark, tables_dir).collect()


def test_monthly_counts_add_up_and_ignore_time_zone(spark, tables_dir):
    rows = qi.monthly_count_by_type(spark, tables_dir).collect()
    assert sum(r.crime_count for r in rows) == read_table(spark, tables_dir, "crimes").count()
    lag = sorted(qi.report_lag_by_type(spark, tables_dir).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert qi.monthly_count_by_type(spark, tables_dir).collect() == rows
        assert sorted(qi.report_lag_by_type(spark, tables_dir).collect()) == lag
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    before = sorted(qr.daily_revenue_per_product(spark, tables_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(qr.daily_revenue_per_product(spark, tables_dir).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_adding_orders_never_adds_inactive_customers(spark, tables_dir):
    customers = read_table(spark, tables_dir, "customers")
    orders = read_table(spark, tables_dir, "retail_orders")
    before = retail.inactive_customers(customers, orders).collect()
    assert before
    extra = spark.createDataFrame([(10 ** 12, None, before[0].customer_id, "PENDING")], orders.schema)
    after = retail.inactive_customers(customers, orders.unionByName(extra)).collect()
    assert [r.customer_id for r in after] == [r.customer_id for r in before
                                              if r.customer_id != before[0].customer_id]


def test_upsert_is_idempotent(spark, tables_dir):
    crimes = read_table(spark, tables_dir, "crimes")
    feed = feeds.good_rows(feeds.parse_feed_lines(read_table(spark, tables_dir, "crime_feed_lines")))
    once = feeds.upsert(crimes, feed)
    twice = feeds.upsert(once, feed)
    assert once.count() == twice.count() == crimes.select("id").union(feed.select("id")).distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_hot_key_versions(spark):
    # Made-up versions: one id holds a third of all rows.
    rows = [(1, f"v{i}", i) for i in range(3000)] + [(k, "only", 0) for k in range(2, 6002)]
    df = spark.createDataFrame(rows, "id bigint, payload string, version int")
    latest = latest_per_key(df, ["id"], [F.col("version")])
    got = {r.id: r.payload for r in latest.collect()}
    assert len(got) == 6001 and got[1] == "v2999" and got[2] == "only"


def test_hot_household(spark):
    # Made-up customers: a third share one address, the rest are alone.
    rows = [(i, f"f{i}", f"l{i}", "1 Main St", "00001") for i in range(1, 1001)]
    rows += [(i, f"f{i}", f"l{i}", f"{i} Side St", "00002") for i in range(1001, 3001)]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_fname string, customer_lname string, "
                                     "customer_street string, customer_zipcode string")
    got = {r.customer_id: (r.household_id, r.household_size) for r in households.customer_households(df).collect()}
    assert all(got[i] == (1, 1000) for i in range(1, 1001))
    assert all(got[i] == (i, 1) for i in range(1001, 3001))


def test_current_records_count_law(spark, tables_dir):
    crimes = read_table(spark, tables_dir, "crimes")
    assert incidents.current_records(crimes).count() == crimes.select("id").distinct().count()


def test_reports_read_only_the_columns_they_use(spark, tables_dir):
    plan = qi.top_blocks_per_year(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReadSchema: struct<([^>]*)>", plan)) == {
        "id:bigint,block:string,year:int,updated_on:string"}


def test_no_sort_for_the_whole_result_below_a_ranking(spark, tables_dir):
    plan = qr.top_products_per_day(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan


def test_a_radius_reaches_across_the_date_line(spark, tables_dir):
    near = spark.createDataFrame(  # made-up places on both sides of the date line
        [(1, "A", 10.0, 179.999, "01/01/2020 01:00:00 AM"), (2, "A", 10.0, -179.999, "01/01/2020 01:00:00 AM"),
         (3, "A", 10.0, 0.0, "01/01/2020 01:00:00 AM")],
        "id long, crime_type string, latitude double, longitude double, updated_on string")
    for centre in (179.9999, -179.9999):
        found = incidents.crimes_within_radius(near, lat=10.0, lon=centre, radius_km=1.0)
        assert {r.id for r in found.collect()} == {1, 2}


def test_later_lines_of_a_text_export_have_greater_numbers(spark, tmp_path):
    lines = [f"line {i}" for i in range(2000)]  # made up
    (tmp_path / "nyse").mkdir()
    (tmp_path / "nyse" / "2019.csv").write_text("\n".join(lines))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = TextExports(str(tmp_path)).read(spark, "ticker_lines").orderBy("line_number").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert [r.value for r in rows] == lines and len({r.line_number for r in rows}) == 2000
