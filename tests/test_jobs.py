"""File layouts of the jobs: part counts, order across files, compression, JSON keys, types."""

import glob
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith import jobs
from rowsmith.functions.text import plain_number
from rowsmith.plans import incidents, quotes
from rowsmith.queries import feeds as qf
from rowsmith.queries import incidents as qi
from rowsmith.queries import retail as qr
from rowsmith.schemas import CRIMES
from rowsmith.tables import read_table


def _parts(path, suffix=""):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if p.endswith(suffix))


def _lines(path):
    out = []
    for p in _parts(path):
        opener = gzip.open if p.endswith(".gz") else open
        with opener(p, "rt", encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_inactive_customers_one_file_in_order(spark, tables_dir, tmp_path):
    out = str(tmp_path / "inactive")
    jobs.inactive_customers(spark, tables_dir, out)
    assert len(_parts(out)) == 1
    expected = [r.line for r in qr.inactive_customers(spark, tables_dir).collect()]
    assert _lines(out) == expected
    with pytest.raises(Exception):
        jobs.inactive_customers(spark, tables_dir, out)
    jobs.inactive_customers(spark, tables_dir, out, overwrite=True, use_sql=True)
    assert _lines(out) == expected


def test_daily_revenue_at_most_two_ordered_files(spark, tables_dir, tmp_path):
    out = str(tmp_path / "revenue")
    jobs.daily_revenue_per_product(spark, tables_dir, out)
    assert 1 <= len(_parts(out)) <= 2
    rows = qr.daily_revenue_per_product(spark, tables_dir).collect()
    expected = [f"{r.order_day}\t{'' if r.revenue is None else r.revenue}\t{r.product_name or ''}" for r in rows]
    got = _lines(out)
    assert got == expected


def test_large_amounts_are_written_in_plain_digits(spark):
    amounts = [(12345678.9,), (100.0,), (299.95,), (-0.5,), (None,)]
    shown = spark.createDataFrame(amounts, "v double").select(plain_number("v")).collect()
    assert [r[0] for r in shown] == ["12345678.9", "100.0", "299.95", "-0.5", None]


def _read(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_jobs_with_a_quarantine_write_both_outputs_and_can_run_again(spark, tables_dir, tmp_path):
    crimes, feed, quotes = (read_table(spark, tables_dir, name)
                            for name in ("crimes", "crime_feed_lines", "ticker_lines"))
    runs = {
        "ingest": lambda *out: jobs.crime_feed_ingest(spark, feed, *out, overwrite=True),
        "upsert": lambda *out: jobs.crime_feed_upsert(spark, crimes, feed, *out, overwrite=True),
        "quotes": lambda *out: jobs.ticker_quarantine(spark, quotes, *out, overwrite=True),
        "orders": lambda *out: jobs.retail_orders_validate(spark, tables_dir, *out, overwrite=True),
        "items": lambda *out: jobs.order_items_validate(spark, tables_dir, *out, overwrite=True),
    }
    done = {}
    for name, run in runs.items():
        out = [str(tmp_path / name), str(tmp_path / f"{name}-bad")]
        run(*out)
        done[name] = [_read(spark, path) for path in out]
        assert all(done[name]), name
        if name == "upsert":
            run(*out)
            assert [_read(spark, path) for path in out] == done[name]
    columns = CRIMES.fieldNames()
    merged = qf.crime_feed_upsert(spark, tables_dir).select(*columns)
    assert spark.read.parquet(str(tmp_path / "upsert")).select(*columns).exceptAll(merged).isEmpty()
    assert len(done["upsert"][0]) == merged.count()
    assert len(done["ingest"][0]) == qf.crime_feed_ingest(spark, tables_dir).count()
    assert len(done["ingest"][1]) == len(done["upsert"][1]) == qf.crime_feed_quarantine(spark, tables_dir).count()
    assert len(done["quotes"][0]) + len(done["quotes"][1]) == quotes.count()
    for name, table, key in (("orders", "retail_orders", "order_id"), ("items", "order_items", "order_item_id")):
        good, bad = (spark.read.parquet(str(tmp_path / x)).select(key).distinct() for x in (name, f"{name}-bad"))
        assert good.intersect(bad).isEmpty()
        assert good.count() + bad.count() == read_table(spark, tables_dir, table).select(key).distinct().count()


def test_monthly_counts_gzip_and_strict(spark, tables_dir, tmp_path):
    out = str(tmp_path / "monthly")
    jobs.monthly_count_by_type(spark, tables_dir, out)
    parts = _parts(out, ".gz")
    assert 1 <= len(parts) <= 2 and len(parts) == len(_parts(out))
    got = _lines(out)
    rows = qi.monthly_count_by_type(spark, tables_dir).collect()
    assert got == ["\t".join(["" if r.crime_month is None else str(r.crime_month), str(r.crime_count),
                              r.crime_type]) for r in rows]
    with pytest.raises(Exception):
        jobs.monthly_count_by_type(spark, tables_dir, str(tmp_path / "strict"), strict=True)
    sql_out = str(tmp_path / "monthly_sql")
    jobs.monthly_count_by_type_sql(spark, tables_dir, sql_out)
    assert len(_parts(sql_out, ".gz")) == 1 and _lines(sql_out) == got


def test_top_types_json_keys(spark, tables_dir, tmp_path):
    out = str(tmp_path / "top3")
    jobs.top_types_by_location_prefix(spark, tables_dir, out)
    objs = [json.loads(x) for x in _lines(out)]
    rows = qi.top_types_by_location_prefix(spark, tables_dir).collect()
    assert objs == [{"Crime Type": r.crime_type, "Number of Incidents": r.num_incidents} for r in rows]
    out2 = str(tmp_path / "top3sql")
    jobs.top_types_by_location_sql(spark, tables_dir, out2)
    assert len(_parts(out2)) == 1
    rows2 = qi.top_types_by_location_sql(spark, tables_dir).collect()
    assert [json.loads(x) for x in _lines(out2)] == [r.asDict() for r in rows2]


def test_ticker_parquet_types_and_strict(spark, tables_dir, tmp_path):
    from rowsmith.tables import read_table
    lines = read_table(spark, tables_dir, "ticker_lines")
    with pytest.raises(Exception):
        jobs.ticker_csv_to_parquet(spark, lines, str(tmp_path / "strict"))
    out = str(tmp_path / "quotes")
    jobs.ticker_csv_to_parquet(spark, lines, out, strict=False)
    files = _parts(out, ".parquet")
    assert len(files) == 1
    schema = pq.read_schema(files[0])
    assert str(schema.field("volume").type) == "int64"
    assert str(schema.field("openprice").type) == "double"
    assert pq.read_metadata(files[0]).num_rows == lines.count()


def test_quote_lines_made_up_cases(spark):
    # Made-up quote lines covering the malformed cases.
    rows = [("f", 1, "AAA,02-Jan-2019,10.5,11.25,10.01,11,3000000000"),
            ("f", 2, "BBB,02-Jan-2019,123456.789,123457,123456,123456.5,0"),
            ("f", 3, "CCC,02-Jan-2019,N/A,1,1,1,5"),
            ("f", 4, "DDD,02-Jan-2019,1,1,1,1"),
            ("f", 5, "EEE,02-Jan-2019,1,1,1,1,12.0"),
            ("f", 6, "FFF,02-Jan-2019,,1,1,1,5,extra")]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, value string")
    got = {r.line_number: r for r in quotes.quotes_checked(lines).collect()}
    assert got[1].volume == 3000000000 and got[1].reason is None
    assert got[2].openprice == 123456.789 and got[2].volume == 0
    assert got[3].reason == "bad_number" and got[3].openprice is None
    assert got[4].reason == "field_count"
    assert got[5].reason == "bad_number"
    assert got[6].reason == "field_count"
    lenient = {r.line_number: r for r in quotes.quotes_lenient(lines).collect()}
    assert lenient[4].volume is None and lenient[4].closeprice == 1.0
    assert lenient[5].volume is None
    assert lenient[6].openprice is None and lenient[6].volume == 5


def test_parquet_by_year_and_json_export(spark, tables_dir, tmp_path):
    out = str(tmp_path / "by_year")
    jobs.crime_parquet_by_year(spark, tables_dir, out)
    with pytest.raises(Exception):
        jobs.crime_parquet_by_year(spark, tables_dir, out)
    jobs.crime_parquet_by_year(spark, tables_dir, out, overwrite=True)
    back = qi.crime_parquet_by_year(spark, tables_dir)
    current = qi.crime_current_records(spark, tables_dir)
    assert back.count() == current.count()
    assert back.exceptAll(current).count() == 0
    assert spark.read.parquet(out).count() == current.count()
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(out, "year=*"))}
    years = {r.year for r in current.select("year").distinct().collect()}
    assert len(folders) == len(years)
    exported = {r.id: json.loads(r.json) for r in qi.crime_json_export(spark, tables_dir).collect()}
    for r in current.limit(200).collect():
        want = {k: v for k, v in r.asDict().items() if v is not None}
        assert exported[r.id] == want
    jout = str(tmp_path / "json")
    jobs.crime_json_export(spark, tables_dir, jout)
    assert len(_lines(jout)) == current.count()


def test_incident_fixture_rows(spark):
    # Made-up incident rows: quoted commas, missing leading zeros, an impossible date, null type.
    cols = "id bigint, crime_date string, crime_type string, location_desc string"
    rows = [(1, "12/31/2019 11:59:00 PM", "THEFT", "RESIDENCE"),
            (2, "01/01/2020 12:00:00 AM", "THEFT", "RESIDENCE"),
            (3, "01/15/2020 01:00:00 PM", "THEFT", "STREET"),
            (4, "01/16/2020 01:00:00 PM", "BURGLARY", "RESIDENCE-GARAGE"),
            (5, "01/17/2020 01:00:00 PM", "BURGLARY", "RESIDENCE PORCH"),
            (6, "01/18/2020 01:00:00 PM", "BURGLARY", "RESIDENCE, YARD"),
            (7, "01/19/2020 01:00:00 PM", "BATTERY", "RESIDENCE"),
            (8, "2/3/2020 01:00:00 PM", "ARSON", "RESIDENCE"),
            (9, "02/29/2020 01:00:00 PM", "BATTERY", "RESIDENTIAL YARD"),
            (10, "02/29/2020 02:00:00 PM", None, None),
            (11, "13/45/2020 01:00:00 PM", "THEFT", "STREET")]
    df = spark.createDataFrame(rows, cols)
    monthly = [tuple(r) for r in incidents.monthly_count_by_type(df).collect()]
    assert monthly == [(None, 1, "THEFT"), (201912, 1, "THEFT"), (202001, 3, "BURGLARY"),
                       (202001, 2, "THEFT"), (202001, 1, "BATTERY"), (202002, 1, ""),
                       (202002, 1, "ARSON"), (202002, 1, "BATTERY")]
    top = [tuple(r) for r in incidents.top_types_by_location_prefix(df).collect()]
    assert top == [("BURGLARY", 3), ("THEFT", 2), ("ARSON", 1)]
    with pytest.raises(Exception):
        incidents.monthly_count_by_type(df, strict=True).collect()
    assert incidents.monthly_count_by_type(df.where(F.col("id") != 11), strict=True).count() == 7


def test_command_line_runs_a_job(spark, tables_dir, tmp_path):
    from rowsmith.__main__ import main
    out = str(tmp_path / "cli_monthly")
    assert main(["monthly_count_by_type", "--tables", tables_dir, "--out", out]) == 0
    assert len(_parts(out, ".gz")) >= 1
    with pytest.raises(Exception):
        main(["monthly_count_by_type", "--tables", tables_dir, "--out", str(tmp_path / "strict"), "--strict"])


def test_quote_checks_against_python(spark):
    import random
    import re
    rng = random.Random(9)
    # Made-up quote lines built from valid and malformed pieces.
    pieces = ["10.5", "11", "N/A", "", "12.0", "-0.25", ".5", "5.", "1e5", "abc", "3000000000",
              "99999999999999999999"]
    rows = []
    for i in range(400):
        n = rng.choice([5, 6, 7, 7, 7, 8])
        fields = ["ABCD", "02-Jan-2019"] + [rng.choice(pieces) for _ in range(n - 2)]
        rows.append(("f", i, ",".join(fields)))
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, value string")
    decimal = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    integer = re.compile(r"^-?[0-9]+$")

    def reason(value):
        f = value.split(",")
        if len(f) != 7:
            return "field_count"
        if not all(decimal.match(x) for x in f[2:6]):
            return "bad_number"
        if not integer.match(f[6]) or not -2 ** 63 <= int(f[6]) < 2 ** 63:
            return "bad_number"
        return None
    got = {r.line_number: r.reason for r in quotes.quotes_checked(lines).collect()}
    assert got == {i: reason(v) for _, i, v in rows}
