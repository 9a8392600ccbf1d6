"""Small hand-checkable inputs with known answers: quoting, headers, ties, nulls, money.

All rows here are made up for the tests.
"""

import gzip
import glob
import os

from pyspark.sql import functions as F

from rowsmith import schemas, sinks, sources
from rowsmith.plans import feeds, incidents, retail, sql_jobs

ORDERS = [(1, "2020-03-01 00:00:00", 1, "COMPLETE"), (2, "2020-03-01 00:00:00", 1, "CLOSED"),
          (3, "2020-03-01 00:00:00", 2, "PENDING_PAYMENT"), (4, "2020-03-02 00:00:00", 1, "COMPLETE"),
          (5, "2020-03-02 00:00:00", 99, "complete"), (6, "2020-03-02 15:30:00", 1, "CLOSED")]
ITEMS = [(1, 1, 10, 2, "39.98", "19.99"), (2, 2, 10, 1, "19.99", "19.99"), (3, 1, 11, 1, "25.0", "25.0"),
         (4, 2, 12, 250, "25.0", "0.1"), (5, 3, 10, 1, "19.99", "19.99"), (6, 4, 12, 1, "0.1", "0.1"),
         (7, 6, 12, 2, "0.2", "0.1"), (8, 4, 77, 1, "5.0", "5.0"), (9, 5, 10, 1, "19.99", "19.99"),
         (10, 88, 10, 1, "19.99", "19.99")]
PRODUCTS = [(10, 1, "Trail Cap", None, "19.99", "http://example.com/10"),
            (11, 1, "Trail Cap", None, "25.0", "http://example.com/11"),
            (12, 2, 'Peg, 6" steel', None, "0.1", "http://example.com/12"),
            (13, 2, "Unsold Mat", None, "9.0", "http://example.com/13")]
CUSTOMERS = [(1, "Ada", "Moss"), (2, "Bo", "Nye"), (3, "Cy", "Reed"), (4, "Cy", "Reed"),
             (5, "Al", "Reed"), (6, "Di", "de Wit")]


def _retail(spark):
    orders = spark.createDataFrame(ORDERS, "order_id bigint, d string, order_customer_id bigint, order_status string") \
        .select("order_id", F.to_timestamp_ntz("d").alias("order_date"), "order_customer_id", "order_status")
    items = spark.createDataFrame(ITEMS, "a bigint, b bigint, c bigint, q int, s string, p string").select(
        F.col("a").alias("order_item_id"), F.col("b").alias("order_item_order_id"),
        F.col("c").alias("order_item_product_id"), F.col("q").alias("order_item_quantity"),
        F.col("s").cast("decimal(18,2)").alias("order_item_subtotal"),
        F.col("p").cast("decimal(18,2)").alias("order_item_product_price"))
    products = spark.createDataFrame(PRODUCTS, "product_id bigint, product_category_id bigint, product_name string, "
                                               "product_description string, p string, product_image string") \
        .withColumn("product_price", F.col("p").cast("decimal(18,2)")).drop("p")
    customers = spark.createDataFrame(CUSTOMERS, "customer_id bigint, customer_fname string, customer_lname string")
    return orders, items, products, customers


def test_inactive_customers_fixture(spark):
    orders, _, _, customers = _retail(spark)
    want = ["Reed, Al", "Reed, Cy", "Reed, Cy", "de Wit, Di"]
    assert [r.line for r in retail.inactive_customers(customers, orders).collect()] == want
    assert [r.line for r in sql_jobs.inactive_customers_sql(spark, customers, orders).collect()] == want


def test_daily_revenue_per_product_fixture(spark):
    orders, items, products, _ = _retail(spark)
    got = [(str(r.order_day), r.revenue, r.product_name)
           for r in retail.daily_revenue_per_product(orders, items, products).collect()]
    assert got == [("2020-03-01", 59.97, "Trail Cap"), ("2020-03-01", 25.0, 'Peg, 6" steel'),
                   ("2020-03-01", 25.0, "Trail Cap"), ("2020-03-02", 0.3, 'Peg, 6" steel')]


INCIDENT_CSV = '''ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location
1,A1,12/31/2019 11:59:00 PM,001XX ELM,0810,THEFT,SIMPLE,RESIDENCE,false,false,0101,001,1,1,06,100,200,2019,01/05/2020 08:00:00 AM,41.5,-87.5,"(41.5, -87.5)"
2,A2,01/01/2020 12:00:00 AM,,,THEFT,"BAG, PURSE",RESIDENCE,,,,,,,,,,,,,,
3,A3,01/15/2020 01:00:00 PM,,,THEFT,,STREET,,,,,,,,,,,,,,
4,A4,01/16/2020 01:00:00 PM,,,BURGLARY,,RESIDENCE-GARAGE,,,,,,,,,,,,,,
ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location
5,A5,01/17/2020 01:00:00 PM,,,BURGLARY,,RESIDENCE PORCH,,,,,,,,,,,,,,
'''
INCIDENT_CSV_NO_HEADER = '''6,A6,01/18/2020 01:00:00 PM,,,BURGLARY,,"RESIDENCE, YARD",,,,,,,,,,,,,,
7,A7,01/19/2020 01:00:00 PM,,,BATTERY,,RESIDENCE,,,,,,,,,,,,,,
8,A8,2/3/2020 01:00:00 PM,,,ARSON,,RESIDENCE,,,,,,,,,,,,,,
9,A9,02/29/2020 01:00:00 PM,,,BATTERY,,RESIDENTIAL YARD,,,,,,,,,,,,,,
10,A10,02/29/2020 02:00:00 PM,,,,,,,,,,,,,,,,,,,
'''


def _incident_files(tmp_path):
    folder = tmp_path / "incidents"
    folder.mkdir()
    (folder / "part-1.csv").write_text(INCIDENT_CSV)
    (folder / "part-2.csv").write_text(INCIDENT_CSV_NO_HEADER)
    return str(folder)


def test_header_anywhere_and_quoted_commas(spark, tmp_path):
    crimes = sources.scan_drop_header(spark, _incident_files(tmp_path), schemas.CRIMES, feeds.CRIME_HEADER)
    rows = {r.id: r for r in crimes.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[2].description == "BAG, PURSE"
    assert rows[6].location_desc == "RESIDENCE, YARD"
    assert rows[1].location == "(41.5, -87.5)" and rows[1].latitude == 41.5 and rows[1].arrest is False
    assert rows[10].crime_type is None
    monthly = [tuple(r) for r in incidents.monthly_count_by_type(crimes).collect()]
    assert monthly == [(201912, 1, "THEFT"), (202001, 3, "BURGLARY"), (202001, 2, "THEFT"),
                       (202001, 1, "BATTERY"), (202002, 1, ""), (202002, 1, "ARSON"), (202002, 1, "BATTERY")]
    assert [tuple(r) for r in incidents.top_types_by_location_prefix(crimes).collect()] == \
        [("BURGLARY", 3), ("THEFT", 2), ("ARSON", 1)]
    assert [tuple(r) for r in sql_jobs.top_types_by_location_sql(spark, crimes).collect()] == \
        [("THEFT", 2), ("ARSON", 1), ("BATTERY", 1)]
    assert [tuple(r) for r in sql_jobs.type_counts_by_location_sql(spark, crimes).collect()] == \
        [("ARSON", 1), ("BATTERY", 1), ("THEFT", 2)]


def test_feed_lines_reasons(spark):
    header = feeds.CRIME_HEADER
    good = '11,B1,01/02/2020 01:00:00 PM,X,0810,"THEFT","SAY ""HI"", THEN",STREET,true,false,0101,001,1,2,06,1,2,2020,01/03/2020 01:00:00 PM,41.5,-87.5,"(41.5, -87.5)"\r'
    lines = [("f", 1, header), ("f", 2, good), ("f", 3, ""), ("f", 4, header),
             ("f", 5, "12,B2,short"), ("f", 6, good.replace("true", "N/A")), ("f", 7, "x" + good)]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, value string")
    parsed = {r.line_number: r for r in feeds.parse_feed_lines(df).collect()}
    assert sorted(parsed) == [2, 5, 6, 7]
    assert parsed[2].reason is None and parsed[2].description == 'SAY "HI", THEN'
    assert parsed[2].location == "(41.5, -87.5)" and parsed[2].arrest is True and parsed[2].id == 11
    assert parsed[5].reason == "field_count"
    assert parsed[6].reason == "bad_value"
    assert parsed[7].reason == "bad_value"


def test_null_in_middle_column_keeps_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "x"), (2, "b", None)], "a int, b string, c string")
    out = str(tmp_path / "tsv")
    sinks.write_gzip_tsv(df, out, ["a", "b", "c"], max_files=1, order_by=[F.asc("a")])
    parts = sorted(glob.glob(os.path.join(out, "part-*.gz")))
    text = "".join(gzip.open(p, "rt").read() for p in parts)
    assert text.splitlines() == ["1\t\tx", "2\tb\t"]


def test_required_fields_fail_fast(spark, tmp_path):
    import pytest
    folder = tmp_path / "orders"
    folder.mkdir()
    # Made-up order lines; the second is cut short.
    (folder / "part-0").write_text("1,2020-03-01 00:00:00.0,1,COMPLETE\n2,2020-03-01 00:00:00.0\n")
    ok = sources.scan_delimited(spark, str(folder), schemas.RETAIL_ORDERS, strict=False)
    assert ok.count() == 2
    with pytest.raises(Exception):
        sources.scan_delimited(spark, str(folder), schemas.RETAIL_ORDERS,
                               required=["order_customer_id"]).collect()


def test_radius_uses_newest_version(spark):
    from rowsmith.schemas import CRIME_COLUMNS, CRIMES

    def row(i, updated, lat, lon):
        values = {c: None for c in CRIME_COLUMNS}
        values.update(id=i, updated_on=updated, latitude=lat, longitude=lon, crime_type="THEFT")
        return tuple(values[c] for c in CRIME_COLUMNS)
    # Made-up versions: id 1 moved out of the circle, id 2 moved into it, id 3 never in it.
    rows = [row(1, "01/01/2020 01:00:00 PM", 40.25, -90.12), row(1, "01/02/2020 01:00:00 PM", 41.0, -90.12),
            row(2, "01/01/2020 01:00:00 PM", 41.0, -90.12), row(2, "01/02/2020 01:00:00 PM", 40.251, -90.12),
            row(3, "01/01/2020 01:00:00 PM", 40.5, -90.5)]
    got = [(r.id, round(r.distance_km, 3)) for r in incidents.crimes_within_radius(spark.createDataFrame(rows, CRIMES)).collect()]
    assert got == [(2, 0.111)]


def test_jobs_on_raw_text_exports(spark, tmp_path):
    from rowsmith import jobs
    from rowsmith.tables import TextExports
    # Made-up raw exports in the layout of the original text files.
    root = tmp_path / "exports"
    files = {
        "orders": "\n".join(f"{o},{d}.0,{c},{s}" for o, d, c, s in ORDERS),
        "order_items": "\n".join(",".join(str(x) for x in r) for r in ITEMS),
        "products": '10,1,Trail Cap,,19.99,http://example.com/10\n11,1,Trail Cap,,25.0,http://example.com/11\n'
                    '12,2,"Peg, 6"" steel",,0.1,http://example.com/12\n13,2,Unsold Mat,,9.0,http://example.com/13',
        "customers": "\n".join(f"{i},{f},{l},x,x,{i} Elm St,Town,IL,0060{i}" for i, f, l in CUSTOMERS),
        "crimes": INCIDENT_CSV + INCIDENT_CSV_NO_HEADER,
        "nyse": "AAA,02-Jan-2020,10.5,11.25,10.01,11,3000000000\nBBB,02-Jan-2020,123456.789,123457,123456,123456.5,0",
    }
    for folder, text in files.items():
        (root / folder).mkdir(parents=True)
        (root / folder / "part-0").write_text(text + "\n")
    exports = TextExports(str(root))
    jobs.inactive_customers(spark, exports, str(tmp_path / "inactive"))
    lines = [x for p in sorted(glob.glob(str(tmp_path / "inactive" / "part-*"))) for x in open(p).read().splitlines()]
    assert lines == ["Reed, Al", "Reed, Cy", "Reed, Cy", "de Wit, Di"]
    jobs.daily_revenue_per_product(spark, exports, str(tmp_path / "revenue"))
    lines = [x for p in sorted(glob.glob(str(tmp_path / "revenue" / "part-*"))) for x in open(p).read().splitlines()]
    assert lines == ["2020-03-01\t59.97\tTrail Cap", '2020-03-01\t25.0\tPeg, 6" steel',
                     "2020-03-01\t25.0\tTrail Cap", '2020-03-02\t0.3\tPeg, 6" steel']
    jobs.monthly_count_by_type(spark, exports, str(tmp_path / "monthly"))
    lines = [x for p in sorted(glob.glob(str(tmp_path / "monthly" / "part-*.gz")))
             for x in gzip.open(p, "rt").read().splitlines()]
    assert lines[:3] == ["201912\t1\tTHEFT", "202001\t3\tBURGLARY", "202001\t2\tTHEFT"]
    from rowsmith.tables import read_input
    jobs.ticker_csv_to_parquet(spark, read_input(spark, exports, "ticker_lines"), str(tmp_path / "quotes"))
    quotes = spark.read.parquet(str(tmp_path / "quotes")).orderBy("stockticker").collect()
    assert [(q.stockticker, q.volume, q.openprice) for q in quotes] == [("AAA", 3000000000, 10.5),
                                                                        ("BBB", 0, 123456.789)]


def test_feed_reasons_against_python_csv(spark):
    import csv
    import io
    import random
    import re
    from rowsmith.schemas import CRIMES
    rng = random.Random(21)
    kinds = [f.dataType.simpleString() for f in CRIMES.fields]
    samples = {"bigint": ["15000001", "x15", "", "-3"], "int": ["12", "", "1.5"],
               "double": ["41.5", "-87.25", "", "N/A"], "boolean": ["true", "false", "", "N/A", "True"],
               "string": ["THEFT", "BAG, PURSE", 'SAY "HI"', "", " SPACED "]}
    rows = []
    # Made-up export lines: valid, badly typed and cut short.
    for i in range(300):
        fields = [rng.choice(samples[k]) for k in kinds]
        if rng.random() < 0.15:
            fields = fields[:rng.randint(1, 21)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        rows.append(("f", i, buf.getvalue()))
    integer = re.compile(r"^-?[0-9]+$")
    decimal = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")

    def ok(kind, v):
        if v == "":
            return True
        if kind in ("bigint", "int"):
            return bool(integer.match(v))
        if kind == "double":
            return bool(decimal.match(v))
        if kind == "boolean":
            return v in ("true", "false")
        return True

    def reason(line):
        f = next(csv.reader([line]))
        if len(f) != 22:
            return "field_count"
        return None if all(ok(k, v) for k, v in zip(kinds, f)) else "bad_value"
    df = spark.createDataFrame(rows, "file_name string, line_number bigint, value string")
    got = {r.line_number: r.reason for r in feeds.parse_feed_lines(df).collect()}
    assert got == {i: reason(v) for _, i, v in rows if v != ""}
