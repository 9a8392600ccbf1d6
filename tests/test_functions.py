"""Column expressions on small made-up inputs, including the odd spellings found in exports."""

import datetime

from pyspark.sql import functions as F

from rowsmith.functions import csvline, dates, geo, text


def _one(spark, values, expr_fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_incident_timestamps(spark):
    values = ["01/01/2010 10:13:00 AM", "7/4/2014 9:05:00 PM", "12/31/2019 12:00:00 AM",
              "12/31/2019 12:30:00 PM", "02/30/2019 01:00:00 PM", "13/45/2020 01:00:00 PM",
              "N/A", "", None, "02/29/2020 01:02:03 PM"]
    got = _one(spark, values, dates.incident_timestamp)
    assert got == [datetime.datetime(2010, 1, 1, 10, 13), datetime.datetime(2014, 7, 4, 21, 5),
                   datetime.datetime(2019, 12, 31, 0, 0), datetime.datetime(2019, 12, 31, 12, 30),
                   None, None, None, None, None, datetime.datetime(2020, 2, 29, 13, 2, 3)]
    assert _one(spark, values, dates.incident_month) == [201001, 201407, 201912, 201912, None, None,
                                                         None, None, None, 202002]
    assert _one(spark, values, dates.incident_hour) == [10, 21, 0, 12, None, None, None, None, None, 13]


def test_wall_clock_ignores_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        # 2:30 AM on this day does not exist in Chicago; as a wall-clock time it is kept.
        got = _one(spark, ["03/14/2021 02:30:00 AM"], dates.incident_timestamp)
        assert got == [datetime.datetime(2021, 3, 14, 2, 30)]
        df = spark.createDataFrame([("03/14/2021 01:00:00 AM", "03/14/2021 04:00:00 AM")], "a string, b string")
        assert df.select(dates.lag_hours("a", "b")).first()[0] == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_quote_dates(spark):
    got = _one(spark, ["02-Jan-2019", "2-Jan-2019", "02-JAN-2019", "30-Feb-2019", "29-Feb-2016", ""],
               dates.quote_date)
    assert got == [datetime.date(2019, 1, 2), None, None, None, datetime.date(2016, 2, 29), None]


def test_csv_fields(spark):
    lines = ['a,"b, c",d', '"say ""hi""",,x', ',', 'only', '"",z', 'ab"c,d']
    got = _one(spark, lines, csvline.csv_fields)
    assert got == [["a", "b, c", "d"], ['say "hi"', None, "x"], [None, None], ["only"],
                   [None, "z"], ['ab"c', "d"]]


def test_number_parsing(spark):
    values = ["12", "-5", "12.0", " 5", "99999999999999999999", "", None, "1e5"]
    assert _one(spark, values, csvline.parse_long) == [12, -5, None, None, None, None, None, None]
    assert _one(spark, [".5", "5.", "-0.25", "1e5", "N/A", "12"], csvline.parse_double) == \
        [0.5, 5.0, -0.25, None, None, 12.0]
    assert _one(spark, ["true", "false", "True", "N/A"], csvline.parse_boolean) == [True, False, None, None]


def test_text_helpers(spark):
    assert _one(spark, ["  De Wit\t", "ÉLAN", None], text.name_key) == ["de wit", "élan", None]
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(text.format_line(["x", "y", "z"], "\t")).first()[0] == "a\t\tc"
    assert _one(spark, ["01/02/2020 10:00:00 AM"], lambda c: text.split_field(c, "/", 2)) == ["2020 10:00:00 AM"]
    assert _one(spark, ["a b"], lambda c: text.split_field(c, " ", 5)) == [""]


def test_haversine(spark):
    df = spark.createDataFrame([(40.25, -90.12), (41.25, -90.12)], "lat double, lon double")
    d = [r[0] for r in df.select(geo.haversine_km("lat", "lon", 40.25, -90.12)).collect()]
    assert d[0] == 0.0
    assert abs(d[1] - 111.195) < 0.01


def test_csv_fields_round_trip_against_python_csv(spark):
    import csv
    import io
    import random
    rng = random.Random(11)
    # Made-up fields drawn from characters that matter to CSV quoting.
    alphabet = ['a', 'B', ' ', ',', '"', 'é', '1', '-', '(', ')']
    rows, expected = [], []
    for i in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
                  for _ in range(rng.randint(1, 8))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, doublequote=True, lineterminator="").writerow(fields)
        line = buf.getvalue()
        if line == "" or line == '""':
            continue
        rows.append((i, line))
        expected.append((i, [f if f != "" else None for f in fields]))
    df = spark.createDataFrame(rows, "i int, v string")
    got = sorted((r.i, r.f) for r in df.select("i", csvline.csv_fields("v").alias("f")).collect())
    assert got == sorted(expected)


def test_incident_dates_against_python_strptime(spark):
    import random
    rng = random.Random(5)
    # Made-up dates, some impossible, with and without leading zeros.
    values = []
    for _ in range(400):
        m, d, y = rng.randint(0, 13), rng.randint(0, 32), rng.choice([2015, 2016, 2019, 2020])
        h, mi, s = rng.randint(0, 13), rng.randint(0, 59), rng.randint(0, 59)
        pad = rng.random() < 0.5
        md = f"{m:02d}/{d:02d}" if pad else f"{m}/{d}"
        values.append(f"{md}/{y} {h if not pad else f'{h:02d}'}:{mi:02d}:{s:02d} {rng.choice(['AM', 'PM'])}")

    def py(v):
        try:
            return datetime.datetime.strptime(v, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None
    got = _one(spark, values, dates.incident_timestamp)
    assert got == [py(v) for v in values]


def test_quotes_that_start_inside_a_field_or_never_end(spark):
    # Made-up lines; commas inside closed quotes never end a field.
    lines = ['a,pipe "a, b" long,c', 'a,"open, to the end', '"a ""b"", c",d,', ",", "", "a,12\r"]
    fields = spark.createDataFrame([(x,) for x in lines], "v string").select(csvline.csv_fields("v")).collect()
    assert [r[0] for r in fields] == [
        ["a", 'pipe "a, b" long', "c"], ["a", '"open', " to the end"], ['a "b", c', "d", None],
        [None, None], [None], ["a", "12\r"]]


def test_a_number_with_a_line_end_is_no_number(spark):
    row = spark.createDataFrame([("12\r", "12\n", "12")], "a string, b string, c string").select(
        csvline.parse_long("a"), csvline.parse_double("b"), csvline.parse_long("c")).first()
    assert tuple(row) == (None, None, 12)
