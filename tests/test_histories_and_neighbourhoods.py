"""Record histories, events close in place and time, late reports and betas, on made-up rows."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from rowsmith import jobs
from rowsmith.operators.proximity import earlier_nearby
from rowsmith.plans.late_reports import expected_counts
from rowsmith.plans.quotes import market_beta
from rowsmith.streaming import sessions_of, session_slots
from rowsmith.tables import read_table


def kilometres(a, b):
    (p, l), (q, m) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("lat, lon", [(40.2, -90.1), (0.0, 180.0), (89.999, 12.0), (-90.0, 0.0)])
def test_neighbours_match_all_pairs(spark, lat, lon):
    r = random.Random(5)
    wrap = lambda x: (x + 180) % 360 - 180
    wide = 0.03 / max(0.0005, math.cos(math.radians(lat)))
    events = [(i, max(-90.0, min(90.0, lat + r.uniform(-0.03, 0.03))), wrap(lon + r.uniform(-wide, wide)),
               r.randrange(5000)) for i in range(250)]
    events += [(1000 + i, lat, lon, r.choice([100, 1000, 4000])) for i in range(30)]
    table = spark.createDataFrame(events, "id long, latitude double, longitude double, time long")
    found = {row["id"]: (row["n_earlier"], row["last_earlier"])
             for row in earlier_nearby(table, 1.0, 1000, crowd=8).collect()}
    for i, *place, t in events:
        near = [u for j, *other, u in events if 0 < t - u <= 1000 and kilometres(place, other) <= 1.0]
        assert found[i] == (len(near), max(near, default=None))


def test_history_has_no_gaps_and_reruns_change_nothing(spark, tables_dir, tmp_path):
    lines = read_table(spark, tables_dir, "crime_feed_lines")
    crimes = read_table(spark, tables_dir, "crimes")
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    jobs.crime_record_history(crimes, lines.where("file_name < 'm'"), str(tmp_path / "part"), str(tmp_path / "bad"))
    jobs.crime_record_history(crimes, lines, first, str(tmp_path / "bad1"))
    history = spark.read.parquet(first)
    jobs.crime_record_history(history, lines, again, str(tmp_path / "bad2"))
    jobs.crime_record_history(spark.read.parquet(str(tmp_path / "part")), lines, str(tmp_path / "step"),
                              str(tmp_path / "bad3"))
    for other in (again, str(tmp_path / "step")):
        other = spark.read.parquet(other)
        assert history.exceptAll(other).isEmpty() and other.exceptAll(history).isEmpty()
    ids = history.select("id").distinct().count()
    assert history.where("valid_to is null").count() == ids
    assert history.where("valid_to <= valid_from").isEmpty()
    assert history.count() > ids


def test_late_reports_are_expected(spark):
    # Made-up reports: 40 a day, of which a quarter arrive a batch of five days later.
    rows = []
    for d in range(50):
        day = date(2020, 1, 1) + timedelta(d)
        rows += [(len(rows) + i, d // 5 + 1 + (i % 4 == 0), f"{day:%m/%d/%Y} 01:00:00 PM") for i in range(40)]
    rows += [(10 ** 6, 3, "02/30/2020 01:00:00 PM"), (10 ** 6 + 1, 3, None), (10 ** 6 + 2, 2, "01/01/2031 01:00:00 PM")]
    reports = spark.createDataFrame(rows + rows[:500], "report_id long, arrival_batch int, crime_date string")
    found = {r["incident_day"]: r for r in expected_counts(reports, until_batch=6).collect()}
    assert len(found) == 31
    for d in range(30):
        row = found[date(2020, 1, 1) + timedelta(d)]
        assert row["n_reported"] == (30 if d >= 25 else 40)
        assert row["expected_total"] == pytest.approx(40)


def test_beta_of_a_single_ticker_is_one(spark):
    rows = [("AAAA", date(2020, 1, 1) + timedelta(i), x) for i, x in enumerate([0.1, -0.2, 0.05, None])]
    rows += [("AAAA", date(2021, 1, 1), 0.3)] + [("AAAA", date(2022, 1, i), 0.25) for i in (1, 2)]
    table = spark.createDataFrame(rows, "stockticker string, trade_date date, daily_return double")
    found = {r["year"]: (r["n_returns"], r["beta"]) for r in market_beta(table).collect()}
    assert found == {2020: (3, pytest.approx(1)), 2021: (1, None), 2022: (2, None)}


def test_sessions_end_after_half_an_hour(spark):
    at = lambda minutes: datetime(2024, 1, 1, 23, 0) + timedelta(minutes=minutes)
    rows = [(1, at(0), 7), (2, at(30), 7), (2, at(59), 7), (3, at(90), 7), (3, at(90), 7), (4, at(0), 8),
            (5, None, 7), (6, at(1), None)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long")
    found = sessions_of(session_slots(events)).orderBy("user_id", "session_start").collect()
    assert [tuple(r) for r in found] == [(7, at(0), at(59), 2), (7, at(90), at(90), 1), (8, at(0), at(0), 1)]
