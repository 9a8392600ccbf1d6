"""Incident queries over the ``crimes`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans import incidents, late_reports, sql_jobs
from rowsmith.schemas import CRIME_COLUMNS
from rowsmith.tables import read_table


def _crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crimes")


def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return incidents.current_records(_crimes(spark, tables_dir), columns or CRIME_COLUMNS)


def crime_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident id: its newest version by update time, all 22 columns."""
    return _current(spark, tables_dir)


def monthly_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per month and primary type, by month, falling count and type."""
    return incidents.monthly_count_by_type(_crimes(spark, tables_dir))


def monthly_count_by_type_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly counts computed by one SQL statement over a registered view; same rows
    and order.
    """
    return sql_jobs.monthly_count_by_type_sql(spark, _crimes(spark, tables_dir))


def top_types_by_location_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent types where the location description starts with RESIDENCE."""
    return incidents.top_types_by_location_prefix(_crimes(spark, tables_dir))


def top_types_by_location_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent types where the location description is exactly RESIDENCE, by
    SQL.
    """
    return sql_jobs.top_types_by_location_sql(spark, _crimes(spark, tables_dir))


def type_counts_by_location_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type counts where the location description is exactly RESIDENCE, first ten types
    by name, by SQL.
    """
    return sql_jobs.type_counts_by_location_sql(spark, _crimes(spark, tables_dir))


def crime_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the incident table."""
    return incidents.crime_count_all(_crimes(spark, tables_dir))


def crime_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, exact empty strings and distinct values of every incident column."""
    return incidents.field_completeness(_crimes(spark, tables_dir))


def report_lag_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, exact median and maximum hours from incident to last update, per type."""
    return incidents.report_lag_by_type(
        _current(spark, tables_dir, "crime_type", "crime_date", "updated_on"))


def approx_report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile reporting lag per type."""
    return incidents.approx_report_lag_quantiles(
        _current(spark, tables_dir, "crime_type", "crime_date", "updated_on"))


def location_desc_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and raw spellings per cleaned (trimmed, upper-cased) location description."""
    return incidents.location_desc_normalized_counts(
        _current(spark, tables_dir, "location_desc"))


def top_blocks_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten street blocks with most incidents in each year, ranked."""
    return incidents.top_blocks_per_year(
        _current(spark, tables_dir, "year", "block"))


def arrest_rate_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, known and true arrest flags and arrest rate per year and type."""
    return incidents.arrest_rate_by_type_year(
        _current(spark, tables_dir, "year", "crime_type", "arrest"))


def crimes_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per hour of the day and domestic flag."""
    return incidents.crimes_by_hour_of_day(
        _current(spark, tables_dir, "crime_date", "domestic"))


def top_types_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent types in each district, ranked."""
    return incidents.top_types_per_district(
        _current(spark, tables_dir, "district", "crime_type"))


def domestic_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, known and true domestic flags and domestic share per month."""
    return incidents.domestic_share_by_month(
        _current(spark, tables_dir, "crime_date", "domestic"))


def community_area_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and arrests per community area and year."""
    return incidents.community_area_year_counts(
        _current(spark, tables_dir, "community_area", "year", "arrest"))


def type_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per type and year with the previous year's count and the relative change."""
    return incidents.type_year_over_year(
        _current(spark, tables_dir, "crime_type", "year"))


def crimes_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 2 km of (40.25, -90.12) with their great-circle distance."""
    return incidents.crimes_within_radius(_crimes(spark, tables_dir))


def grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty 0.01-degree map cells with most incidents, ranked."""
    return incidents.grid_hotspots(
        _current(spark, tables_dir, "latitude", "longitude"))


def case_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers carried by two or more incident ids."""
    return incidents.case_number_conflicts(_crimes(spark, tables_dir))


def crime_monthly_rolling_12(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month incident totals per type and month."""
    return incidents.monthly_rolling_12(monthly_count_by_type(spark, tables_dir))


def approx_distinct_blocks_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct street blocks per type (within 5%, exact below 100)."""
    return incidents.approx_distinct_blocks_per_type(_crimes(spark, tables_dir))


def approx_heavy_beats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beats holding about 1% or more of all incident rows, with their counts."""
    return incidents.approx_heavy_beats(_crimes(spark, tables_dir))


def crime_sample_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of current records, thinned at the same rate in every type."""
    return incidents.sample_by_type(_current(spark, tables_dir))


def near_repeat_burglaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other burglaries happened within 1 km in the 30 days before each burglary."""
    return incidents.near_repeats(_current(spark, tables_dir, "crime_type", "crime_date", "latitude", "longitude"))


def expected_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per day reported up to batch 6 of the live reports, and how many to expect."""
    return late_reports.expected_counts(read_table(spark, tables_dir, "incident_reports"), until_batch=6)


# The same results in plain SQL over a view named ``crimes``.

INCIDENT_TS = "try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')"

CURRENT_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY {INCIDENT_TS.format(c='updated_on')} DESC) AS rn
  FROM crimes) WHERE rn = 1
"""

MONTHLY_COUNT_BY_TYPE_SQL = f"""
SELECT CAST(year(ts) * 100 + month(ts) AS INTEGER) AS crime_month, COUNT(*) AS crime_count,
       COALESCE(crime_type, '') AS crime_type
FROM (SELECT {INCIDENT_TS.format(c='crime_date')} AS ts, crime_type FROM crimes)
GROUP BY 1, 3
ORDER BY crime_month ASC NULLS FIRST, crime_count DESC, crime_type
"""

TOP_TYPES_BY_LOCATION_PREFIX_SQL = """
SELECT COALESCE(crime_type, '') AS crime_type, COUNT(*) AS num_incidents
FROM crimes WHERE starts_with(location_desc, 'RESIDENCE')
GROUP BY 1 ORDER BY num_incidents DESC, crime_type LIMIT 3
"""

TOP_TYPES_BY_LOCATION_SQL = """
SELECT COALESCE(crime_type, '') AS crime_type, COUNT(*) AS number_of_incident
FROM crimes WHERE location_desc = 'RESIDENCE'
GROUP BY 1 ORDER BY number_of_incident DESC, crime_type LIMIT 3
"""

TYPE_COUNTS_BY_LOCATION_SQL = """
SELECT COALESCE(crime_type, '') AS crime_type, COUNT(*) AS num_incidents
FROM crimes WHERE location_desc = 'RESIDENCE'
GROUP BY 1 ORDER BY crime_type LIMIT 10
"""

CRIME_COUNT_ALL_SQL = "SELECT COUNT(*) AS n_rows FROM crimes"

def _completeness_sql() -> str:
    from rowsmith.schemas import CRIMES
    parts = []
    for f in CRIMES.fields:
        empty = f"COUNT(*) FILTER (WHERE {f.name} = '')" if f.dataType.simpleString() == "string" else "0"
        parts.append(f"SELECT '{f.name}' AS column_name, COUNT(*) AS n_rows, "
                     f"COUNT(*) - COUNT({f.name}) AS n_null, {empty} AS n_empty, "
                     f"COUNT(DISTINCT {f.name}) AS n_distinct FROM crimes")
    return "\nUNION ALL\n".join(parts)


CRIME_FIELD_COMPLETENESS_SQL = _completeness_sql()

LAG_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL})
SELECT COALESCE(crime_type, '') AS crime_type,
       (epoch({INCIDENT_TS.format(c='updated_on')})
         - epoch({INCIDENT_TS.format(c='crime_date')})) / 3600.0 AS lag_hours
FROM cur WHERE {INCIDENT_TS.format(c='crime_date')} IS NOT NULL
"""

REPORT_LAG_BY_TYPE_SQL = f"""
SELECT crime_type, COUNT(*) AS n_records, CAST(MEDIAN(lag_hours) AS DOUBLE) AS median_lag_hours,
       MAX(lag_hours) AS max_lag_hours
FROM ({LAG_SQL}) GROUP BY 1
"""

LOCATION_DESC_NORMALIZED_COUNTS_SQL = f"""
SELECT COALESCE(upper(regexp_replace(location_desc, '^\\s+|\\s+$', '', 'g')), '') AS location_key,
       COUNT(*) AS n_incidents,
       COUNT(DISTINCT location_desc) + MAX(CASE WHEN location_desc IS NULL THEN 1 ELSE 0 END) AS n_spellings
FROM ({CURRENT_RECORDS_SQL}) GROUP BY 1
"""

TOP_BLOCKS_PER_YEAR_SQL = f"""
WITH c AS (SELECT year, block, COUNT(*) AS n_incidents FROM ({CURRENT_RECORDS_SQL})
           WHERE year IS NOT NULL AND block IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY n_incidents DESC, block) AS rank FROM c)
SELECT year, CAST(rank AS INTEGER) AS rank, block, n_incidents FROM r WHERE rank <= 10
"""

ARREST_RATE_BY_TYPE_YEAR_SQL = f"""
SELECT year, COALESCE(crime_type, '') AS crime_type, COUNT(*) AS n_incidents,
       COUNT(arrest) AS n_known, COUNT(*) FILTER (WHERE arrest) AS n_arrests,
       CASE WHEN COUNT(arrest) > 0 THEN (COUNT(*) FILTER (WHERE arrest)) / COUNT(arrest) END AS arrest_rate
FROM ({CURRENT_RECORDS_SQL}) GROUP BY 1, 2
"""

CRIMES_BY_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour({INCIDENT_TS.format(c='crime_date')}) AS INTEGER) AS hour, domestic, COUNT(*) AS n_incidents
FROM ({CURRENT_RECORDS_SQL}) WHERE {INCIDENT_TS.format(c='crime_date')} IS NOT NULL GROUP BY 1, 2
"""

TOP_TYPES_PER_DISTRICT_SQL = f"""
WITH c AS (SELECT district, COALESCE(crime_type, '') AS crime_type, COUNT(*) AS n_incidents
           FROM ({CURRENT_RECORDS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY district ORDER BY n_incidents DESC, crime_type) AS rank FROM c)
SELECT district, CAST(rank AS INTEGER) AS rank, crime_type, n_incidents FROM r WHERE rank <= 3
"""

DOMESTIC_SHARE_BY_MONTH_SQL = f"""
SELECT CAST(year(ts) * 100 + month(ts) AS INTEGER) AS crime_month, COUNT(*) AS n_incidents,
       COUNT(domestic) AS n_known, COUNT(*) FILTER (WHERE domestic) AS n_domestic,
       CASE WHEN COUNT(domestic) > 0 THEN (COUNT(*) FILTER (WHERE domestic)) / COUNT(domestic) END AS domestic_share
FROM (SELECT {INCIDENT_TS.format(c='crime_date')} AS ts, domestic FROM ({CURRENT_RECORDS_SQL})) GROUP BY 1
"""

COMMUNITY_AREA_YEAR_COUNTS_SQL = f"""
SELECT community_area, year, COUNT(*) AS n_incidents, COUNT(*) FILTER (WHERE arrest) AS n_arrests
FROM ({CURRENT_RECORDS_SQL}) GROUP BY 1, 2
"""

TYPE_YEAR_OVER_YEAR_SQL = f"""
WITH c AS (SELECT COALESCE(crime_type, '') AS crime_type, year, COUNT(*) AS n_incidents
           FROM ({CURRENT_RECORDS_SQL}) WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT c.crime_type, c.year, c.n_incidents, COALESCE(p.n_incidents, 0) AS prev_incidents,
       CASE WHEN COALESCE(p.n_incidents, 0) > 0 THEN (c.n_incidents - p.n_incidents) / p.n_incidents END AS pct_change
FROM c LEFT JOIN c p ON p.crime_type = c.crime_type AND p.year = c.year - 1
"""

CRIMES_WITHIN_RADIUS_SQL = f"""
SELECT id, crime_type, d AS distance_km FROM (
  SELECT id, crime_type,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(40.25) - radians(latitude)) / 2), 2)
           + cos(radians(latitude)) * cos(radians(40.25))
             * pow(sin((radians(-90.12) - radians(longitude)) / 2), 2)))) AS d
  FROM ({CURRENT_RECORDS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE d <= 2.0
"""

GRID_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
                  CAST(floor(longitude * 100) AS INTEGER) AS cell_lon, COUNT(*) AS n_incidents
           FROM ({CURRENT_RECORDS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n_incidents DESC, cell_lat, cell_lon) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, n_incidents FROM r WHERE rank <= 20
"""

CASE_NUMBER_CONFLICTS_SQL = """
SELECT case_number, COUNT(DISTINCT id) AS n_ids, MIN(id) AS min_id, MAX(id) AS max_id
FROM crimes WHERE case_number IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""

CRIME_MONTHLY_ROLLING_12_SQL = f"""
WITH m AS (SELECT * FROM ({MONTHLY_COUNT_BY_TYPE_SQL}) WHERE crime_month IS NOT NULL),
i AS (SELECT *, (crime_month // 100) * 12 + crime_month % 100 - 1 AS mi FROM m)
SELECT a.crime_type, a.crime_month, a.crime_count, CAST(SUM(b.crime_count) AS BIGINT) AS rolling_12,
       CAST(COUNT(*) AS INTEGER) AS n_months
FROM i a JOIN i b ON b.crime_type = a.crime_type AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY 1, 2, 3
"""

ARRESTS_PER_DISTRICT_SQL = f"""
SELECT district, COUNT(*) AS n_records, COUNT(*) FILTER (WHERE arrest) AS n_arrests
FROM ({CURRENT_RECORDS_SQL}) GROUP BY 1
"""


def crime_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current record as a one-line JSON object of its non-null columns."""
    return incidents.json_export(_current(spark, tables_dir))


def crime_parquet_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current records partitioned by year to scratch space and read them back."""
    from rowsmith.jobs import crime_parquet_by_year as write
    from rowsmith.schemas import CRIMES
    from rowsmith.session import scratch_path
    target = scratch_path(spark, "crimes-by-year")
    write(spark, tables_dir, target)
    return spark.read.schema(CRIMES).parquet(target).select(*CRIME_COLUMNS)

NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH b AS (SELECT id, try_strptime(crime_date, '%m/%d/%Y %I:%M:%S %p') AS t,
                  radians(latitude) AS lat, radians(longitude) AS lon
           FROM ({CURRENT_RECORDS_SQL})
           WHERE upper(regexp_replace(crime_type, '^\\s+|\\s+$', '', 'g')) = 'BURGLARY'
             AND latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT x.id, y.t FROM b x JOIN b y ON y.t < x.t AND y.t >= x.t - INTERVAL 720 HOUR
      AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin((x.lat - y.lat) / 2), 2)
          + cos(x.lat) * cos(y.lat) * pow(sin((x.lon - y.lon) / 2), 2)))) <= 1.0)
SELECT b.id, COUNT(n.t) AS n_earlier, MAX(n.t) AS last_earlier
FROM b LEFT JOIN n USING (id) WHERE b.t IS NOT NULL GROUP BY 1
"""
