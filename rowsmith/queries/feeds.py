"""Incident feed queries over ``crime_feed_lines`` and ``crimes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith import jobs
from rowsmith.plans import feeds
from rowsmith.schemas import CRIME_COLUMNS
from rowsmith.session import scratch_path
from rowsmith.tables import read_table


def crime_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good incident export lines as typed rows keyed by file and line number."""
    return feeds.good_rows(feeds.parse_feed_lines(read_table(spark, tables_dir, "crime_feed_lines")))


def crime_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected incident export lines with the reason."""
    return feeds.quarantine(feeds.parse_feed_lines(read_table(spark, tables_dir, "crime_feed_lines")))


def crime_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table merged with the export lines: newest version per id, the feed
    winning ties.
    """
    parsed = feeds.parse_feed_lines(read_table(spark, tables_dir, "crime_feed_lines"))
    return feeds.upsert(read_table(spark, tables_dir, "crimes"), feeds.good_rows(parsed))


def crime_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every incident record with its period, written as a table and read back."""
    history, rejected = scratch_path(spark, "history"), scratch_path(spark, "history-rejected")
    jobs.crime_record_history(read_table(spark, tables_dir, "crimes"),
                              read_table(spark, tables_dir, "crime_feed_lines"), history, rejected)
    return spark.read.parquet(history).select(*CRIME_COLUMNS, "valid_from", "valid_to")


# The same results in plain SQL over views named ``crime_feed_lines`` and ``crimes``.

def _feed_sql() -> str:
    from rowsmith.plans.feeds import CRIME_HEADER
    from rowsmith.schemas import CRIMES
    checks = {
        "bigint": r"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END",
        "int": r"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END",
        "double": r"CASE WHEN regexp_full_match({x}, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
                  r"THEN TRY_CAST({x} AS DOUBLE) END",
        "boolean": "CASE WHEN {x} = 'true' THEN TRUE WHEN {x} = 'false' THEN FALSE END",
    }
    typed, bad = [], []
    for i, f in enumerate(CRIMES.fields, start=1):
        raw = f"f[{i}]"
        kind = f.dataType.simpleString()
        if kind in checks:
            expr = checks[kind].format(x=raw)
            typed.append(f"{expr} AS {f.name}")
            bad.append(f"({raw} IS NOT NULL AND ({expr}) IS NULL)")
        else:
            typed.append(f"{raw} AS {f.name}")
    return f"""
WITH l AS (SELECT file_name, line_number, regexp_replace(value, '\\r$', '') AS v FROM crime_feed_lines),
s AS (SELECT file_name, line_number, v,
        list_transform(regexp_extract_all(v || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
          lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                           THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
      FROM l WHERE v <> '' AND v <> '{CRIME_HEADER}')
SELECT file_name, line_number, v AS value,
       CASE WHEN len(f) <> 22 THEN 'field_count' WHEN {' OR '.join(bad)} THEN 'bad_value' END AS reason,
       {', '.join(typed)}
FROM s
"""


FEED_PARSE_SQL = _feed_sql()

CRIME_FEED_INGEST_SQL = f"SELECT * EXCLUDE (value, reason) FROM ({FEED_PARSE_SQL}) WHERE reason IS NULL"

CRIME_FEED_QUARANTINE_SQL = (f"SELECT file_name, line_number, value, reason FROM ({FEED_PARSE_SQL}) "
                             "WHERE reason IS NOT NULL")

CRIME_FEED_UPSERT_SQL = f"""
WITH u AS (
  SELECT *, 0 AS src, NULL AS file_name, NULL AS line_number FROM crimes
  UNION ALL BY NAME
  SELECT *, 1 AS src FROM ({CRIME_FEED_INGEST_SQL})),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY
        try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST, src DESC,
        file_name DESC NULLS LAST, line_number DESC NULLS LAST) AS rn FROM u)
SELECT * EXCLUDE (rn, src, file_name, line_number) FROM r WHERE rn = 1
"""


def crime_feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, header and empty lines, good and rejected lines by reason, and
    distinct ids that are new to the incident table or already in it."""
    return feeds.file_summary(read_table(spark, tables_dir, "crime_feed_lines"),
                              read_table(spark, tables_dir, "crimes"))


CRIME_FEED_FILE_SUMMARY_SQL = f"""
WITH raw AS (
  SELECT file_name, COUNT(*) AS n_lines,
         COUNT(*) FILTER (WHERE regexp_replace(value, '\\r$', '') = '{feeds.CRIME_HEADER}') AS n_header,
         COUNT(*) FILTER (WHERE regexp_replace(value, '\\r$', '') = '') AS n_empty
  FROM crime_feed_lines GROUP BY 1),
p AS (SELECT * FROM ({FEED_PARSE_SQL})),
o AS (SELECT file_name, COUNT(*) FILTER (WHERE reason IS NULL) AS n_good,
             COUNT(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
             COUNT(*) FILTER (WHERE reason = 'bad_value') AS n_bad_value FROM p GROUP BY 1),
i AS (SELECT file_name,
             COUNT(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM crimes WHERE id IS NOT NULL)) AS n_new_ids,
             COUNT(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM crimes)) AS n_known_ids
      FROM p WHERE reason IS NULL GROUP BY 1)
SELECT raw.file_name, n_lines, n_header, n_empty, COALESCE(n_good, 0) AS n_good,
       COALESCE(n_field_count, 0) AS n_field_count, COALESCE(n_bad_value, 0) AS n_bad_value,
       COALESCE(n_new_ids, 0) AS n_new_ids, COALESCE(n_known_ids, 0) AS n_known_ids
FROM raw LEFT JOIN o USING (file_name) LEFT JOIN i USING (file_name)
"""

CRIME_RECORD_HISTORY_SQL = f"""
WITH u AS (
  SELECT *, NULL AS file_name, NULL AS line_number FROM crimes
  UNION ALL BY NAME
  SELECT * FROM ({CRIME_FEED_INGEST_SQL})),
d AS (SELECT *, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS valid_from FROM u WHERE id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id, valid_from
        ORDER BY file_name DESC NULLS LAST, line_number DESC NULLS LAST) AS rn FROM d WHERE valid_from IS NOT NULL)
SELECT * EXCLUDE (rn, file_name, line_number), LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM r WHERE rn = 1
"""
