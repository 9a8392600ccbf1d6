"""Ingesting raw incident export lines and merging them into the incident table.

A feed line is one CSV line of an incident export: 22 fields, fields holding commas are
double-quoted, and a doubled quote inside stands for one quote. Header lines may appear at
the top of a file, mid-file, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.functions.csvline import (csv_fields, parse_boolean, parse_double, parse_int, parse_long,
                                        with_fields)
from rowsmith.functions.dates import incident_instant
from rowsmith.operators.validation import first_failing_rule
from rowsmith.operators.versions import latest_per_key
from rowsmith.schemas import CRIME_COLUMNS, CRIMES

# Header line of an incident export file.
CRIME_HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,"
                "Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,"
                "Y Coordinate,Year,Updated On,Latitude,Longitude,Location")

_PARSERS = {
    T.LongType(): parse_long,
    T.IntegerType(): parse_int,
    T.DoubleType(): parse_double,
    T.BooleanType(): parse_boolean,
}


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind`` (header, empty or record) and, for records, the parse.

    ``reason`` is ``field_count`` when a record does not have 22 fields and ``bad_value``
    when a non-empty field does not parse as its column type; typed fields are filled only
    for good records. String fields are kept untrimmed; one trailing carriage return is
    removed first.
    """
    value = F.regexp_replace("value", r"\r\z", "")
    kind = (F.when(value == "", F.lit("empty")).when(value == F.lit(CRIME_HEADER), F.lit("header"))
            .otherwise(F.lit("record")))
    base = lines.select("file_name", "line_number", value.alias("value"), kind.alias("kind"))
    split = with_fields(base, csv_fields("value"))
    raw = [F.get(F.col("_f"), i) for i in range(len(CRIMES.fields))]
    typed, bad = [], F.lit(False)
    for f, r in zip(CRIMES.fields, raw):
        parser = _PARSERS.get(f.dataType)
        if parser is None:
            typed.append(r.alias(f.name))
        else:
            parsed = parser(r)
            typed.append(parsed.alias(f.name))
            bad = bad | (r.isNotNull() & parsed.isNull())
    reason = F.when(F.col("kind") == "record", first_failing_rule(
        [("field_count", F.size("_f") != len(CRIMES.fields)), ("bad_value", bad)]))
    checked = split.select("file_name", "line_number", "value", "kind", reason.alias("reason"), *typed)
    ok = (F.col("kind") == "record") & F.col("reason").isNull()
    return checked.select("file_name", "line_number", "value", "kind", "reason",
                          *[F.when(ok, F.col(c)).alias(c) for c in CRIME_COLUMNS])


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its 22 typed fields and a ``reason`` when bad.

    The filter on the line kind needs only the raw text, so Spark applies it before the
    fields are split.
    """
    return classify_feed_lines(lines).where(F.col("kind") == "record").drop("kind")


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_number", *CRIME_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "value", "reason")


def upsert(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Newest version of every id across the table and the feed's good rows.

    Versions compare by ``updated_on``; on a tie the feed beats the table, and within the
    feed the greatest (file_name, line_number) wins. Re-running with the same feed is a
    no-op: the feed rows that won are then tied with themselves in the table.
    """
    t = table.select(*CRIME_COLUMNS, F.lit(0).alias("_src"),
                     F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_line"))
    f = feed.select(*CRIME_COLUMNS, F.lit(1).alias("_src"),
                    F.col("file_name").alias("_file"), F.col("line_number").alias("_line"))
    both = t.unionByName(f)
    order = [incident_instant("updated_on"), F.col("_src"), F.col("_file"), F.col("_line")]
    return latest_per_key(both, ["id"], order, CRIME_COLUMNS + ["_src", "_file", "_line"]).select(*CRIME_COLUMNS)


def file_summary(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Ingest audit per export file: lines by kind, parse outcome, and new versus known ids."""
    classified = classify_feed_lines(lines)
    counts = (classified.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count(F.when(F.col("kind") == "header", 1)).alias("n_header"),
                   F.count(F.when(F.col("kind") == "empty", 1)).alias("n_empty"),
                   F.count(F.when((F.col("kind") == "record") & F.col("reason").isNull(), 1)).alias("n_good"),
                   F.count(F.when(F.col("reason") == "field_count", 1)).alias("n_field_count"),
                   F.count(F.when(F.col("reason") == "bad_value", 1)).alias("n_bad_value")))
    feed_ids = (classified.where((F.col("kind") == "record") & F.col("reason").isNull())
                .select("file_name", "id").distinct())
    # Existence only: the feed's ids probe the table (a semi join), so the table's ids are
    # never deduplicated or shuffled on their own.
    known = (feed_ids.select("id").distinct().join(table.select("id"), "id", "left_semi")
             .withColumn("_known", F.lit(True)))
    ids = (feed_ids.join(known, "id", "left")
           .groupBy("file_name")
           .agg(F.count(F.when(F.col("_known").isNull(), 1)).alias("n_new_ids"),
                F.count(F.when(F.col("_known"), 1)).alias("n_known_ids")))
    return (counts.join(ids, "file_name", "left")
            .select("file_name", "n_lines", "n_header", "n_empty", "n_good", "n_field_count",
                    "n_bad_value",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_new_ids", "n_known_ids"]]))
