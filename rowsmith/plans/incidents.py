"""Incident jobs over the ``crimes`` table.

Many reports start from the current records: one row per incident id, its newest version
by ``updated_on``. Text categories are taken exactly as stored, with null counted as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import (incident_hour, incident_instant, incident_month,
                                      lag_hours)
from rowsmith.functions.geo import haversine_km
from rowsmith.functions.text import strip_space, type_key
from rowsmith.operators.proximity import earlier_nearby
from rowsmith.operators.quantiles import approx_quantiles, exact_median_by_group
from rowsmith.operators.relational import top_k, top_k_per_group
from rowsmith.operators.sketches import approx_distinct, heavy_hitters
from rowsmith.operators.versions import latest_per_key
from rowsmith.schemas import CRIME_COLUMNS
from rowsmith.session import ensure_checkpoint_dir


def current_records(crimes: DataFrame, columns: Sequence[str] = CRIME_COLUMNS) -> DataFrame:
    """One row per id: the version with the latest ``updated_on``, its columns unchanged.

    Only ``columns``, the id and the update time are read and shuffled, so reports should name
    the ones they use.
    """
    return latest_per_key(crimes, ["id"], [incident_instant("updated_on")],
                          list(dict.fromkeys(["id", *columns])))


def monthly_count_by_type(crimes: DataFrame, strict: bool = False) -> DataFrame:
    """Incidents per (month, primary type), sorted by month, falling count, type.

    ``strict`` makes the job fail on the first date that does not parse instead of
    counting it under a null month.
    """
    month = incident_month("crime_date")
    if strict:
        month = F.when(month.isNull(), F.raise_error(F.concat(
            F.lit("unparseable incident date: "), F.coalesce("crime_date", F.lit("NULL")))))\
            .otherwise(month)
    return (crimes.groupBy(month.alias("crime_month"), type_key("crime_type").alias("crime_type"))
            .agg(F.count(F.lit(1)).alias("crime_count"))
            .select("crime_month", "crime_count", "crime_type")
            .orderBy(F.asc_nulls_first("crime_month"), F.desc("crime_count"), F.asc("crime_type")))


def top_types_by_location_prefix(crimes: DataFrame, prefix: str = "RESIDENCE",
                                 k: int = 3) -> DataFrame:
    """The k most frequent types where the location description starts with ``prefix``."""
    hits = crimes.where(F.col("location_desc").startswith(prefix))
    counts = (hits.groupBy(type_key("crime_type").alias("crime_type"))
              .agg(F.count(F.lit(1)).alias("num_incidents")))
    return top_k(counts, [F.desc("num_incidents"), F.asc("crime_type")], k)


def crime_count_all(crimes: DataFrame) -> DataFrame:
    return crimes.agg(F.count(F.lit(1)).alias("n_rows"))


def field_completeness(df: DataFrame) -> DataFrame:
    """Nulls, exact empty strings and distinct values of every column, in one pass.

    The table is unpivoted to (column position, value as text) and first reduced to distinct
    pairs with counts; that partial aggregate is what crosses the shuffle, so low-cardinality
    columns cost almost nothing however many rows there are. Column names and types are
    attached from the schema afterwards, by position.
    """
    names = df.columns
    string_pos = [i for i, f in enumerate(df.schema.fields) if f.dataType.simpleString() == "string"]
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(names)])).alias("cell")
    pairs = (df.select(cells).select("cell.*")
             .groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n")))
    is_empty_string = F.col("pos").isin(string_pos) & (F.col("value") == "")
    per_column = (pairs.groupBy("pos")
                  .agg(F.sum("n").cast("bigint").alias("n_rows"),
                       F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                       .cast("bigint").alias("n_null"),
                       F.coalesce(F.sum(F.when(is_empty_string, F.col("n"))), F.lit(0))
                       .cast("bigint").alias("n_empty"),
                       F.count("value").alias("n_distinct")))
    name_of = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("pos") + 1)
    return (per_column.orderBy("pos")
            .select(name_of.alias("column_name"), "n_rows", "n_null", "n_empty", "n_distinct"))


def lag_records(current: DataFrame) -> DataFrame:
    """(crime_type, lag_hours) of records whose incident date parses."""
    return (current.where(incident_instant("crime_date").isNotNull())
            .select(type_key("crime_type").alias("crime_type"),
                    lag_hours("crime_date", "updated_on").alias("lag_hours")))


def report_lag_by_type(current: DataFrame) -> DataFrame:
    """Records, exact median and maximum reporting lag per type.

    The median comes from :func:`exact_median_by_group`, which never gathers a whole type in
    one task, so one type holding most of the records costs no more than the others. The
    two-column lag table is checkpointed, as it is read more than once.
    """
    ensure_checkpoint_dir(current.sparkSession)
    lags = lag_records(current).checkpoint()
    counts = lags.groupBy("crime_type").agg(F.count(F.lit(1)).alias("n_records"),
                                            F.max("lag_hours").alias("max_lag_hours"))
    medians = exact_median_by_group(lags, ["crime_type"], "lag_hours", "median_lag_hours")
    return counts.join(medians, "crime_type").select(
        "crime_type", "n_records", "median_lag_hours", "max_lag_hours")


def approx_report_lag_quantiles(current: DataFrame) -> DataFrame:
    return (lag_records(current).groupBy("crime_type")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 *approx_quantiles("lag_hours", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])))


def location_desc_normalized_counts(current: DataFrame) -> DataFrame:
    key = F.coalesce(F.upper(strip_space("location_desc")), F.lit(""))
    return (current.groupBy(key.alias("location_key"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 (F.count_distinct("location_desc")
                  + F.max(F.when(F.col("location_desc").isNull(), 1).otherwise(0)))
                 .cast("bigint").alias("n_spellings")))


def top_blocks_per_year(current: DataFrame, k: int = 10) -> DataFrame:
    counts = (current.where(F.col("year").isNotNull() & F.col("block").isNotNull())
              .groupBy("year", "block").agg(F.count(F.lit(1)).alias("n_incidents")))
    return (top_k_per_group(counts, ["year"], [F.desc("n_incidents"), F.asc("block")], k)
            .select("year", "rank", "block", "n_incidents"))


def arrest_rate_by_type_year(current: DataFrame) -> DataFrame:
    return (current.groupBy("year", type_key("crime_type").alias("crime_type"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.count("arrest").alias("n_known"),
                 F.count(F.when(F.col("arrest"), 1)).alias("n_arrests"))
            .withColumn("arrest_rate", F.when(F.col("n_known") > 0,
                                              F.col("n_arrests") / F.col("n_known"))))


def crimes_by_hour_of_day(current: DataFrame) -> DataFrame:
    hour = incident_hour("crime_date")
    return (current.where(incident_instant("crime_date").isNotNull())
            .groupBy(hour.cast("int").alias("hour"), "domestic")
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def top_types_per_district(current: DataFrame, k: int = 3) -> DataFrame:
    counts = (current.groupBy("district", type_key("crime_type").alias("crime_type"))
              .agg(F.count(F.lit(1)).alias("n_incidents")))
    return (top_k_per_group(counts, ["district"], [F.desc("n_incidents"), F.asc("crime_type")], k)
            .select("district", "rank", "crime_type", "n_incidents"))


def domestic_share_by_month(current: DataFrame) -> DataFrame:
    return (current.groupBy(incident_month("crime_date").alias("crime_month"))
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.count("domestic").alias("n_known"),
                 F.count(F.when(F.col("domestic"), 1)).alias("n_domestic"))
            .withColumn("domestic_share", F.when(F.col("n_known") > 0,
                                                 F.col("n_domestic") / F.col("n_known"))))


def community_area_year_counts(current: DataFrame) -> DataFrame:
    return (current.groupBy("community_area", "year")
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.count(F.when(F.col("arrest"), 1)).alias("n_arrests")))


def type_year_over_year(current: DataFrame) -> DataFrame:
    counts = (current.where(F.col("year").isNotNull())
              .groupBy(type_key("crime_type").alias("crime_type"), "year")
              .agg(F.count(F.lit(1)).alias("n_incidents")))
    prev = counts.select("crime_type", (F.col("year") + 1).alias("year"),
                         F.col("n_incidents").alias("prev_incidents"))
    return (counts.join(prev, ["crime_type", "year"], "left")
            .select("crime_type", "year", "n_incidents",
                    F.coalesce("prev_incidents", F.lit(0)).cast("bigint").alias("prev_incidents"))
            .withColumn("pct_change", F.when(
                F.col("prev_incidents") > 0,
                (F.col("n_incidents") - F.col("prev_incidents")) / F.col("prev_incidents"))))


def crimes_within_radius(crimes: DataFrame, lat: float = 40.25, lon: float = -90.12,
                         radius_km: float = 2.0) -> DataFrame:
    """Current records within ``radius_km`` of a point, with their haversine distance.

    Only ids with some version inside a latitude/longitude box around the circle can
    qualify, so those ids are found first with plain range filters that reach the Parquet
    scan; just their versions are reduced to current records, and the newest version must
    then lie within the radius itself.
    """
    import math
    dlat = math.degrees(radius_km / 6371.0) * 1.01 + 1e-6
    widest = math.cos(math.radians(min(89.0, abs(lat) + dlat)))
    dlon = min(180.0, dlat / widest)
    east = F.col("longitude").between
    # The box may reach across the date line, where longitudes start again from -180.
    in_box = (F.col("latitude").between(lat - dlat, lat + dlat)
              & (east(lon - dlon, lon + dlon) | east(lon - dlon + 360, 180) | east(-180, lon + dlon - 360)))
    candidates = crimes.where(in_box).select("id").distinct()
    current = current_records(crimes.join(candidates, "id", "left_semi"),
                              ["crime_type", "latitude", "longitude"])
    return (current.where(in_box)
            .select("id", "crime_type",
                    haversine_km("latitude", "longitude", lat, lon).alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


def grid_hotspots(current: DataFrame, k: int = 20) -> DataFrame:
    cells = (current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy(F.floor(F.col("latitude") * 100).cast("int").alias("cell_lat"),
                      F.floor(F.col("longitude") * 100).cast("int").alias("cell_lon"))
             .agg(F.count(F.lit(1)).alias("n_incidents")))
    order = [F.desc("n_incidents"), F.asc("cell_lat"), F.asc("cell_lon")]
    top = top_k(cells, order, k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "cell_lat", "cell_lon", "n_incidents"))


def case_number_conflicts(crimes: DataFrame) -> DataFrame:
    pairs = crimes.where(F.col("case_number").isNotNull()).select("case_number", "id").distinct()
    return (pairs.groupBy("case_number")
            .agg(F.count("id").alias("n_ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .where(F.col("n_ids") >= 2))


def monthly_rolling_12(monthly_counts: DataFrame) -> DataFrame:
    """Trailing twelve calendar months per type over the monthly counts.

    The window holds one row per (type, month), so each partition is bounded by the number
    of calendar months, whatever the row count of the source.
    """
    m = monthly_counts.where(F.col("crime_month").isNotNull())
    idx = ((F.col("crime_month") / 100).cast("int") * 12 + F.col("crime_month") % 100 - 1)
    w = Window.partitionBy("crime_type").orderBy("_m").rangeBetween(-11, 0)
    return (m.withColumn("_m", idx)
            .select("crime_type", "crime_month", "crime_count",
                    F.sum("crime_count").over(w).cast("bigint").alias("rolling_12"),
                    F.count(F.lit(1)).over(w).cast("int").alias("n_months")))


def near_repeats(current: DataFrame, crime_type: str = "BURGLARY", radius_km: float = 1.0,
                 days: int = 30) -> DataFrame:
    """For every incident of a type, the others nearby in the days before: how many, and the last.

    Only records with coordinates and a readable date take part.
    """
    ensure_checkpoint_dir(current.sparkSession)
    seconds = F.unix_seconds(incident_instant("crime_date"))
    events = (current.where((F.upper(strip_space("crime_type")) == crime_type) & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
              .select("id", "latitude", "longitude", seconds.alias("time")).where("time is not null").checkpoint())
    found = earlier_nearby(events, radius_km, days * 24 * 3600)
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return found.select("id", "n_earlier", (start + F.make_dt_interval(secs=F.col("last_earlier").cast("decimal(18,6)"))).alias("last_earlier"))


def approx_distinct_blocks_per_type(crimes: DataFrame) -> DataFrame:
    typed = crimes.select(type_key("crime_type").alias("crime_type"), "block")
    return approx_distinct(typed, ["crime_type"], "block", "approx_blocks")


def approx_heavy_beats(crimes: DataFrame, support: float = 0.0095) -> DataFrame:
    """Beats holding at least about 1% of all rows (reported from 0.95%), with counts."""
    return heavy_hitters(crimes.select("beat"), "beat", support, "est_count")


def sample_by_type(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record with probability ``fraction``, decided by a seeded hash of its id.

    The draw depends only on the id and the seed, not on partitioning or task order, so a
    rerun or a retried task reproduces the same sample; each type is thinned at the same
    rate, which is what a stratified sample with equal fractions is.
    """
    u = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         .cast("double") / F.lit(float(2 ** 63)))
    return current.where(u < fraction)


def json_export(current: DataFrame) -> DataFrame:
    """Each record as a one-line JSON object of its non-null columns (types kept, Unicode as is)."""
    return current.select("id", F.to_json(F.struct(*CRIME_COLUMNS)).alias("json"))
