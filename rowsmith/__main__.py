"""Command-line entry: ``python -m rowsmith <job> --tables DIR --out PATH [options]``.

On a cluster, submit this file: ``spark-submit rowsmith/__main__.py <job> ...`` with the
package on the Python path (for example via ``--py-files``); for a local run use plain
``python -m rowsmith`` with ``--master local[N]``.
"""

from __future__ import annotations

import argparse
import sys

from rowsmith import jobs
from rowsmith.session import build_session
from rowsmith.tables import TextExports, read_input

SIMPLE_JOBS = {
    "inactive_customers": lambda s, a: jobs.inactive_customers(s, a.tables, a.out, a.overwrite),
    "inactive_customers_sql": lambda s, a: jobs.inactive_customers(s, a.tables, a.out, a.overwrite, True),
    "daily_revenue_per_product": lambda s, a: jobs.daily_revenue_per_product(s, a.tables, a.out, a.overwrite),
    "monthly_count_by_type": lambda s, a: jobs.monthly_count_by_type(s, a.tables, a.out, a.strict, a.overwrite),
    "monthly_count_by_type_sql": lambda s, a: jobs.monthly_count_by_type_sql(s, a.tables, a.out, a.overwrite),
    "top_types_by_location_prefix": lambda s, a: jobs.top_types_by_location_prefix(
        s, a.tables, a.out, overwrite=a.overwrite),
    "top_types_by_location_sql": lambda s, a: jobs.top_types_by_location_sql(
        s, a.tables, a.out, overwrite=a.overwrite),
    "ticker_csv_to_parquet": lambda s, a: jobs.ticker_csv_to_parquet(
        s, read_input(s, a.tables, "ticker_lines"), a.out, a.strict, a.overwrite),
    "crime_json_export": lambda s, a: jobs.crime_json_export(s, a.tables, a.out, a.overwrite),
    "crime_parquet_by_year": lambda s, a: jobs.crime_parquet_by_year(s, a.tables, a.out, a.overwrite),
    "crime_feed_ingest": lambda s, a: jobs.crime_feed_ingest(
        s, read_input(s, a.tables, "crime_feed_lines"), a.out, a.quarantine, a.overwrite),
    "crime_feed_upsert": lambda s, a: jobs.crime_feed_upsert(
        s, read_input(s, a.tables, "crimes"), read_input(s, a.tables, "crime_feed_lines"),
        a.out, a.quarantine, a.overwrite),
    "crime_record_history": lambda s, a: jobs.crime_record_history(
        read_input(s, a.tables, "crimes"), read_input(s, a.tables, "crime_feed_lines"),
        a.out, a.quarantine, a.overwrite),
    "ticker_quarantine": lambda s, a: jobs.ticker_quarantine(
        s, read_input(s, a.tables, "ticker_lines"), a.out, a.quarantine, a.overwrite),
    "retail_orders_validate": lambda s, a: jobs.retail_orders_validate(
        s, a.tables, a.out, a.quarantine, a.overwrite),
    "order_items_validate": lambda s, a: jobs.order_items_validate(
        s, a.tables, a.out, a.quarantine, a.overwrite),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowsmith")
    parser.add_argument("job", choices=sorted(SIMPLE_JOBS))
    parser.add_argument("--tables", required=True, help="folder with one <table>.parquet per input")
    parser.add_argument("--out", required=True, help="output path")
    parser.add_argument("--quarantine", help="output path for rejected rows, where the job has one")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--strict", dest="strict", action="store_true", default=None,
                        help="fail on malformed input (default for the quote conversion)")
    parser.add_argument("--lenient", dest="strict", action="store_false",
                        help="turn malformed fields into nulls instead of failing")
    parser.add_argument("--input-format", choices=["parquet", "text"], default="parquet",
                        help="parquet: <table>.parquet files; text: raw export folders")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.strict is None:
        args.strict = args.job == "ticker_csv_to_parquet"
    if args.input_format == "text":
        args.tables = TextExports(args.tables)
    spark = build_session(f"rowsmith-{args.job}", master=args.master)
    SIMPLE_JOBS[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
