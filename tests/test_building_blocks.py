"""Each building-block query against its SQL statement, on the tables and the odd rows."""

import pytest
from pyspark.sql import functions as F

from rowsmith.queries import building_blocks as bb
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [(getattr(bb, n[:-4].lower()), getattr(bb, n)) for n in sorted(dir(bb))
         if n.endswith("_SQL") and callable(getattr(bb, n[:-4].lower(), None))]
ORDERED = {"sort_ascending", "sort_mixed", "top_k", "limit_rows"}


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_building_block_matches_sql(spark, tables_dir, odd_dir, query, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck(folder), sql),
                     ordered=query.__name__ in ORDERED)


def test_every_block_has_sql():
    assert len(CASES) >= 34


def test_bounded_files_keep_order_across_parts(spark, tables_dir):
    rows = bb.sink_bounded_files(spark, tables_dir).collect()
    parts = sorted({r.part for r in rows})
    assert 1 <= len(parts) <= 2
    in_file_order = [r.value for p in parts for r in rows if r.part == p]
    days = [v.split("\t")[0] for v in in_file_order]
    assert days == sorted(days)


def test_join_anti_equals_outer_join_then_null_filter(spark, tables_dir):
    anti = bb.join_anti(spark, tables_dir).select("customer_id")
    outer = bb.join_left_outer(spark, tables_dir).where(F.col("order_id").isNull()).select("customer_id")
    assert sorted(r[0] for r in anti.collect()) == sorted(r[0] for r in outer.collect())


def test_anti_join_plan(spark, tables_dir):
    plan = bb.join_anti(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan


def test_top_k_is_one_operator(spark, tables_dir):
    plan = bb.top_k(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
