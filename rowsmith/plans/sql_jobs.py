"""Jobs written as one SQL statement over views registered under fixed names.

The statements live in ``sql/`` beside this module. Views are registered on the session
(``createOrReplaceTempView``) and the statement is analysed immediately, so the returned
DataFrame keeps its plan even if the view names are reused later.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def load_sql(name: str) -> str:
    return resources.files("rowsmith.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_over_views(spark: SparkSession, sql: str, args: dict | None = None,
                   **views: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temporary view and run ``sql`` with named args."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def inactive_customers_sql(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    return sql_over_views(spark, load_sql("inactive_customers"), customers=customers, orders=orders)


def monthly_count_by_type_sql(spark: SparkSession, crimes: DataFrame) -> DataFrame:
    return sql_over_views(spark, load_sql("monthly_count_by_type"), crimes=crimes)


def top_types_by_location_sql(spark: SparkSession, crimes: DataFrame,
                              location: str = "RESIDENCE", k: int = 3) -> DataFrame:
    return sql_over_views(spark, load_sql("top_types_at_location"),
                          {"location": location, "k": k}, crimes=crimes)


def type_counts_by_location_sql(spark: SparkSession, crimes: DataFrame,
                                location: str = "RESIDENCE", n: int = 10) -> DataFrame:
    return sql_over_views(spark, load_sql("type_counts_at_location"),
                          {"location": location, "n": n}, crimes=crimes)
