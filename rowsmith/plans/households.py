"""Grouping customers into households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import name_key
from rowsmith.operators.components import connected_components


def customer_households(customers: DataFrame) -> DataFrame:
    """Connected groups of customers sharing an address (street and zip code) or a name in a zip code.

    ``household_id`` is the least customer id of the group and ``household_size`` its size.
    """
    c = customers.select("customer_id",
                         name_key("customer_street").alias("street_key"),
                         name_key("customer_fname").alias("fname_key"),
                         name_key("customer_lname").alias("lname_key"),
                         F.col("customer_zipcode").alias("zip"))
    by_address = (c.where(F.col("street_key").isNotNull() & F.col("zip").isNotNull())
                  .select("customer_id", F.array(F.lit("address"), "street_key", "zip").alias("group_key")))
    by_name = (c.where(F.col("fname_key").isNotNull() & F.col("lname_key").isNotNull()
                       & F.col("zip").isNotNull())
               .select("customer_id", F.array(F.lit("name"), "fname_key", "lname_key", "zip")
                       .alias("group_key")))
    labels = connected_components(customers.select("customer_id").distinct(),
                                  by_address.unionByName(by_name), node="customer_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes, "component")
            .select("customer_id", F.col("component").alias("household_id"), "household_size"))
