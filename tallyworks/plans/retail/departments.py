"""Sales by department."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

from tallyworks.operators.joins import lookup_join
from tallyworks.plans.retail.reports import revenue_by
from tallyworks.sources.tables import literal_table

# Maps each core category to its department.
CORE_DEPARTMENTS = {
    "Books": "Media",
    "Games": "Media",
    "Electronics": "Hardgoods",
    "Grocery": "Consumable",
    "Clothing": "Apparel",
}


def with_department(
    sales: DataFrame, dept_lookup: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Add `dept` from a lookup table or mapping with one department per category. Unmatched categories get null."""
    if isinstance(dept_lookup, Mapping):
        dept_lookup = literal_table(
            sales.sparkSession, dept_lookup.items(), "category string, dept string"
        )
    return lookup_join(sales, dept_lookup.select("category", "dept"), ["category"])


def department_shares(
    sales: DataFrame, dept_lookup: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Compute orders, units, revenue and share of country revenue for each country and department."""
    totals = revenue_by(
        with_department(sales, dept_lookup), "country", "dept", orders_apart=True
    )
    # Round to whole cents so that offsetting revenues sum to exactly zero.
    cents = rint(col("revenue") * 100)
    country_cents = F.sum(cents).over(Window.partitionBy("country"))
    return totals.withColumn("revenue_share", try_divide(cents, country_cents))
