"""Publish several revenue reports from a single scan of the sales."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyworks.plans.retail.departments import with_department
from tallyworks.plans.retail.price_bands import price_band
from tallyworks.plans.retail.reports import revenue_by
from tallyworks.plans.retail.sales import enrich
from tallyworks.sources.outputs import publish_table
from tallyworks.sources.scratch import cached


@dataclass(frozen=True)
class PublishedReports:
    """The row count of the enriched sales, and the published reports keyed by name."""

    enriched_rows: int
    reports: Mapping[str, DataFrame]

    def stacked(self) -> DataFrame:
        """Union all reports, adding a `report` column with each report's name."""
        labelled_reports = (
            df.select(lit(name).alias("report"), "*")
            for name, df in self.reports.items()
        )
        return reduce(DataFrame.union, labelled_reports)


def publish_reports(
    sales: DataFrame,
    department_lookup: DataFrame | Mapping[str, str],
    output_dir: str,
    price_band_fn: Callable[[Column], Column] = price_band,
) -> PublishedReports:
    """Write per-country totals by `category`, `dept` and `price_band`, each to a subdirectory of that name.

    The required columns are cached once and unpersisted after the last report is written.
    """
    with cached(
        enrich(sales).select(
            "order_id", "country", "category", "price", "quantity", "revenue"
        )
    ) as cached_sales:
        enriched_count = cached_sales.count()
        labelled = {
            "category": cached_sales.withColumn("label", col("category")),
            "dept": with_department(cached_sales, department_lookup).withColumn(
                "label", col("dept")
            ),
            "price_band": cached_sales.withColumn("label", price_band_fn(col("price"))),
        }
        totals = {
            name: revenue_by(df, "country", "label", count_rows=True)
            for name, df in labelled.items()
        }
        published = {
            name: publish_table(df, f"{output_dir}/{name}")
            for name, df in totals.items()
        }
    return PublishedReports(enriched_count, published)
