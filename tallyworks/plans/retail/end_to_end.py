"""End-to-end retail pipeline, from daily CSV files to a revenue report before and after corrections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from tallyworks.plans.retail import silver
from tallyworks.plans.retail.exports import export_sales
from tallyworks.plans.retail.reports import ranked_categories
from tallyworks.sources.catalog import TableName
from tallyworks.sources.files import Location, ManagedFolder
from tallyworks.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RetailRun:
    """The outputs of one pipeline run. The report reads from the table lazily, so consume it before calling `drop`."""

    report: DataFrame
    table: VersionedTable
    folder: ManagedFolder

    def drop(self) -> None:
        """Unregister the table from the catalog and delete this run's directory."""
        self.table.leave_catalog()
        self.folder.remove()


def run_retail_job(
    sales: DataFrame,
    corrections: DataFrame,
    base_path: str,
    database: str = "retail",
    table_name: str = "sales",
    catalog: str | None = None,
) -> RetailRun:
    """Land the sales as CSV, load them into a registered silver table, merge the corrections and build the report.

    Each run writes `raw` and `silver` to a new directory under `base_path` and repoints the table's catalog entry.
    The report ranks categories at the `loaded` and `merged` stages, each read from its own table version.
    """
    spark = sales.sparkSession
    base_dir = Location(spark, base_path)
    qualified_name = TableName(database, table_name, catalog)
    qualified_name.create_database(spark, (base_dir / "warehouse").qualified())
    run_dir = ManagedFolder(base_dir, "run")

    table = silver.get_silver_table(spark, (run_dir / "silver").path, qualified_name)
    load_result = silver.load(table, export_sales(sales, (run_dir / "raw").path))
    # The CSV round trip converts empty sales categories to null, so normalize the corrections to match.
    merge_result = silver.merge(
        table, corrections.withColumn("category", nullif("category", lit("")))
    )

    stages = "loaded", "merged"
    items = table.read_both(load_result.version, merge_result.version, *stages)
    return RetailRun(ranked_categories(items, stages=stages), table, run_dir)
