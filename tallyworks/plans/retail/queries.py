"""Retail jobs that run on a directory of input tables. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyworks.functions.user_defined import make_label_pandas_udf, make_label_udf
from tallyworks.operators.placement import ensure_parallelism
from tallyworks.operators.rules import (
    get_invalid_rows,
    get_valid_rows,
    count_violations,
)
from tallyworks.plans.retail import (
    demand,
    departments,
    exports,
    price_bands,
    raw_files,
    reports,
    silver,
    streams,
)
from tallyworks.plans.retail.end_to_end import run_retail_job
from tallyworks.plans.retail.gold import DailyRevenueTable
from tallyworks.plans.retail.layered import load_layers
from tallyworks.plans.retail.quality import SALE_RULES
from tallyworks.plans.retail.sales import enrich, with_revenue
from tallyworks.plans.retail.shared import publish_reports
from tallyworks.plans.retail.synthetic import land_synthetic_sales
from tallyworks.sources.lines import CRLF
from tallyworks.sources.scratch import scratch_path, scratch_table_name
from tallyworks.sources.tables import load_table
from tallyworks.sources.versioned import VersionedTable
from tallyworks.streaming.replay import replay_files, replay_table, run_over_table

LATEST_ITEMS_LIMIT = 5


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by enriched sales revenue within each focus market."""
    return reports.ranked_categories(enrich(_load_sales(spark, data_dir)))


def revenue_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per country and category using SQL on the `sales_enriched` view."""
    return reports.category_revenue_in_sql(enrich(_load_sales(spark, data_dir)))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by revenue within each country."""
    return reports.ranked_hours(with_revenue(_load_sales(spark, data_dir)))


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue per day and country."""
    return reports.daily_top_categories(with_revenue(_load_sales(spark, data_dir)))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue and time span of each order."""
    return reports.order_totals(with_revenue(_load_sales(spark, data_dir)))


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by revenue per country."""
    return reports.top_orders(with_revenue(_load_sales(spark, data_dir)))


def item_rank_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue within each order."""
    return reports.item_ranks_in_order(with_revenue(_load_sales(spark, data_dir)))


def orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per day and country, per country and overall."""
    return reports.estimate_distinct_orders(_load_sales(spark, data_dir))


def dept_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the department of each core category to the enriched sales."""
    return departments.with_department(
        enrich(_load_sales(spark, data_dir)), departments.CORE_DEPARTMENTS
    )


def dept_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's revenue and share of the country total, using the department lookup table."""
    dept_lookup = load_table(spark, data_dir, "category_depts")
    return departments.department_shares(
        with_revenue(_load_sales(spark, data_dir)), dept_lookup
    )


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched sales per price band using a pandas UDF."""
    return price_bands.band_counts(
        enrich(_load_sales(spark, data_dir)),
        make_label_pandas_udf(price_bands.bands_of_prices),
    )


def price_band_counts_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched sales per price band using a scalar Python UDF."""
    return price_bands.band_counts(
        enrich(_load_sales(spark, data_dir)), make_label_udf(price_bands.band_of_price)
    )


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sales across price bands for each category."""
    return price_bands.band_shares_by_category(_load_sales(spark, data_dir))


def shared_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, department and price band reports from a single cached scan of the sales."""
    dept_lookup = load_table(spark, data_dir, "category_depts")
    band_udf = make_label_pandas_udf(price_bands.bands_of_prices)
    return publish_reports(
        _load_sales(spark, data_dir),
        dept_lookup,
        scratch_path(spark, "reports"),
        band_udf,
    ).stacked()


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that violate each data quality rule."""
    return count_violations(_load_sales(spark, data_dir), SALE_RULES)


def failing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid sales with the rules they violate."""
    return get_invalid_rows(_load_sales(spark, data_dir), SALE_RULES)


def passing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales, filling null quantities with the default."""
    return get_valid_rows(_load_sales(spark, data_dir), SALE_RULES)


def synthetic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic sales with the input's row count and end time, written as date-partitioned CSV."""
    row_count, max_ts = (
        _load_sales(spark, data_dir).agg(count("*"), F.max("ts")).first()
    )
    return land_synthetic_sales(
        spark, row_count, max_ts, scratch_path(spark, "synthetic-sales")
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all sales through date-partitioned CSV."""
    return exports.export_sales(
        _load_sales(spark, data_dir), scratch_path(spark, "sales-export")
    )


def recent_days_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sales and return daily totals per country for the last three days."""
    archive_dir = scratch_path(spark, "sales-archive")
    exports.archive_sales(_load_sales(spark, data_dir), archive_dir)
    return exports.recent_days_report(spark, archive_dir)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw sales files into a typed, date-partitioned table, keeping the parsable fields of malformed lines."""
    return raw_files.ingest(
        raw_files.parse_sales_lines(_load_csv_lines(spark, data_dir)),
        scratch_path(spark, "raw-sales"),
    )


def csv_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked category report for the raw sales files and read it back."""
    raw_sales = raw_files.parse_sales_lines(_load_csv_lines(spark, data_dir))
    return raw_files.publish_revenue_report(
        raw_sales, scratch_path(spark, "revenue-report")
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a validated load of the raw sales files, with rejection reasons."""
    result = raw_files.load_validated(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "checked-sales")
    )
    return result.quarantine.drop("line")


def sound_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows from the raw sales files that pass validation."""
    return raw_files.load_validated(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "checked-sales")
    ).sales


def layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales files through bronze, silver and gold, and return the per-file reconciliation report."""
    return load_layers(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "layers")
    ).account


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched items to a versioned table and read it back by name."""
    table_name = scratch_table_name(spark, "sales")
    silver.load(
        silver.get_silver_table(spark, scratch_path(spark, "silver"), table_name),
        _load_sales(spark, data_dir),
    )
    return spark.table(str(table_name)).select(*silver.ENRICHED_COLUMNS)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after merging all correction batches, quarantining rows with null keys."""
    table = _build_loaded_table(spark, data_dir)
    silver.merge_batches(
        table,
        _load_corrections(spark, data_dir),
        scratch_path(spark, "keyless-corrections"),
    )
    return table.read().select(*silver.ENRICHED_COLUMNS)


def named_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the silver table by name for country totals after the initial load and each path-based merge."""
    table_name = scratch_table_name(spark, "sales")
    totals_dir = scratch_path(spark, "totals")
    named_table = silver.get_silver_table(
        spark, scratch_path(spark, "silver"), table_name
    )

    def record_totals() -> DataFrame:
        version = lit(max(named_table.versions())).cast("bigint").alias("version")
        totals = reports.country_totals_in_sql(spark, table_name).select(version, "*")
        totals.write.mode("append").parquet(totals_dir)
        return totals

    silver.load(named_table, _load_sales(spark, data_dir))
    schema = record_totals().schema
    table_by_path = silver.get_silver_table(spark, named_table.path)
    silver.merge_batches(
        table_by_path, _load_corrections(spark, data_dir), after_each=record_totals
    )
    return spark.read.schema(schema).parquet(totals_dir)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table's commit history for the initial load and each merge."""
    history = (
        _build_merged_table(spark, data_dir)
        .history()
        .withColumn("batch_no", col("batch_no").cast("int"))
    )
    return history.drop("restored_from", "committed_at")


def silver_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the earliest version of the silver table after all merges have run."""
    table = _build_merged_table(spark, data_dir)
    return _read_with_version(table, min(table.versions()))


def silver_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after rolling back its last merge."""
    table = _build_merged_table(spark, data_dir)
    return _read_with_version(
        table, silver.roll_back_version(table, max(table.versions())).version
    )


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items inserted or updated by the corrections, excluding no-op updates."""
    table = _build_loaded_table(spark, data_dir)
    merge_result = silver.merge(table, _load_corrections(spark, data_dir))
    return silver.get_item_changes(table, min(table.versions()), merge_result.version)


def latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent sales after applying corrections."""
    candidates = silver.get_latest_item_candidates(
        _load_sales(spark, data_dir),
        _load_corrections(spark, data_dir),
        LATEST_ITEMS_LIMIT,
    )
    return reports.latest_sales(candidates, LATEST_ITEMS_LIMIT)


def update_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in each correction batch."""
    return silver.find_key_conflicts(_load_corrections(spark, data_dir))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily revenue table after each correction batch and return its final state."""
    table = _build_loaded_table(spark, data_dir)
    gold = DailyRevenueTable(table, scratch_path(spark, "gold"))
    gold.refresh()
    silver.merge_batches(
        table, _load_corrections(spark, data_dir), after_each=gold.refresh
    )
    return gold.read()


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales via CSV into a named, versioned table and return ranked revenue before and after corrections."""
    base_path = scratch_path(spark, "retail")
    table_name = scratch_table_name(spark, "sales")
    result = run_retail_job(
        _load_sales(spark, data_dir),
        _load_corrections(spark, data_dir),
        base_path,
        table_name.database,
        table_name.table,
    )
    return result.report


def quantity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's coefficients with its training and test errors."""
    return demand.evaluate_on_key_split(enrich(_load_sales(spark, data_dir)))


def quantity_model_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one demand model per country."""
    return demand.fit_by_country(_load_sales(spark, data_dir))


def quantity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the quantity of every enriched item using a model trained on a random 80% split."""
    return demand.train_on_random_split(
        enrich(_load_sales(spark, data_dir))
    ).predictions


def quantity_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the `quantity_predictions` model with its training and test errors."""
    return demand.train_on_random_split(enrich(_load_sales(spark, data_dir))).report()


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files as they arrive in an input directory and return the enriched sales."""
    with replay_files(load_table(spark, data_dir, "retail_csv_lines")) as replay:
        job = streams.build_ingest_job(
            spark, replay.inbox.path, scratch_path(spark, "sales-ingest"), CRLF
        )
        replay.feed(job)
    return job.read()


def revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per country and category over a stream of sales."""
    return run_over_table(spark, data_dir, "retail_items", streams.revenue_job)


def upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into the enriched items, keeping the latest correction per item."""
    with replay_table(_load_corrections(spark, data_dir), col("batch_no")) as replay:
        job = streams.build_corrections_job(
            replay.stream,
            scratch_path(spark, "live-items"),
            _load_sales(spark, data_dir),
        )
        replay.feed(job)
    return job.read()


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "retail_items")


def _load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "retail_updates")


def _load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        load_table(spark, data_dir, "retail_csv_lines"), "line_id"
    )


def _build_loaded_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = silver.get_silver_table(spark, scratch_path(spark, "silver"))
    silver.load(table, _load_sales(spark, data_dir))
    return table


def _build_merged_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = _build_loaded_table(spark, data_dir)
    silver.merge_batches(table, _load_corrections(spark, data_dir))
    return table


def _read_with_version(table: VersionedTable, version: int) -> DataFrame:
    return table.read(version).select(
        lit(version).cast("bigint").alias("version"), *silver.ENRICHED_COLUMNS
    )
