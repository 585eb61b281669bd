"""CLI subcommands. Paths can be on any file system that Spark can access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import InvalidNameError
from tallyworks.ml.pipelines import get_feature_names, load_model
from tallyworks.plans.policies import compliance, documents
from tallyworks.plans.registry import discover_queries, get_docstring_summary
from tallyworks.plans.retail import raw_files, silver
from tallyworks.plans.retail.end_to_end import run_retail_job
from tallyworks.plans.retail.gold import DailyRevenueTable
from tallyworks.plans.retail.layered import load_layers
from tallyworks.plans.retail.streams import build_ingest_job
from tallyworks.plans.retail.synthetic import land_synthetic_sales
from tallyworks.plans.ticks.streams import build_counts_job, read_live_ticks
from tallyworks.plans.ticks.windows import sort_by_window
from tallyworks.plans.weblogs.latency import aggregate_latency
from tallyworks.plans.weblogs.requests import read_log_files
from tallyworks.plans.wine import analysis, lab_files, model
from tallyworks.plans.wine.samples import LABEL
from tallyworks.sources.catalog import TableName
from tallyworks.sources.csv_files import read_inferred_csv
from tallyworks.sources.lines import read_line_table
from tallyworks.sources.outputs import publish_table
from tallyworks.streaming.jobs import DEFAULT_TRIGGER_INTERVAL


def queries(_spark: SparkSession) -> None:
    """List the queries that can run on a directory of input tables."""
    for name, query_fn in discover_queries().items():
        print(f"{name:<38}{get_docstring_summary(query_fn)}")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    explain: bool = False,
) -> DataFrame:
    """Run a query by name, and write the result as Parquet if an output path is given."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise InvalidNameError(
            f"there is no query {name}; the `queries` command lists them"
        )
    result_df = available_queries[name](spark, data_dir)
    if explain:
        result_df.explain("formatted")
    return publish_table(result_df, output) if output else result_df


def preview_csv(spark: SparkSession, csv_dir: str, separator: str = ",") -> DataFrame:
    """Show the inferred schema and the first rows of delimited files with headers."""
    df = read_inferred_csv(spark, csv_dir, separator)
    df.printSchema()
    return df


def generate_sales(
    spark: SparkSession, csv_dir: str, rows: int = 10_000, newest: str | None = None
) -> DataFrame:
    """Write synthetic sales as CSV partitioned by day, ending at --newest (UTC, defaults to now)."""
    end_time = (
        dt.datetime.fromisoformat(newest)
        if newest
        else dt.datetime.now(dt.UTC).replace(tzinfo=None)
    )
    return land_synthetic_sales(spark, rows, end_time, csv_dir)


def ingest_sales(
    spark: SparkSession, csv_dir: str, table_dir: str, multi_line: bool = False
) -> DataFrame:
    """Ingest raw sales files into a Parquet table partitioned by day, keeping parseable fields of malformed lines.

    Use --multi-line for exports, whose quoted fields may contain line breaks.
    """
    return raw_files.ingest(
        raw_files.read_sales_files(spark, csv_dir, multi_line), table_dir
    )


def check_sales(
    spark: SparkSession, csv_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load valid lines from raw sales files and quarantine the rest. With --strict, invalid lines fail the load."""
    return raw_files.load_validated(
        read_line_table(spark, csv_dir), output_dir, strict
    ).quarantine


def report_sales(
    spark: SparkSession, csv_dir: str, report_dir: str, multi_line: bool = False
) -> DataFrame:
    """Write the ranked revenue report for raw sales files. Use --multi-line for exports."""
    return raw_files.publish_revenue_report(
        raw_files.read_sales_files(spark, csv_dir, multi_line), report_dir
    )


def load_layered(spark: SparkSession, csv_dir: str, base_path: str) -> DataFrame:
    """Load raw sales files into bronze, silver and gold tables, and reconcile line counts per file."""
    return load_layers(
        read_line_table(spark, csv_dir), base_path, order=["file_name", "line_no"]
    ).account


def watch_sales(
    spark: SparkSession, csv_dir: str, job_dir: str, follow: bool = False
) -> DataFrame:
    """Enrich sales from new raw files and append them to a table. With --follow, keep the stream running."""
    job = build_ingest_job(spark, csv_dir, job_dir)
    if follow:
        job.start().awaitTermination()
    else:
        job.drain()
    return job.read()


def load_silver(
    spark: SparkSession, sales_dir: str, table_dir: str, name: str | None = None
) -> DataFrame:
    """Load a Parquet table of sales as a new version of the silver table, named [catalog.]database.table."""
    table = silver.get_silver_table(spark, table_dir, name and TableName.parse(name))
    silver.load(table, spark.read.parquet(sales_dir))
    return table.history()


def merge_corrections(
    spark: SparkSession,
    corrections_dir: str,
    table_dir: str,
    name: str | None = None,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge unapplied correction batches from a Parquet table into the silver table."""
    table = silver.get_silver_table(spark, table_dir, name and TableName.parse(name))
    silver.merge_batches(
        table, spark.read.parquet(corrections_dir), quarantine_dir, strict
    )
    return table.history()


def undo_merge(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """Roll back the silver table's latest version. The explicit version number makes retries idempotent."""
    table = silver.get_silver_table(spark, table_dir)
    silver.roll_back_version(table, version)
    return table.history()


def history(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the versions of the silver table."""
    return silver.get_silver_table(spark, table_dir).history()


def show_silver(
    spark: SparkSession, table_dir: str, version: int | None = None
) -> DataFrame:
    """Show the silver table at the given version, or the latest version by default."""
    return silver.get_silver_table(spark, table_dir).read(version)


def refresh_gold(spark: SparkSession, table_dir: str, gold_dir: str) -> DataFrame:
    """Refresh the daily revenue table from the silver table."""
    gold = DailyRevenueTable(silver.get_silver_table(spark, table_dir), gold_dir)
    gold.refresh()
    return gold.read()


def retail_job(
    spark: SparkSession,
    sales_dir: str,
    corrections_dir: str,
    base_path: str,
    catalog: str | None = None,
    database: str = "retail",
    table: str = "sales",
    drop: bool = False,
) -> DataFrame:
    """Run the end-to-end retail job on Parquet tables of sales and corrections.

    The report is written to `report` under the base path. With --drop, all other outputs of the run are deleted.
    """
    sales_df = spark.read.parquet(sales_dir)
    corrections_df = spark.read.parquet(corrections_dir)
    run = run_retail_job(sales_df, corrections_df, base_path, database, table, catalog)
    report_df = publish_table(run.report, f"{base_path}/report")
    if drop:
        run.drop()
    return report_df


def report_wine(
    spark: SparkSession, csv_dir: str, output_dir: str, columns: str | None = None
) -> DataFrame:
    """Load raw lab files into a typed table and write the results of the four analyses.

    If the file headers differ, pass --columns with a comma-separated list of columns to load.
    """
    wines_df = lab_files.ingest(
        read_line_table(spark, csv_dir),
        f"{output_dir}/wines",
        columns and columns.split(","),
    )
    return analysis.publish_report(wines_df, f"{output_dir}/report")


def train_wine(
    spark: SparkSession,
    csv_dir: str,
    model_dir: str,
    columns: str | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Tune, evaluate and save a wine quality model from raw lab files, optionally writing its predictions.

    If the file headers differ, pass --columns with a comma-separated list of columns to load.
    """
    training_result = model.train_from_folder(
        spark, csv_dir, model_dir, columns and columns.split(",")
    )
    if predictions_dir:
        publish_table(training_result.predictions, predictions_dir)
    return training_result.summary


def score_wine(
    spark: SparkSession, csv_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write a saved model's predictions for all wines with usable measurements in raw lab files."""
    saved_model = load_model(model_dir)
    columns = [*get_feature_names(saved_model), LABEL]
    samples_df = lab_files.parse_lab_files(
        read_line_table(spark, csv_dir), ["file_name", "line_no"], columns
    )
    return publish_table(model.score(saved_model, samples_df), output_dir)


def count_ticks(
    spark: SparkSession,
    job_dir: str,
    seconds: int = 30,
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
    afresh: bool = False,
) -> DataFrame:
    """Count live ticks per window for the given duration, resuming from earlier counts unless --afresh is set."""
    job = build_counts_job(read_live_ticks(spark), job_dir)
    if afresh:
        job.start_afresh()
    with job.running(trigger) as streaming_query:
        streaming_query.awaitTermination(seconds)
    return sort_by_window(job.read())


def rollup_logs(spark: SparkSession, log_dir: str, output_dir: str) -> DataFrame:
    """Write request counts and latencies by method, path and status from plain text log files."""
    return publish_table(aggregate_latency(read_log_files(spark, log_dir)), output_dir)


def read_policies(spark: SparkSession, json_dir: str, output_dir: str) -> DataFrame:
    """Write the rules parsed from a directory of JSON policy documents, and quarantine malformed documents."""
    return documents.publish_rules(
        documents.read_policy_files(spark, json_dir), output_dir
    ).rules


def audit_clusters(
    spark: SparkSession, specs_dir: str, json_dir: str, output_dir: str
) -> DataFrame:
    """Check a Parquet table of cluster specs against JSON policy documents, each named after its policy."""
    rules = documents.build_active_rules(documents.read_policy_files(spark, json_dir))
    return compliance.audit(spark.read.parquet(specs_dir), rules, output_dir).verdicts
