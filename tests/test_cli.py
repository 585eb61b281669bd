import json

import pytest

from tallyworks.cli import main
from tallyworks.plans.retail import expected_sql as retail_sql
from tests.odd_tables import SALES_HEADER, generate_edge_case_tables
from tests.support import assert_matches_sql, collect_rows, write_files


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_lists_explains_and_saves_queries(run, stored, odd_dir, tmp_path):
    assert "wine.cv_grid" in run("queries")
    assert "Physical Plan" in run(
        "query",
        "retail.revenue_rank",
        odd_dir,
        "--output",
        tmp_path / "out",
        "--explain",
    )
    assert_matches_sql(stored("out"), retail_sql.RANKED_CATEGORIES, odd_dir)


def test_invalid_arguments_exit_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no query"):
        run("query", "retail.load_table", tmp_path)
    with pytest.raises(SystemExit, match="has no versions"):
        run("history", tmp_path)
    with pytest.raises(SystemExit, match="database.table"):
        run("load-silver", tmp_path, tmp_path, "--name", "sales")


def test_all_file_jobs_process_generated_sales(run, stored, tmp_path):
    raw_dir = tmp_path / "raw"
    run("generate-sales", raw_dir, "--rows", 700, "--newest", "2025-03-09T12:00:00")
    with pytest.raises(SystemExit, match="refusing to replace"):
        run("ingest-sales", raw_dir, raw_dir)
    assert "quantity: integer" in run("preview-csv", raw_dir)
    run("ingest-sales", raw_dir, tmp_path / "typed")
    run("check-sales", raw_dir, tmp_path / "checked", "--strict")
    run("report-sales", raw_dir, tmp_path / "report")
    assert "superseded" in run("load-layered", raw_dir, tmp_path / "layers")
    run("watch-sales", raw_dir, tmp_path / "job")
    assert stored("typed").dropna().count() == stored("checked").count() == 700
    expected_units_df = (
        stored("typed")
        .filter("price > 50 AND country IN ('CA', 'US')")
        .groupBy()
        .sum("quantity")
    )
    assert collect_rows(stored("report").groupBy().sum("units")) == collect_rows(
        expected_units_df
    )
    assert collect_rows(
        stored("job/run-0/table").groupBy().sum("quantity")
    ) == collect_rows(expected_units_df)

    write_files(raw_dir, {"ds=2025-03-09/short.csv": f"{SALES_HEADER}\n1,2"})
    with pytest.raises(SystemExit, match="field_count in line 2"):
        run("check-sales", raw_dir, tmp_path / "checked", "--strict")


def test_separate_commands_maintain_silver_and_gold_tables(
    spark, run, stored, odd_dir, tmp_path
):
    silver_dir = tmp_path / "silver"
    name_args = ("--name", "cli_tests.sales")
    run("load-silver", f"{odd_dir}/retail_items.parquet", silver_dir, *name_args)
    run("merge-corrections", f"{odd_dir}/retail_updates.parquet", silver_dir)
    run("refresh-gold", silver_dir, tmp_path / "gold")
    daily_df = stored("gold").select(
        "ds", "country", "category", "orders", "units", "revenue"
    )
    assert_matches_sql(daily_df, retail_sql.DAILY_REVENUE, odd_dir)
    assert_matches_sql(
        spark.table("cli_tests.sales").drop("ds"), retail_sql.MERGED_ITEMS, odd_dir
    )
    latest_version = len(list(silver_dir.glob("history/*.json"))) - 1
    for _ in range(2):
        run("undo-merge", silver_dir, latest_version)
    rolled_back_df = (
        spark.table("cli_tests.sales")
        .selectExpr(f"{latest_version + 1}L AS version", "*")
        .drop("ds")
    )
    assert_matches_sql(rolled_back_df, retail_sql.ROLLED_BACK_ITEMS, odd_dir)
    assert "RESTORE" in run("history", silver_dir)
    assert "item_id" in run("show-silver", silver_dir, "--version", 0)


def test_retail_job_with_drop_flag_keeps_only_the_report(
    spark, run, stored, odd_dir, tmp_path
):
    inputs = [f"{odd_dir}/retail_{name}.parquet" for name in ("items", "updates")]
    run(
        "retail-job",
        *inputs,
        tmp_path,
        "--database",
        "cli_tests",
        "--table",
        "whole",
        "--drop",
    )
    assert_matches_sql(stored("report"), retail_sql.RANKED_CATEGORIES_BY_STAGE, odd_dir)
    assert not list(tmp_path.glob("run*"))
    assert not spark.catalog.tableExists("cli_tests.whole")


def test_wine_reporting_training_and_scoring_from_lab_files(run, stored, tmp_path):
    lines = [
        line
        for _, name, _, line in generate_edge_case_tables()["wine_csv_lines"]
        if name == "wordy.csv"
    ]
    raw_dir = write_files(tmp_path / "raw", {"lab.csv": "\n".join(lines)})
    assert "shortlist_rows" in run("report-wine", raw_dir, tmp_path / "analysis")
    assert "rmse" in run(
        "train-wine",
        raw_dir,
        tmp_path / "model",
        "--predictions-dir",
        tmp_path / "predicted",
    )
    assert {row.split for row in stored("predicted").collect()} == {"train", "test"}
    run("score-wine", raw_dir, tmp_path / "model", tmp_path / "scores")
    assert stored("scores").columns == ["file_name", "line_no", "quality", "prediction"]
    assert (
        stored("scores").dropna().filter("quality < 10").corr("quality", "prediction")
        > 0.7
    )


def test_logs_are_rolled_up(run, stored, tmp_path):
    # Synthetic log line.
    logs_dir = write_files(
        tmp_path / "logs",
        {"a.log": "Request: GET / | Duration: 0.2500s | Status: 200\n" * 2},
    )
    run("rollup-logs", logs_dir, tmp_path / "out")
    assert collect_rows(stored("out")) == [("GET", "/", 200, 2, 0.25, 0.25, 0.25)]


def test_clusters_are_audited_against_policy_documents(run, stored, odd_dir, tmp_path):
    policies_dir = write_files(
        tmp_path / "policies",
        {"strict.json": json.dumps({"kind": {"type": "forbidden"}})},
    )
    assert "forbidden" in run("read-policies", policies_dir, tmp_path / "rules")
    run(
        "audit-clusters",
        f"{odd_dir}/cluster_specs.parquet",
        policies_dir,
        tmp_path / "audit",
    )
    assert {row.verdict for row in stored("audit").collect()} == {
        "pass",
        "fail",
        "no_policy",
        "unreadable",
    }


def test_count_ticks_stream_stops_after_timeout(spark, run, tmp_path):
    assert "window_start" in run(
        "count-ticks", tmp_path, "--seconds", 2, "--trigger", "1 second", "--afresh"
    )
    assert not spark.streams.active
