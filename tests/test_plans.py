"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyworks.plans.policies import queries as policies
from tallyworks.plans.retail import queries as retail
from tallyworks.plans.ticks import queries as ticks
from tallyworks.plans.weblogs import queries as weblogs
from tallyworks.plans.wine import lab_files, samples
from tallyworks.plans.wine import queries as wine
from tallyworks.sources.tables import load_table
from tests.support import get_query_plan, get_plan_nodes_above_scans


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(retail.revenue_rank(spark, sample_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "GreaterThan(price,50.0)" in pushed_filters
    assert "In(country, [CA,US])" in pushed_filters
    assert (
        "ReadSchema: struct<order_id:bigint,category:string,country:string,price:double,quantity:int>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (retail.dept_join, 0),
        (retail.failing_sales, 0),
        (wine.train_test_split, 0),
        (wine.citric_shortlist, 0),
        (retail.order_totals, 1),
        (retail.item_rank_in_order, 1),
        (weblogs.slowest_calls, 1),
        (retail.rule_violations, 1),
        (retail.quantity_model_by_country, 1),
        (ticks.window_backfill, 1),
    ],
)
def test_query_scans_each_table_once_with_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    plan = get_query_plan(query(spark, sample_dir))
    scan_locations = re.findall("Location: .*", plan)
    assert count_plan_nodes(plan, "Scan parquet") == len(set(scan_locations))
    assert count_plan_nodes(plan, "Exchange") == shuffles


@pytest.mark.parametrize("query", [retail.top_orders, weblogs.slowest_calls])
def test_top_n_query_uses_partial_window_group_limit(spark, sample_dir, query):
    assert re.search(
        r"(row_number|dense_rank)\(.*\), \d+, Partial",
        get_query_plan(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        policies.rule_violation_counts,
        policies.effective_settings,
        policies.forbidden_settings,
        policies.cost_by_center,
        policies.file_drift,
    ],
)
def test_json_documents_are_parsed_once(spark, sample_dir, query):
    assert (
        count_plan_nodes(get_query_plan(query(spark, sample_dir)), "ArrowEvalPython")
        == 1
    )


def test_filter_on_parsed_values_does_not_repeat_parsing(spark, sample_dir):
    parsed_df = lab_files.parse_lab_lines(
        load_table(spark, sample_dir, "wine_csv_lines")
    )
    plan = get_query_plan(samples.usable(parsed_df))
    assert (plan.count("split("), plan.count("RLIKE(")) == (
        1,
        len(lab_files.DEFAULT_COLUMNS),
    )


def test_slowest_calls_applies_window_group_limit_before_first_shuffle(
    spark, sample_dir
):
    (nodes,) = get_plan_nodes_above_scans(
        weblogs.slowest_calls(spark, sample_dir), "line_id"
    )
    node_names = [node.split()[0] for node in nodes]
    assert node_names.index("WindowGroupLimit") < node_names.index("Exchange")


def test_latest_items_pushes_timestamp_lower_bound_to_sales_scan(spark, sample_dir):
    plan = get_query_plan(retail.latest_items(spark, sample_dir))
    (pushed_filters,) = re.findall(r"retail_items.parquet]\nPushedFilters: (.*)", plan)
    assert "GreaterThanOrEqual(ts," in pushed_filters


def test_audit_avoids_joining_or_serializing_rules_and_uses_literal_regexes(
    spark, sample_dir
):
    plan = get_query_plan(policies.rule_violation_counts(spark, sample_dir))
    assert "Join" not in plan and "to_json" not in plan.lower().replace(
        "structstojson", "to_json"
    )
    assert plan.count("RLIKE(") == len(re.findall(r", \\A\(\?:", plan)) > 0
