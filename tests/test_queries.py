"""Test queries on realistic, edge-case and empty tables. Queries without reference SQL have additional dedicated tests."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.plans.policies import expected_sql as policies_sql
from tallyworks.plans.policies import queries as policies
from tallyworks.plans.registry import discover_queries
from tallyworks.plans.retail import expected_sql as retail_sql
from tallyworks.plans.retail import queries as retail
from tallyworks.plans.ticks import expected_sql as ticks_sql
from tallyworks.plans.ticks import queries as ticks
from tallyworks.plans.weblogs import expected_sql as weblogs_sql
from tallyworks.plans.weblogs import queries as weblogs
from tallyworks.plans.wine import expected_sql as wine_sql
from tallyworks.plans.wine import queries as wine
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    retail.end_to_end: retail_sql.RANKED_CATEGORIES_BY_STAGE,
    retail.revenue_rank: retail_sql.RANKED_CATEGORIES,
    retail.revenue_sql: retail_sql.CATEGORY_REVENUE,
    retail.hourly_revenue: retail_sql.RANKED_HOURS,
    retail.daily_top_categories: retail_sql.DAILY_TOP_CATEGORIES,
    retail.order_totals: retail_sql.ORDER_TOTALS,
    retail.top_orders: retail_sql.TOP_ORDERS,
    retail.item_rank_in_order: retail_sql.ITEM_RANKS_IN_ORDER,
    retail.dept_join: retail_sql.SALES_WITH_DEPARTMENT,
    retail.dept_revenue_share: retail_sql.DEPARTMENT_SHARES,
    retail.price_band_counts: retail_sql.BAND_COUNTS,
    retail.price_band_counts_python: retail_sql.BAND_COUNTS,
    retail.price_band_mix: retail_sql.BAND_MIX,
    retail.shared_reports: retail_sql.TOTALS_BY_LABEL,
    retail.rule_violations: retail_sql.VIOLATION_COUNTS,
    retail.failing_sales: retail_sql.FAILING_SALES,
    retail.passing_sales: retail_sql.PASSING_SALES,
    retail.csv_export: retail_sql.EXPORTED_SALES,
    retail.recent_days_read: retail_sql.RECENT_DAYS,
    retail.csv_ingest: retail_sql.INGESTED_SALES,
    retail.csv_revenue_report: retail_sql.RANKED_RAW_CATEGORIES,
    retail.csv_rejects: retail_sql.REJECTED_LINES,
    retail.sound_lines: retail_sql.VALID_LINES,
    retail.layered_load: retail_sql.LINE_OUTCOMES,
    retail.silver_load: retail_sql.LOADED_ITEMS,
    retail.silver_merge: retail_sql.MERGED_ITEMS,
    retail.named_table_totals: retail_sql.COUNTRY_TOTALS_BY_VERSION,
    retail.silver_history: retail_sql.SILVER_HISTORY,
    retail.silver_time_travel: retail_sql.EARLIEST_ITEMS,
    retail.silver_rollback: retail_sql.ROLLED_BACK_ITEMS,
    retail.version_changes: retail_sql.ITEM_CHANGES,
    retail.latest_items: retail_sql.LATEST_ITEMS,
    retail.update_conflicts: retail_sql.KEY_CONFLICTS,
    retail.gold_refresh: retail_sql.DAILY_REVENUE,
    retail.quantity_model: retail_sql.DEMAND_MODEL,
    retail.quantity_model_by_country: retail_sql.DEMAND_MODELS_BY_COUNTRY,
    retail.csv_ingest_stream: retail_sql.ENRICHED_RAW_SALES,
    retail.revenue_stream: retail_sql.CATEGORY_REVENUE_OF_DISTINCT_ITEMS,
    retail.upsert_stream: retail_sql.ITEMS_WITH_NEWEST_CORRECTION,
    wine.csv_ingest: wine_sql.PARSED_LAB_FILES,
    wine.csv_inferred_types: wine_sql.INFERRED_TYPES,
    wine.csv_sql_report: wine_sql.LAB_FILE_REPORT,
    wine.quality_summary: wine_sql.QUALITY_SUMMARY,
    wine.alcohol_quality_corr: wine_sql.ALCOHOL_CORRELATION,
    wine.quality_by_alcohol_bin: wine_sql.ALCOHOL_BINS,
    wine.citric_shortlist: wine_sql.NUMBERED_SHORTLIST,
    wine.clean_rows: wine_sql.CLEAN_SAMPLES,
    wine.cleaning_report: wine_sql.CLEANING_REPORT,
    wine.feature_profile: wine_sql.COLUMN_PROFILES,
    wine.feature_correlations: wine_sql.COLUMN_CORRELATIONS,
    wine.standardized_features: wine_sql.STANDARDIZED_SAMPLES,
    ticks.window_backfill: ticks_sql.WINDOW_COUNTS,
    ticks.window_counts_stream: ticks_sql.WINDOW_COUNTS,
    ticks.moving_sum_stream: ticks_sql.MOVING_SUMS,
    ticks.on_time_counts_stream: ticks_sql.ON_TIME_COUNTS,
    ticks.late_rows_stream: ticks_sql.LATE_TICKS,
    weblogs.log_parse: weblogs_sql.PARSED_LINES,
    weblogs.log_rollup: weblogs_sql.REQUEST_ROLLUP,
    weblogs.slowest_calls: weblogs_sql.SLOWEST_CALLS,
    weblogs.health_stream: weblogs_sql.HOST_HEALTH,
    policies.policy_audit: policies_sql.SPEC_VERDICTS,
    policies.rule_violation_counts: policies_sql.VIOLATIONS_PER_RULE,
    policies.effective_settings: policies_sql.EFFECTIVE_SETTINGS,
    policies.forbidden_settings: policies_sql.FORBIDDEN_SETTINGS,
    policies.cost_by_center: policies_sql.COST_BY_CENTER,
    policies.compliance_stream: policies_sql.CURRENT_VERDICTS,
    policies.file_rules: policies_sql.DOCUMENT_RULES,
    policies.file_drift: policies_sql.POLICY_DRIFT,
}
QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if query in REFERENCE_SQL
]
QUERIES_WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if query not in REFERENCE_SQL
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, query):
    """Run the query on all three datasets concurrently, which also verifies that runs are isolated."""

    def assert_query_result(data_dir):
        assert_matches_sql(
            query(spark.newSession(), data_dir), REFERENCE_SQL[query], data_dir
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_query_result, [sample_dir, odd_dir, empty_dir]))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_nan_for_empty_tables(
    spark, empty_dir, query
):
    values = [value for row in query(spark, empty_dir).collect() for value in row]
    assert not any(isinstance(value, float) and math.isnan(value) for value in values)
