import pytest
from pyspark.sql.functions import col, lit

from tallyworks.functions.user_defined import make_label_pandas_udf, make_label_udf
from tallyworks.plans.retail import (
    departments,
    expected_sql,
    price_bands,
    queries,
    reports,
)
from tallyworks.plans.retail.sales import enrich, with_revenue
from tallyworks.plans.retail.shared import publish_reports
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import load_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    make_sale_row,
    shuffled_bytes,
    table,
)

EXACT_ORDER_COUNTS_SQL = """
    SELECT ['day_country', NULL, 'country', 'all'][grouping(ds, country) + 1], ds, country,
        count(*), count(DISTINCT order_id)
    FROM (SELECT *, ts::DATE AS ds FROM retail_items) GROUP BY ROLLUP (country, ds)"""


@pytest.fixture(scope="module")
def many_sales(spark):
    """Return enough sales (five per order) for row data to dominate the fixed shuffle overhead."""
    id_exprs = "id AS item_id", "id DIV 5 AS order_id"
    value_exprs = (
        "'Books' AS category",
        "'US' AS country",
        "1 AS quantity",
        "RAND(1) * 100 AS revenue",
    )
    return materialize(
        spark.range(100_000, numPartitions=2).selectExpr(*id_exprs, *value_exprs)
    )


@pytest.mark.parametrize("large_order_rows", [0, 20])
@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(reports.order_totals, expected_sql.ORDER_TOTALS, id="totals"),
        pytest.param(
            reports.item_ranks_in_order, expected_sql.ITEM_RANKS_IN_ORDER, id="ranks"
        ),
    ],
)
def test_large_order_threshold_does_not_change_results(
    spark, odd_dir, report, sql, large_order_rows
):
    sales = with_revenue(load_table(spark, odd_dir, "retail_items"))
    assert_matches_sql(report(sales, large_order_rows), sql, odd_dir)


def test_top_orders_shuffles_far_less_than_a_full_shuffle(
    spark, many_sales, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    top_orders_df = reports.top_orders(many_sales)
    assert (
        sum(map(shuffled_bytes, [*materialized_dfs, top_orders_df]))
        < shuffled_bytes(many_sales.distinct()) / 2
    )


def test_top_orders_matches_sql_on_edge_cases_with_minimal_shortlist(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(reports, "SHORTLIST_ORDERS", 1)
    assert_matches_sql(
        queries.top_orders(spark, odd_dir), expected_sql.TOP_ORDERS, odd_dir
    )


@pytest.mark.parametrize("shortlisted", [1, reports.SHORTLIST_ORDERS])
def test_top_orders_handles_duplicates_and_returns(spark, monkeypatch, shortlisted):
    monkeypatch.setattr(reports, "SHORTLIST_ORDERS", shortlisted)
    duplicates = [
        *[make_sale_row(1, country=None)] * 3,
        make_sale_row(2, country=None, order_id=2, price=70.0),
    ]
    returned = [
        make_sale_row(3, quantity=9),
        make_sale_row(4, quantity=-9),
        make_sale_row(5, order_id=2),
    ]
    tied = [
        make_sale_row(6, country=""),
        *[make_sale_row(7, country="", order_id=2)] * 2,
    ]
    only_returns = [
        make_sale_row(8, country="DE", quantity=-2),
        make_sale_row(9, country="DE", order_id=2, quantity=-1),
    ]
    duplicate_ids = [
        make_sale_row(item_id, country="FR", price=price)
        for item_id in (10, None)
        for price in (1.0, 1.0, 2.0)
    ]
    invalid = [
        make_sale_row(11, country="JP", order_id=None),
        make_sale_row(12, country="JP", price=NAN),
    ]
    overflowing = [
        make_sale_row(13, country="CN", price=1e308, quantity=2),
        make_sale_row(14, country="CN", order_id=2, price=1e308, quantity=2),
        make_sale_row(15, country="CN", order_id=3, price=1e308, quantity=2),
        make_sale_row(16, country="CN", order_id=3, price=1e308, quantity=-2),
    ]
    rows = [
        *duplicates,
        *returned,
        *tied,
        *only_returns,
        *duplicate_ids,
        *invalid,
        *overflowing,
    ]
    expected = [
        (None, 1, 2, 1, 70.0),
        ("US", 1, 2, 1, 60.0),
        ("", 1, 1, 1, 60.0),
        ("DE", 1, 2, -1, -60.0),
        ("FR", 1, 1, 4, 6.0),
        ("CN", 1, 3, 0, NAN),
    ]
    assert_same_rows(
        reports.top_orders(with_revenue(table(spark, "retail_items", rows)), 1),
        expected,
    )


def test_stage_totals_match_aggregating_each_stage_separately(spark, odd_dir):
    stages = {
        "even": col("item_id") % 2 == 0,
        "over 50": col("price") > 50,
        "none": lit(False),
    }
    sales = with_revenue(load_table(spark, odd_dir, "retail_items")).withColumns(stages)
    totals = collect_rows(
        reports.revenue_by(
            sales, "country", "category", count_rows=True, stages=list(stages)
        )
    )
    for stage, condition in stages.items():
        expected = reports.revenue_by(
            sales.where(condition), "country", "category", count_rows=True
        )
        assert_same_rows([row[1:] for row in totals if row[0] == stage], expected)


def test_sql_report_sorts_by_revenue_descending_and_registers_view(spark, odd_dir):
    report = collect_rows(queries.revenue_sql(spark, odd_dir))
    revenues = [-INF if row[-1] is None else row[-1] for row in report]
    assert revenues == sorted(revenues, reverse=True)
    assert_same_rows(
        queries.revenue_rank(spark, odd_dir).drop("rev_rank_in_country"), report
    )
    assert_same_rows(
        spark.table("sales_enriched"),
        enrich(load_table(spark, odd_dir, "retail_items")),
    )


def test_approx_order_counts_are_within_tolerance_at_every_grain(spark, filled_dir):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(EXACT_ORDER_COUNTS_SQL, filled_dir))
    }
    estimated = collect_rows(queries.orders_approx(spark, filled_dir))
    assert len(estimated) == len(exact)
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=3
    )


def test_approx_order_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    sales = load_table(spark, sample_dir, "retail_items")
    baseline, with_duplicates = (
        reports.estimate_distinct_orders(df)
        for df in (sales, sales.union(sales).repartition(5))
    )
    assert_same_rows(with_duplicates.drop("row_count"), baseline.drop("row_count"))


@pytest.mark.parametrize("form", ["built in", "per value", "per batch"])
def test_native_udf_and_pandas_udf_price_bands_match(spark, form):
    band_fn = {
        "built in": price_bands.price_band,
        "per value": make_label_udf(price_bands.band_of_price),
        "per batch": make_label_pandas_udf(price_bands.bands_of_prices),
    }[form]
    bands = {
        "high": [75.0, INF],
        "low": [NAN, -INF, 0.0, 39.99],
        "mid": [40.0, 60.0, 74.99],
        "unknown": [None],
    }
    rows = [
        make_sale_row(1, category=band, price=price)
        for band in bands
        for price in bands[band]
    ]
    sales = table(spark, "retail_items", rows)
    assert collect_rows(price_bands.band_counts(sales, band_fn)) == [
        (band, len(bands[band])) for band in bands
    ]
    assert_same_rows(
        price_bands.band_shares_by_category(sales, band_fn),
        [(band, band, len(bands[band]), 1.0) for band in bands],
    )


@pytest.mark.parametrize("mapping", [{}, {"Books": "Paper", "books ": "Typos"}])
def test_with_department_uses_provided_mapping(spark, mapping):
    categories = ["Books", "Books", "books ", "Games", None]
    sales = table(
        spark,
        "retail_items",
        [make_sale_row(1, category=category) for category in categories],
    )
    mapped_df = departments.with_department(sales, mapping).select("category", "dept")
    assert_same_rows(
        mapped_df, [(category, mapping.get(category)) for category in categories]
    )


def test_department_shares_are_computed_per_country(spark):
    sales = [
        make_sale_row(1, price=10.0, quantity=2),
        make_sale_row(2, category="Games", price=10.0, order_id=2),
        make_sale_row(3, category="Unlisted", price=10.0),
        make_sale_row(4, country="DE", quantity=1),
        make_sale_row(5, country="DE", quantity=-1),
    ]
    revenue_df = with_revenue(table(spark, "retail_items", sales))
    shares = departments.department_shares(revenue_df, departments.CORE_DEPARTMENTS)
    expected = [
        ("US", "Media", 2, 3, 30.0, 0.75),
        ("US", None, 1, 1, 10.0, 0.25),
        ("DE", "Media", 1, 0, 0.0, None),
    ]
    assert_same_rows(shares, expected)


def test_department_shares_shuffle_order_keys_without_partial_sums(many_sales):
    order_keys = departments.with_department(
        many_sales, departments.CORE_DEPARTMENTS
    ).select("country", "dept", "order_id")
    shares = departments.department_shares(many_sales, departments.CORE_DEPARTMENTS)
    assert shuffled_bytes(shares) < 1.2 * shuffled_bytes(order_keys.distinct())


def test_department_shares_keep_duplicates_and_groups_with_missing_values(spark):
    sales = [
        *[make_sale_row(1, country=None, category=None)] * 2,
        make_sale_row(2, country=None, category="", order_id=2),
        make_sale_row(3, country="", order_id=None),
        make_sale_row(4, country="", category=None, price=NAN, quantity=None),
    ]
    revenue_df = with_revenue(table(spark, "retail_items", sales))
    expected = [
        (None, None, 2, 3, 180.0, 1.0),
        ("", "Media", 0, 1, 60.0, 1.0),
        ("", None, 1, None, None, None),
    ]
    assert_same_rows(
        departments.department_shares(revenue_df, departments.CORE_DEPARTMENTS),
        expected,
    )
    assert departments.department_shares(
        revenue_df.limit(0), departments.CORE_DEPARTMENTS
    ).isEmpty()


def test_shared_reports_scan_sales_once_and_unpersist_cache(spark, tmp_path):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    sales = table(
        spark,
        "retail_items",
        [
            make_sale_row(1),
            make_sale_row(2, category="Toys", price=80.0),
            make_sale_row(3, country="DE"),
        ],
    )
    result = publish_reports(
        sales.mapInArrow(count_rows, sales.schema),
        departments.CORE_DEPARTMENTS,
        str(tmp_path),
    )
    labels = {
        "category": ["Books", "Toys"],
        "dept": ["Media", None],
        "price_band": ["mid", "high"],
    }
    for name, (mid_price_label, high_price_label) in labels.items():
        assert_same_rows(
            result.reports[name],
            [
                ("US", mid_price_label, 1, 1, 1, 60.0),
                ("US", high_price_label, 1, 1, 1, 80.0),
            ],
        )
    assert (result.enriched_rows, rows_read.value) == (2, 3)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
