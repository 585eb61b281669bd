"""Revenue reports over sales that have a `revenue` column.

Rows with the same `item_id` are exact duplicates. Item-level and order-level reports deduplicate them;
the other reports count every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lit,
    nullif,
    struct,
    when,
)

from tallyworks.functions.money import round_to_cents, rounded_total, rounded_total_sql
from tallyworks.operators.joins import null_safe_join, lookup_join
from tallyworks.operators.placement import LARGE_GROUP_ROWS, split_large_groups
from tallyworks.operators.ranking import (
    descending_rank,
    distributed_dense_rank,
    top_n_rows,
)
from tallyworks.plans.retail.sales import with_day, with_hour
from tallyworks.sources.catalog import TableName, quoted
from tallyworks.sources.daily import DAY_COLUMN
from tallyworks.sources.scratch import materialize

ENRICHED_VIEW = "sales_enriched"
# Orders per country that `top_orders` aggregates in its first pass. Only affects how often a second pass is needed.
SHORTLIST_ORDERS = 100

CATEGORY_REVENUE_SQL = f"""
    SELECT
        country,
        category,
        COUNT(DISTINCT order_id) AS orders,
        SUM(quantity) AS units,
        {rounded_total_sql("revenue")} AS revenue
    FROM {ENRICHED_VIEW}
    GROUP BY ALL
    ORDER BY revenue DESC NULLS LAST, country, category
"""

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_SKETCH_PRECISION = 14
# Each revenue band contains at most 10,000 distinct values after rounding to cents.
_REVENUE_BAND_WIDTH = 100.0
# Split each sale into an order row and an amount row, so all of a group's amounts aggregate under a null order ID.
_STACKED_FACTS_SQL = """STACK(2,
    false, order_id, NULL, NULL,
    true, NULL, quantity, revenue
) AS (_is_amount, _order_id, _quantity, _revenue)"""
# Clamp negative revenue (returns) to 0. Unlike GREATEST, this sums to NaN whenever revenue does, and NaN ranks highest.
_POSITIVE_REVENUE = "((revenue + ABS(revenue)) / 2)"


def units_and_revenue(
    quantity: str = "quantity", revenue: str = "revenue"
) -> list[Column]:
    """Build the `units` and `revenue` sums from column names or SQL expressions. A sum over no values is null."""
    return [
        F.sum(expr(quantity)).alias("units"),
        rounded_total(revenue).alias("revenue"),
    ]


def revenue_by(
    sales: DataFrame,
    *group_cols: str,
    count_rows: bool = False,
    stages: Sequence[str] = (),
    orders_apart: bool = False,
) -> DataFrame:
    """Aggregate distinct orders, units and revenue per group, preceded by `row_count` if `count_rows` is set.

    `stages` lists boolean columns. Each stage aggregates the rows where its column is true, and is identified by a
    leading `stage` column. An order that belongs to several stages is shuffled only once.

    Without stages, Spark buffers and shuffles partial sums for every distinct order. `orders_apart` avoids this by
    counting orders in a separate scan, which is worthwhile when sales are cheap to read and orders span groups.
    """
    if stages:
        facts = sales.select(*group_cols, *stages, expr(_STACKED_FACTS_SQL)).groupBy(
            *group_cols, "_order_id"
        )
        orders = (
            facts.agg(inline(array(*map(_aggregate_stage, stages))))
            .filter("_in_stage")
            .groupBy("stage", *group_cols)
        )
        # Only the row with a null order ID has sums, and they already cover the whole group.
        row_count, units, revenue = (
            F.max(name).alias(name) for name in ("row_count", "units", "revenue")
        )
        totals = orders.agg(
            row_count, count("_order_id").alias("orders"), units, revenue
        )
    elif orders_apart:
        orders = sales.groupBy(*group_cols).agg(
            count_distinct("order_id").alias("orders")
        )
        sums = sales.groupBy(*group_cols).agg(
            count("*").alias("row_count"), *units_and_revenue()
        )
        totals = null_safe_join(sums, orders, group_cols, "inner").select(
            *group_cols, "row_count", "orders", "units", "revenue"
        )
    else:
        counts = count("*").alias("row_count"), count_distinct("order_id").alias(
            "orders"
        )
        totals = sales.groupBy(*group_cols).agg(*counts, *units_and_revenue())
    return totals if count_rows else totals.drop("row_count")


def country_totals_in_sql(spark: SparkSession, table: TableName) -> DataFrame:
    """Query a catalog table's current contents for row count, units, revenue and latest sale time per country."""
    return spark.sql(f"""
        SELECT
            country,
            COUNT(*) AS row_count,
            SUM(quantity) AS units,
            {rounded_total_sql("revenue")} AS revenue,
            MAX(ts) AS last_ts
        FROM {table}
        GROUP BY country""")


def ranked_categories(
    sales: DataFrame, *within: str, stages: Sequence[str] = ()
) -> DataFrame:
    """Rank categories by revenue per country, further partitioned by the `within` columns and by stage."""
    totals = revenue_by(sales, *within, "country", "category", stages=stages)
    partition_cols = ["stage", *within] if stages else within
    return totals.withColumn(
        "rev_rank_in_country", descending_rank("revenue", [*partition_cols, "country"])
    )


def sort_by_revenue_desc(report: DataFrame) -> DataFrame:
    """Sort a category report by descending revenue, then by country and category."""
    return report.orderBy(desc_nulls_last("revenue"), "country", "category")


def category_revenue_in_sql(enriched_sales: DataFrame) -> DataFrame:
    """Query category revenue through the `sales_enriched` temp view, which stays registered for ad hoc SQL."""
    enriched_sales.createOrReplaceTempView(ENRICHED_VIEW)
    return enriched_sales.sparkSession.sql(CATEGORY_REVENUE_SQL)


def ranked_hours(sales: DataFrame) -> DataFrame:
    """Rank the hours of the day by revenue within each country."""
    totals = revenue_by(with_hour(sales), "country", "hour")
    return totals.withColumn("hour_rank", descending_rank("revenue", ["country"]))


def daily_top_categories(sales: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top categories by revenue per day and country, up to `max_rank`. Ties share a rank."""
    dated_sales = with_day(
        sales.filter(col("revenue").isNotNull() & col("ts").isNotNull())
    )
    totals = dated_sales.groupBy(DAY_COLUMN, "country", "category").agg(
        rounded_total("revenue").alias("revenue")
    )
    ranked = totals.withColumn(
        "rev_rank", descending_rank("revenue", [DAY_COLUMN, "country"])
    )
    return ranked.filter(col("rev_rank") <= max_rank)


def daily_country_totals(sales: DataFrame) -> DataFrame:
    """Aggregate row count, units and revenue per `ds` and country. An empty country is treated as null."""
    country = nullif("country", lit("")).alias("country")
    return sales.groupBy(DAY_COLUMN, country).agg(
        count("*").alias("row_count"), *units_and_revenue()
    )


def order_totals(
    sales: DataFrame, large_order_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Aggregate item and category counts, units, revenue and first and last timestamps per order.

    Sorting within an order makes duplicates and items of the same category adjacent, so regular orders need one
    shuffle. Large orders need three, each of which distributes their rows across many tasks.
    """

    def aggregate_orders(items: DataFrame, category_count: Column) -> DataFrame:
        return items.groupBy("order_id").agg(
            count("*").alias("item_count"),
            category_count.alias("categories"),
            *units_and_revenue(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    def differs_from_previous(column: str) -> Column:
        order_window = Window.partitionBy("order_id").orderBy(
            asc_nulls_first("category"), "item_id"
        )
        return ~lag(column).over(order_window).eqNullSafe(col(column))

    items = _select_items_with_order_id(sales, "category", "quantity", "revenue", "ts")
    regular_orders, large_orders = split_large_groups(
        items, "order_id", large_order_rows
    )
    flagged = regular_orders.withColumns(
        {
            "new_item": differs_from_previous("item_id"),
            "new_category": differs_from_previous("category"),
        }
    )
    report = aggregate_orders(flagged.filter("new_item"), count_if("new_category"))
    return (
        report
        if large_orders is None
        else report.union(
            aggregate_orders(large_orders.distinct(), count_distinct("category"))
        )
    )


def top_orders(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` orders by revenue per country, counting only an order's items in that country.

    Deduplication shuffles the items, so it is limited to orders that could reach the top `n`. An order's revenue has
    an upper bound, `ceiling`: the sum including duplicates and excluding returns, which is pre-aggregated map-side.
    Exact totals are computed for the orders with the highest bounds, then for any others that could outrank the nth.
    """
    keys = ["country", "order_id"]
    sales_with_revenue = sales.filter(col("revenue").isNotNull())
    items = _select_items_with_order_id(
        sales_with_revenue, "country", "quantity", "revenue"
    )

    def compute_exact_totals(orders: DataFrame) -> DataFrame:
        order_items = lookup_join(items, orders.select(*keys), keys, "left_semi")
        return order_items.distinct().groupBy(*keys).agg(*units_and_revenue())

    def get_top_per_country(orders: DataFrame, sort_col: str, limit: int) -> DataFrame:
        return top_n_rows(
            orders, [desc(sort_col), asc("order_id")], limit, within=["country"]
        )

    upper_bounds = items.groupBy(*keys).agg(
        rounded_total(_POSITIVE_REVENUE).alias("ceiling")
    )
    shortlist_size = max(n, SHORTLIST_ORDERS)
    shortlist = materialize(
        get_top_per_country(upper_bounds, "ceiling", shortlist_size)
    )
    exact_totals = materialize(compute_exact_totals(shortlist))

    nth_order = get_top_per_country(exact_totals, "revenue", n).filter(
        col("sort_position") == n
    )
    cutoffs = nth_order.select("country", "revenue", col("order_id").alias("rival_id"))
    exceeds_cutoff = "ceiling > revenue OR (ceiling = revenue AND order_id < rival_id)"
    last_shortlisted = shortlist.filter(col("sort_position") == shortlist_size)
    if (
        not null_safe_join(last_shortlisted, cutoffs, ["country"], "inner")
        .filter(exceeds_cutoff)
        .isEmpty()
    ):
        candidates = materialize(
            lookup_join(upper_bounds, cutoffs, ["country"], "inner").filter(
                exceeds_cutoff
            )
        )
        exact_totals = exact_totals.union(
            compute_exact_totals(
                null_safe_join(candidates, shortlist, keys, "left_anti")
            )
        )
    return get_top_per_country(exact_totals, "revenue", n).select(
        "country", "sort_position", "order_id", "units", "revenue"
    )


def item_ranks_in_order(
    sales: DataFrame, large_order_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Rank items by revenue within each order, handling orders of any size.

    Regular orders are deduplicated and ranked in one sort. Large orders are distributed across many tasks.
    """
    rank_col = "rev_rank_in_order"
    items = _select_items_with_order_id(
        sales, round_to_cents(col("revenue")).alias("revenue")
    )
    regular_orders, large_orders = split_large_groups(
        items, "order_id", large_order_rows
    )
    order_window = Window.partitionBy("order_id").orderBy(
        desc_nulls_last("revenue"), "item_id"
    )
    deduplicated = regular_orders.withColumn(
        "previous", lag("item_id").over(order_window)
    ).filter("NOT previous <=> item_id")
    ranked = deduplicated.drop("previous").withColumn(
        rank_col, descending_rank("revenue", ["order_id"])
    )
    if large_orders is None:
        return ranked
    return ranked.unionByName(
        distributed_dense_rank(
            large_orders.distinct(),
            "revenue",
            ["order_id"],
            rank_col,
            _REVENUE_BAND_WIDTH,
        )
    )


def latest_sales(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most recent sales, newest first."""
    latest = top_n_rows(sales, [desc_nulls_last("ts"), asc("item_id")], n)
    return latest.select("sort_position", *sales.columns)


def estimate_distinct_orders(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders per day and country, per country and overall, in one scan.

    Coarser grains merge the daily HyperLogLog sketches, so they count an order that spans days only once.
    """
    daily_sketches = (
        with_day(sales)
        .groupBy(DAY_COLUMN, "country")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("order_id", _SKETCH_PRECISION).alias("orders"),
        )
    )
    merged_sketch = hll_union_agg("orders")
    # Union the sketch with itself so the estimate uses only its registers and is independent of row order.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    grain = when(grouping(DAY_COLUMN) == 0, "day_country").when(
        grouping("country") == 0, "country"
    )
    measures = [
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        estimate.alias("orders_approx"),
    ]
    by_country = daily_sketches.groupingSets(
        [[DAY_COLUMN, "country"], ["country"]], DAY_COLUMN, "country"
    ).agg(grain.alias("grain"), *measures)
    overall = daily_sketches.agg(lit("all").alias("grain"), *measures)
    report = by_country.unionByName(overall, allowMissingColumns=True)
    return report.select("grain", DAY_COLUMN, "country", "row_count", "orders_approx")


def _aggregate_stage(stage: str) -> Column:
    stage_col = quoted(stage)
    return struct(
        lit(stage).alias("stage"),
        bool_or(stage_col).alias("_in_stage"),
        count_if(col(stage_col) & col("_is_amount")).alias("row_count"),
        *units_and_revenue(
            f"IF({stage_col}, _quantity, NULL)", f"IF({stage_col}, _revenue, NULL)"
        ),
    )


def _select_items_with_order_id(sales: DataFrame, *columns: Column | str) -> DataFrame:
    return sales.filter(col("order_id").isNotNull()).select(
        "item_id", "order_id", *columns
    )
