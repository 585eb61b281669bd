"""Expected results of the retail queries, implemented independently in DuckDB SQL over the input tables."""

_SALE_COLUMNS = "order_id, item_id, category, country, price, quantity, ts"
_ENRICHED_COLUMNS = (
    f"{_SALE_COLUMNS}, price * quantity AS revenue, hour(ts)::INT AS hour"
)
_IN_SCOPE = "isfinite(price) AND price > 50 AND country IN ('CA', 'US')"
_LINE_TOTAL = "CASE WHEN isfinite(price) THEN price::DECIMAL(24, 12) * quantity END"
_REVENUE = f"round(sum({_LINE_TOTAL}), 2)::DOUBLE AS revenue"
_UNITS = "sum(quantity)::BIGINT AS units"
_TOTALS = f"count(DISTINCT order_id) AS orders, {_UNITS}, {_REVENUE}"

_LOADED = f"SELECT DISTINCT {_SALE_COLUMNS} FROM retail_items WHERE {_IN_SCOPE}"
_VALID_UPDATES = (
    f"SELECT * FROM retail_updates WHERE item_id IS NOT NULL AND {_IN_SCOPE}"
)


def _dense_rank_sql(alias: str, partition_by: str) -> str:
    return f"(dense_rank() OVER (PARTITION BY {partition_by} ORDER BY revenue DESC NULLS LAST))::INT AS {alias}"


def _merged(
    order: str = "batch_no DESC, changed_at DESC, update_id DESC", batches: str = "true"
) -> str:
    return f"""
        SELECT {_SALE_COLUMNS}, update_id FROM (({_LOADED}) UNION ALL BY NAME ({_VALID_UPDATES} AND {batches}))
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY {order}) = 1"""


def _parse_integer_sql(field: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {data_type}) END"


_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_RAW_SALES = rf"""
    SELECT *, {_parse_integer_sql("f[1]", "BIGINT")} AS order_id, {_parse_integer_sql("f[2]", "BIGINT")} AS item_id,
        nullif(f[3], '') AS category, nullif(f[4], '') AS country,
        CASE WHEN regexp_full_match(f[5], 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND NOT isinf(try_cast(f[5] AS DOUBLE)) THEN try_cast(f[5] AS DOUBLE) END AS price,
        {_parse_integer_sql("f[6]", "INT")} AS quantity,
        CASE WHEN f[7] LIKE '____-__-__T%' THEN try_cast(f[7] AS TIMESTAMP) END AS ts
    FROM (
        SELECT *, [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] AS f
        FROM retail_csv_lines WHERE line_no <> 1 AND line <> ''
    )"""

CATEGORY_REVENUE = f"SELECT country, category, {_TOTALS} FROM retail_items WHERE {_IN_SCOPE} GROUP BY ALL"

RANKED_CATEGORIES = f"SELECT *, {_dense_rank_sql('rev_rank_in_country', 'country')} FROM ({CATEGORY_REVENUE})"

RANKED_HOURS = f"""
    SELECT *, {_dense_rank_sql("hour_rank", "country")}
    FROM (SELECT country, hour(ts)::INT AS hour, {_TOTALS} FROM retail_items GROUP BY ALL)"""

DAILY_TOP_CATEGORIES = f"""
    SELECT *, {_dense_rank_sql("rev_rank", "ds, country")}
    FROM (
        SELECT ts::DATE AS ds, country, category, {_REVENUE} FROM retail_items
        WHERE isfinite(price) AND quantity IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    )
    QUALIFY rev_rank <= 3"""

ORDER_TOTALS = f"""
    SELECT order_id, count(*) AS item_count, count(DISTINCT category) AS categories, {_UNITS}, {_REVENUE},
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT DISTINCT * FROM retail_items) WHERE order_id IS NOT NULL GROUP BY ALL"""

TOP_ORDERS = f"""
    SELECT country, (row_number() OVER best)::INT AS sort_position, order_id, units, revenue
    FROM (
        SELECT country, order_id, {_UNITS}, {_REVENUE} FROM (SELECT DISTINCT * FROM retail_items)
        WHERE isfinite(price) AND order_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
    )
    WINDOW best AS (PARTITION BY country ORDER BY revenue DESC, order_id)
    QUALIFY sort_position <= 10"""

ITEM_RANKS_IN_ORDER = f"""
    SELECT *, {_dense_rank_sql("rev_rank_in_order", "order_id")}
    FROM (
        SELECT DISTINCT item_id, order_id, round({_LINE_TOTAL}, 2)::DOUBLE AS revenue
        FROM retail_items WHERE order_id IS NOT NULL
    )"""

SALES_WITH_DEPARTMENT = f"""
    SELECT {_ENRICHED_COLUMNS}, CASE category
        WHEN 'Books' THEN 'Media' WHEN 'Games' THEN 'Media' WHEN 'Electronics' THEN 'Hardgoods'
        WHEN 'Grocery' THEN 'Consumable' WHEN 'Clothing' THEN 'Apparel' END AS dept
    FROM retail_items WHERE {_IN_SCOPE}"""

DEPARTMENT_SHARES = f"""
    SELECT *, revenue / nullif(sum(revenue::DECIMAL(24, 2)) OVER (PARTITION BY country), 0) AS revenue_share
    FROM (SELECT country, dept, {_TOTALS} FROM retail_items LEFT JOIN category_depts USING (category) GROUP BY ALL)"""

_BAND = """CASE WHEN price IS NULL THEN 'unknown' WHEN isnan(price) THEN 'low'
    WHEN price >= 75 THEN 'high' WHEN price >= 40 THEN 'mid' ELSE 'low' END AS price_band"""

BAND_COUNTS = (
    f"SELECT {_BAND}, count(*) AS cnt FROM retail_items WHERE {_IN_SCOPE} GROUP BY ALL"
)

BAND_MIX = f"""
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY category) AS band_share
    FROM (SELECT category, {_BAND}, count(*) AS cnt FROM retail_items GROUP BY ALL)"""

_VALIDITY_CHECKS = {
    "order_id": "order_id IS NOT NULL",
    "category": "category IS NULL OR regexp_full_match(category, '[A-Z][a-z]+( [A-Z][a-z]+)*')",
    "country": "country IN ('CA', 'US', 'UK', 'DE', 'FR', 'JP', 'CN')",
    "price": "price BETWEEN 10 AND 100",
    "quantity": "coalesce(quantity, 1) BETWEEN 1 AND 4",
    "ts": "ts IS NOT NULL",
}

VIOLATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS rows_checked, count(*) - count({name}) AS missing,
        count(*) FILTER (({predicate}) IS NOT TRUE) AS violations FROM retail_items"""
    for name, predicate in _VALIDITY_CHECKS.items()
)

_FAILED_RULES = ", ".join(
    f"if(({predicate}) IS TRUE, NULL, '{name}')"
    for name, predicate in _VALIDITY_CHECKS.items()
)

FAILING_SALES = f"""
    SELECT *, [name FOR name IN [{_FAILED_RULES}] IF name IS NOT NULL] AS failed_rules
    FROM retail_items WHERE len(failed_rules) > 0"""

PASSING_SALES = f"""
    SELECT * REPLACE (coalesce(quantity, 1) AS quantity)
    FROM retail_items WHERE {" AND ".join(f"({predicate})" for predicate in _VALIDITY_CHECKS.values())}"""

EXPORTED_SALES = """
    SELECT order_id, item_id, nullif(category, '') AS category, nullif(country, '') AS country,
        price, quantity, ts, ts::DATE AS ds
    FROM retail_items"""

RECENT_DAYS = f"""
    SELECT ds, country, count(*) AS row_count, {_UNITS}, {_REVENUE} FROM ({EXPORTED_SALES})
    WHERE ds > (SELECT max(ts)::DATE - 3 FROM retail_items) GROUP BY ALL"""

INGESTED_SALES = f"""
    SELECT {_SALE_COLUMNS}, try_cast(regexp_extract(file_name, 'ds=([^/]*)/', 1) AS DATE) AS ds FROM ({_RAW_SALES})"""

ENRICHED_RAW_SALES = f"SELECT {_ENRICHED_COLUMNS} FROM ({_RAW_SALES}) WHERE {_IN_SCOPE}"

RANKED_RAW_CATEGORIES = f"""
    SELECT *, {_dense_rank_sql("rev_rank_in_country", "country")}
    FROM (SELECT country, category, {_TOTALS} FROM ({_RAW_SALES}) WHERE {_IN_SCOPE} GROUP BY ALL)"""

_FIRST_BAD_FIELD = " ".join(
    f"WHEN f[{position}] <> '' AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(_SALE_COLUMNS.split(", "), 1)
)

REJECTED_LINES = f"""
    SELECT line_id, file_name, line_no, reason, CASE WHEN reason = 'bad_value' THEN first_bad END AS bad_column
    FROM (
        SELECT *, CASE {_FIRST_BAD_FIELD} END AS first_bad, CASE
            WHEN NOT regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*') THEN 'bad_quoting'
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN first_bad IS NOT NULL THEN 'bad_value' END AS reason
        FROM ({_RAW_SALES})
    )
    WHERE reason IS NOT NULL"""

LOADED_ITEMS = f"SELECT {_ENRICHED_COLUMNS} FROM ({_LOADED})"

MERGED_ITEMS = f"SELECT {_ENRICHED_COLUMNS} FROM ({_merged()})"

EARLIEST_ITEMS = f"SELECT 0::BIGINT AS version, * FROM ({LOADED_ITEMS})"

ROLLED_BACK_ITEMS = f"""
    SELECT (SELECT count(DISTINCT batch_no) + 1 FROM retail_updates) AS version, {_ENRICHED_COLUMNS}
    FROM ({_merged(batches="batch_no < (SELECT max(batch_no) FROM retail_updates)")})"""

ITEMS_WITH_NEWEST_CORRECTION = f"""
    SELECT {_ENRICHED_COLUMNS}, update_id AS last_update_id FROM ({_merged(order="changed_at DESC, update_id DESC")})"""

SILVER_HISTORY = f"""
    WITH named AS (SELECT DISTINCT batch_no, item_id FROM ({_VALID_UPDATES})),
    effects AS (
        SELECT batch_no, item_id NOT IN (SELECT item_id FROM ({_LOADED}))
            AND batch_no = min(batch_no) OVER (PARTITION BY item_id) AS is_new
        FROM named
    ),
    steps AS (
        SELECT 'WRITE' AS operation, NULL::INT AS batch_no, count(*) AS rows_inserted, 0 AS rows_updated
        FROM ({_LOADED})
        UNION ALL
        SELECT 'MERGE', batch_no, count(*) FILTER (is_new), count(*) FILTER (NOT is_new)
        FROM (SELECT DISTINCT batch_no FROM retail_updates) LEFT JOIN effects USING (batch_no) GROUP BY batch_no
    )
    SELECT row_number() OVER so_far - 1 AS version, operation, batch_no,
        (sum(rows_inserted) OVER so_far)::BIGINT AS row_count, rows_inserted, rows_updated
    FROM steps WINDOW so_far AS (ORDER BY batch_no NULLS FIRST)"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN before.{name} IS DISTINCT FROM after.{name} THEN '{name}' END"
    for name in _SALE_COLUMNS.split(", ")
)

ITEM_CHANGES = f"""
    SELECT * FROM (
        SELECT after.item_id, if(before.item_id IS NULL, 'insert', 'update') AS change_type,
            [name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL AND before.item_id IS NOT NULL] AS changed_columns,
            before.revenue AS old_revenue, after.revenue AS new_revenue
        FROM ({MERGED_ITEMS}) AS after LEFT JOIN ({LOADED_ITEMS}) AS before ON after.item_id = before.item_id
    )
    WHERE change_type = 'insert' OR len(changed_columns) > 0"""

LATEST_ITEMS = f"""
    SELECT (row_number() OVER (ORDER BY ts DESC NULLS LAST, item_id))::INT AS sort_position, *
    FROM ({MERGED_ITEMS}) QUALIFY sort_position <= 5"""

KEY_CONFLICTS = """
    SELECT batch_no, item_id,
        CASE WHEN item_id IS NULL THEN 'null_key' WHEN count(DISTINCT update_id) > 1 THEN 'conflict'
            ELSE 'repeated_row' END AS problem,
        count(*) AS source_rows, count(DISTINCT update_id) AS distinct_updates
    FROM retail_updates GROUP BY batch_no, item_id HAVING item_id IS NULL OR count(*) > 1"""

DAILY_REVENUE = f"SELECT ts::DATE AS ds, country, category, {_TOTALS} FROM ({_merged()}) GROUP BY ALL"

RANKED_CATEGORIES_BY_STAGE = f"""
    SELECT *, {_dense_rank_sql("rev_rank_in_country", "stage, country")}
    FROM (
        SELECT stage, country, nullif(category, '') AS category, {_TOTALS}
        FROM (SELECT 'loaded' AS stage, * FROM ({_LOADED}) UNION ALL SELECT 'merged', {_SALE_COLUMNS} FROM ({_merged()}))
        GROUP BY 1, 2, 3
    )"""

CATEGORY_REVENUE_OF_DISTINCT_ITEMS = (
    f"SELECT country, category, {_TOTALS} FROM ({_LOADED}) GROUP BY ALL"
)

_OBSERVATIONS = """
    SELECT *, hour(ts)::DOUBLE AS hour, if((item_id % 10 + 10) % 10 < 8, 'train', 'test') AS split
    FROM retail_items WHERE isfinite(price) AND quantity IS NOT NULL AND ts IS NOT NULL"""


def _least_squares_sql(source_sql: str, group_col: str, min_rows: int) -> str:
    """Build SQL that fits a two-feature least-squares model per group from the three pairwise correlations."""
    return f"""
        SELECT grp, row_count,
            if(solvable, (r_pq - r_hq * r_ph) / (1 - r_ph * r_ph) * s_q / s_p, NULL) AS coef_price,
            if(solvable, (r_hq - r_pq * r_ph) / (1 - r_ph * r_ph) * s_q / s_h, NULL) AS coef_hour,
            m_q - coef_price * m_p - coef_hour * m_h AS intercept
        FROM (
            SELECT {group_col} AS grp, count(*) AS row_count, avg(price) AS m_p, avg(hour) AS m_h, avg(quantity) AS m_q,
                stddev_pop(price) AS s_p, stddev_pop(hour) AS s_h, stddev_pop(quantity) AS s_q,
                corr(price, hour) AS r_ph,
                if(s_q = 0, 0, corr(price, quantity)) AS r_pq, if(s_q = 0, 0, corr(hour, quantity)) AS r_hq,
                row_count >= {min_rows} AND r_ph * r_ph < 1 - 1e-12 AS solvable
            FROM ({source_sql}) GROUP BY grp
        )"""


_SQUARED_ERROR = "pow(quantity - intercept - coef_price * price - coef_hour * hour, 2)"

DEMAND_MODEL = f"""
    SELECT split, count(*) AS row_count, intercept, coef_price, coef_hour, sqrt(avg({_SQUARED_ERROR})) AS rmse,
        1 - avg({_SQUARED_ERROR}) / nullif(var_pop(quantity), 0) AS r2
    FROM (SELECT *, 'train' AS grp FROM ({_OBSERVATIONS} AND {_IN_SCOPE}))
    LEFT JOIN ({_least_squares_sql(f"{_OBSERVATIONS} AND {_IN_SCOPE}", "split", 3)}) USING (grp)
    GROUP BY split, intercept, coef_price, coef_hour"""

DEMAND_MODELS_BY_COUNTRY = f"""
    SELECT country, row_count, intercept, coef_price, coef_hour, sqrt(avg({_SQUARED_ERROR})) AS rmse
    FROM ({_OBSERVATIONS}) JOIN ({_least_squares_sql(_OBSERVATIONS, "country", 10)}) ON country IS NOT DISTINCT FROM grp
    GROUP BY ALL"""

VALID_LINES = f"""
    SELECT line_id, {_SALE_COLUMNS}, try_cast(regexp_extract(file_name, 'ds=([^/]*)/', 1) AS DATE) AS ds
    FROM ({_RAW_SALES}) ANTI JOIN ({REJECTED_LINES}) USING (line_id)"""

LINE_OUTCOMES = f"""
    WITH checked AS (
        SELECT *, CASE WHEN line_id IN (SELECT line_id FROM ({REJECTED_LINES})) THEN 'rejected'
            WHEN ({_IN_SCOPE}) IS NOT TRUE THEN 'filtered' WHEN item_id IS NULL THEN 'keyless' END AS refused
        FROM ({_RAW_SALES})
    ), fates AS (
        SELECT *, coalesce(
            refused, if(line_id = max(line_id) OVER (PARTITION BY refused, item_id), 'loaded', 'superseded')) AS fate
        FROM checked
    )
    SELECT file_name, count(fate) AS data_lines, count(*) FILTER (fate = 'rejected') AS rejected,
        count(*) FILTER (fate = 'filtered') AS filtered, count(*) FILTER (fate = 'keyless') AS keyless,
        count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'loaded') AS loaded,
        round(sum(if(fate = 'loaded', {_LINE_TOTAL}, NULL)), 2)::DOUBLE AS revenue
    FROM (SELECT DISTINCT file_name FROM retail_csv_lines) LEFT JOIN fates USING (file_name) GROUP BY ALL"""

TOTALS_BY_LABEL = " UNION ALL ".join(
    f"""SELECT '{label}' AS report, country, {label} AS label, count(*) AS row_count, {_TOTALS}
        FROM (SELECT *, {_BAND} FROM retail_items LEFT JOIN category_depts USING (category) WHERE {_IN_SCOPE})
        GROUP BY ALL"""
    for label in ("category", "dept", "price_band")
)

COUNTRY_TOTALS_BY_VERSION = f"""
    WITH versions AS (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1 AS version
        FROM (SELECT batch_no FROM retail_updates UNION SELECT NULL)
    ), held AS (
        SELECT version, {_SALE_COLUMNS} FROM (({_LOADED}) UNION ALL BY NAME ({_VALID_UPDATES})) AS offered
        JOIN versions ON offered.batch_no IS NULL OR offered.batch_no <= versions.batch_no
        QUALIFY row_number() OVER (
            PARTITION BY version, item_id ORDER BY offered.batch_no DESC, changed_at DESC, update_id DESC) = 1
    )
    SELECT version, country, count(*) AS row_count, {_UNITS}, {_REVENUE}, max(ts) AS last_ts FROM held GROUP BY ALL"""
