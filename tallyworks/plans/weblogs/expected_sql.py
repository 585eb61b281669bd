"""Expected results of the web log queries, computed independently in DuckDB SQL from the input tables."""

PARSED_LINES = r"""
    SELECT line_id, host, logged_at, coalesce(part.method <> '', false) AS is_request,
        if(is_request, part.method, NULL) AS method, if(is_request, part.path, NULL) AS path,
        try_cast(part.duration AS DOUBLE) AS duration_seconds, try_cast(part.status AS INT) AS status
    FROM (
        SELECT DISTINCT *, regexp_extract(
            line,
            '^Request: (\S+) (.*) \| Duration: ([0-9]+\.[0-9]{4})s \| Status: ([0-9]{3})$',
            ['method', 'path', 'duration', 'status']
        ) AS part
        FROM request_log_lines
    )"""

REQUEST_ROLLUP = f"""
    SELECT method, path, status, count(*) AS line_count,
        avg(duration_seconds) AS avg_seconds, max(duration_seconds) AS max_seconds,
        list(duration_seconds ORDER BY duration_seconds)[(95 * count(*) + 99) // 100] AS p95_seconds
    FROM ({PARSED_LINES}) GROUP BY ALL"""

SLOWEST_CALLS = f"""
    SELECT method, path, (row_number() OVER slowest)::INT AS sort_position,
        line_id, host, logged_at, duration_seconds, status
    FROM ({PARSED_LINES}) WHERE is_request
    WINDOW slowest AS (PARTITION BY method, path ORDER BY duration_seconds DESC, line_id)
    QUALIFY sort_position <= 5"""

HOST_HEALTH = f"""
    SELECT host, date_trunc('minute', logged_at) AS window_start, count(status) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
        count(*) FILTER (NOT is_request) AS other_lines,
        avg(duration_seconds) AS avg_seconds, max(duration_seconds) AS max_seconds
    FROM ({PARSED_LINES}) GROUP BY ALL"""
