"""Expected results of the tick queries, computed independently in DuckDB SQL from the input tables."""

_WINDOW_START = "time_bucket(INTERVAL 10 SECOND, ts)"


def _window_counts_sql(source_sql: str) -> str:
    return f"""
        SELECT {_WINDOW_START} AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
            (tick_value % 10)::INT AS value, count(*) AS cnt
        FROM {source_sql} GROUP BY ALL"""


WINDOW_COUNTS = _window_counts_sql("rate_ticks")

ON_TIME_COUNTS = _window_counts_sql(
    "(SELECT DISTINCT tick_value, ts FROM rate_ticks WHERE received_at <= ts + INTERVAL 60 SECOND)"
)

MOVING_SUMS = f"""
    SELECT {_WINDOW_START} - to_seconds(lead_in) AS window_start, window_start + INTERVAL 30 SECOND AS window_end,
        count(*) AS cnt, sum(tick_value % 10)::BIGINT AS moving_sum
    FROM (SELECT *, unnest([0, 10, 20]) AS lead_in FROM rate_ticks) GROUP BY ALL"""

LATE_TICKS = "SELECT * FROM rate_ticks WHERE received_at > ts + INTERVAL 60 SECOND"
