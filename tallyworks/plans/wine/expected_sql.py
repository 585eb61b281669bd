"""Expected results of the wine queries, implemented independently in DuckDB SQL over the input tables."""

from itertools import combinations

from tallyworks.plans.wine.lab_files import DEFAULT_COLUMNS

_FEATURES = DEFAULT_COLUMNS[:-1]
_NUMBER_PATTERN = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CLEAN = (
    "quality IS NOT NULL AND (alcohol > 0 OR isnan(alcohol)) AND (ph > 0 OR isnan(ph))"
)
_COMPLETE = " AND ".join(f"isfinite({name})" for name in _FEATURES)
_SHORTLISTED = "(citric_acid > 0.5 OR isnan(citric_acid)) AND volatile_acidity < 0.4"
_ALCOHOL_BIN = "try_cast(floor(alcohol) AS BIGINT)"
_SUMMARY = "count(*) AS total_rows, avg(quality) AS avg_quality, min(quality) AS min_quality, max(quality) AS max_quality"


def _correlation(left: str, right: str) -> str:
    return f"nullif(corr({left}, {right}) FILTER (isfinite({left}::DOUBLE + {right})), 'NaN')"


QUALITY_SUMMARY = f"SELECT {_SUMMARY} FROM wine_samples"

ALCOHOL_CORRELATION = f"""
    SELECT count(*) AS pairs, {_correlation("alcohol", "quality")} AS alcohol_quality_corr
    FROM wine_samples WHERE isfinite(alcohol) AND quality IS NOT NULL"""

ALCOHOL_BINS = f"""
    SELECT {_ALCOHOL_BIN} AS alcohol_bin, avg(quality) AS avg_quality, count(*) AS count_wines
    FROM wine_samples GROUP BY ALL"""

NUMBERED_SHORTLIST = f"""
    SELECT row_number() OVER (ORDER BY quality DESC NULLS LAST, sample_id) AS sort_position, *
    FROM wine_samples WHERE {_SHORTLISTED}"""

CLEAN_SAMPLES = f"SELECT * FROM wine_samples WHERE {_CLEAN}"

CLEANING_REPORT = f"""
    SELECT outcome, count(sample_id) AS samples,
        count(sample_id) / nullif((SELECT count(*) FROM wine_samples), 0) AS sample_share
    FROM unnest(['unrated', 'bad_alcohol', 'bad_ph', 'incomplete', 'usable']) AS outcomes(outcome)
    LEFT JOIN (
        SELECT sample_id, CASE
            WHEN quality IS NULL THEN 'unrated'
            WHEN alcohol IS NULL OR alcohol <= 0 THEN 'bad_alcohol'
            WHEN ph IS NULL OR ph <= 0 THEN 'bad_ph'
            WHEN {_COMPLETE} THEN 'usable' ELSE 'incomplete' END AS outcome
        FROM wine_samples
    ) USING (outcome)
    GROUP BY outcome"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count({name}) - count(finite) AS non_finite_count, count(finite) AS finite_count,
        avg(finite) AS avg_value, stddev_samp(finite) AS stddev_value,
        min(finite) AS min_value, max(finite) AS max_value
    FROM (SELECT {name}, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS finite FROM wine_samples)"""
    for name in DEFAULT_COLUMNS
)

COLUMN_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (isfinite({a}::DOUBLE + {b})) AS pairs,
        {_correlation(a, b)} AS correlation FROM ({CLEAN_SAMPLES})"""
    for a, b in combinations(sorted(DEFAULT_COLUMNS), 2)
)

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0) AS {name}"
    for name in _FEATURES
)

STANDARDIZED_SAMPLES = (
    f"SELECT sample_id, {_Z_SCORES}, quality FROM ({CLEAN_SAMPLES} AND {_COMPLETE})"
)

_LAB_CELLS = "SELECT *, string_split(line, ';') AS cells FROM wine_csv_lines"
_PARSED_FEATURES = ", ".join(
    f"""CASE WHEN regexp_full_match(cells[{i}], '{_NUMBER_PATTERN}') AND NOT isinf(try_cast(cells[{i}] AS DOUBLE))
        THEN try_cast(cells[{i}] AS DOUBLE) END AS {name}"""
    for i, name in enumerate(_FEATURES, 1)
)

PARSED_LAB_LINES = f"""
    SELECT line_id, {_PARSED_FEATURES},
        CASE WHEN regexp_full_match(cells[12], '[+-]?[0-9]+') THEN try_cast(cells[12] AS INT) END AS quality
    FROM ({_LAB_CELLS}) WHERE line_no <> 1 AND line <> ''"""

PARSED_LAB_FILES = f"SELECT * EXCLUDE (line_id) FROM ({PARSED_LAB_LINES})"

LAB_FILE_REPORT = f"""
    SELECT {_SUMMARY}, {_correlation("alcohol", "quality")} AS alcohol_quality_corr,
        count(DISTINCT [{_ALCOHOL_BIN}]) AS alcohol_bins, count(*) FILTER ({_SHORTLISTED}) AS shortlist_rows
    FROM ({PARSED_LAB_FILES})"""

INFERRED_TYPES = f"""
    WITH cells AS (
        SELECT file_name, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM ({_LAB_CELLS})
    ),
    named AS (
        SELECT file_name, place, replace(lower(replace(cell, '"', '')), ' ', '_') AS column_name
        FROM cells WHERE line_no = 1
    ),
    filled AS (
        SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole FROM cells WHERE line_no <> 1 AND cell <> ''
    )
    SELECT named.file_name, column_name, CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(cell AS INT) IS NOT NULL) FILTER (cell <> '') THEN 'int'
            WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(cell) AS filled_cells
    FROM named LEFT JOIN filled USING (file_name, place)
    GROUP BY GROUPING SETS ((named.file_name, column_name), (column_name))"""
