"""Four predefined SQL analyses over the `wine_data` view."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc_nulls_last

from tallyworks.functions.stats import correlation_sql
from tallyworks.operators.ranking import add_row_numbers
from tallyworks.plans.wine.lab_files import WINE_VIEW
from tallyworks.sources.outputs import publish_table

QUALITY_SUMMARY = f"""
    SELECT count(*) AS total_rows, avg(quality) AS avg_quality,
           min(quality) AS min_quality, max(quality) AS max_quality
    FROM {WINE_VIEW}
"""

ALCOHOL_CORRELATION = f"""
    SELECT count(*) AS pairs, {correlation_sql("alcohol", "quality")} AS alcohol_quality_corr
    FROM {WINE_VIEW}
    WHERE quality IS NOT NULL AND abs(alcohol) < double('infinity')
"""

# `floor` would map NaN to bin 0 and clamp values outside the bigint range, so both go to the null bin.
ALCOHOL_BINS = f"""
    SELECT if(alcohol >= -power(2, 63) AND alcohol < power(2, 63), floor(alcohol), NULL) AS alcohol_bin,
           avg(quality) AS avg_quality, count(*) AS count_wines
    FROM {WINE_VIEW}
    GROUP BY ALL
    ORDER BY alcohol_bin NULLS FIRST
"""

# NaN counts as above the threshold. Check it explicitly because Parquet statistics may omit it; see `numbers.exceeds`.
CITRIC_SHORTLIST = f"""
    SELECT * FROM {WINE_VIEW}
    WHERE (citric_acid > 0.5 OR isnan(citric_acid)) AND volatile_acidity < 0.4
    ORDER BY quality DESC NULLS LAST
"""

STATEMENTS = {
    "summary": QUALITY_SUMMARY,
    "correlation": ALCOHOL_CORRELATION,
    "alcohol_bins": ALCOHOL_BINS,
    "shortlist": CITRIC_SHORTLIST,
}


def ask(samples: DataFrame, query: str) -> DataFrame:
    """Register the samples as the `wine_data` temp view and run a SQL query against it."""
    samples.createOrReplaceTempView(WINE_VIEW)
    return samples.sparkSession.sql(query)


def build_numbered_shortlist(samples: DataFrame) -> DataFrame:
    """Return the full shortlist with 1-based row numbers, ordered by descending quality, then sample_id."""
    return add_row_numbers(
        ask(samples, CITRIC_SHORTLIST), [desc_nulls_last("quality"), asc("sample_id")]
    )


def publish_report(samples: DataFrame, report_dir: str) -> DataFrame:
    """Write each query result to a table and return a one-row summary of those tables."""
    tables = {
        name: publish_table(ask(samples, sql), f"{report_dir}/{name}")
        for name, sql in STATEMENTS.items()
    }
    metric_dfs = [
        tables["summary"],
        tables["correlation"].drop("pairs"),
        tables["alcohol_bins"].agg(count("*").alias("alcohol_bins")),
        tables["shortlist"].agg(count("*").alias("shortlist_rows")),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
