"""Load raw sales files into bronze, silver and gold tables, and reconcile the line counts.

<base>/bronze    every raw line
<base>/checked   data lines partitioned by outcome; `rejected` and `keyless` lines retain their raw text
<base>/silver    a versioned table of the loaded sales, deduplicated by item
<base>/gold      orders, units and revenue per country and category
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tallyworks.functions.money import rounded_total
from tallyworks.operators.upsert import latest_per_key
from tallyworks.plans.retail import raw_files, silver
from tallyworks.plans.retail.reports import revenue_by
from tallyworks.plans.retail.sales import SALE_COLUMNS, enrich, is_in_scope, with_day
from tallyworks.sources.outputs import publish_table
from tallyworks.sources.versioned import VersionedTable

_QUARANTINED = ("rejected", "keyless")
_ACCEPTED = "accepted"


@dataclass(frozen=True)
class LayeredLoad:
    """The output tables of a layered load, with line counts per file and outcome."""

    bronze: DataFrame
    quarantine: DataFrame
    silver: VersionedTable
    gold: DataFrame
    account: DataFrame


def load_layers(
    lines: DataFrame, base_path: str, order: Sequence[str] = ("line_id",)
) -> LayeredLoad:
    """Load a line table into the layers under `base_path`, overwriting any previous load.

    Each data line gets the first outcome that applies: `rejected` (does not match the schema), `filtered` (out of
    scope), `keyless` (null item_id), `superseded` (a later accepted line by `order` has the same item), or `loaded`.
    """
    bronze = publish_table(lines, f"{base_path}/bronze")
    outcome = (
        when(col("reason") != raw_files.VALID, "rejected")
        .when(~is_in_scope().eqNullSafe(True), "filtered")
        .when(col("item_id").isNull(), "keyless")
        .otherwise(_ACCEPTED)
    )
    is_quarantined = col("outcome").isin(*_QUARANTINED)
    classified = raw_files.validate_lines(bronze).withColumn("outcome", outcome)
    quarantined_text = when(is_quarantined, col("line"))
    validated = publish_table(
        classified.withColumn("line", quarantined_text),
        f"{base_path}/checked",
        ["outcome"],
    )

    accepted = validated.filter(col("outcome") == _ACCEPTED).select(
        *SALE_COLUMNS, "file_name", "line_no", "line_id"
    )
    silver_table = silver.get_silver_table(lines.sparkSession, f"{base_path}/silver")
    silver_table.overwrite(
        with_day(enrich(latest_per_key(accepted, silver.KEY, order)))
    )
    gold = publish_table(
        revenue_by(silver_table.read(), "country", "category"), f"{base_path}/gold"
    )
    quarantine = validated.filter(is_quarantined).drop(*SALE_COLUMNS)
    return LayeredLoad(
        bronze,
        quarantine,
        silver_table,
        gold,
        _reconcile_line_counts(bronze, validated, silver_table.read()),
    )


def _reconcile_line_counts(
    bronze: DataFrame, validated: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Aggregate outcome counts and revenue per file, using a union to avoid join skew from very large files."""

    def count_outcomes(*outcomes: str) -> Column:
        return count_if(col("outcome").isin(*outcomes))

    combined = (
        loaded.select("file_name", lit("loaded").alias("outcome"), "revenue")
        .unionByName(validated.select("file_name", "outcome"), allowMissingColumns=True)
        .unionByName(bronze.select("file_name"), allowMissingColumns=True)
    )
    excluded_outcomes = ("rejected", "filtered", "keyless")
    return combined.groupBy("file_name").agg(
        count_outcomes(*excluded_outcomes, _ACCEPTED).alias("data_lines"),
        *(count_outcomes(outcome).alias(outcome) for outcome in excluded_outcomes),
        (count_outcomes(_ACCEPTED) - count_outcomes("loaded")).alias("superseded"),
        count_outcomes("loaded").alias("loaded"),
        rounded_total("revenue").alias("revenue"),
    )
