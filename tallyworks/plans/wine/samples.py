"""Column definitions and data quality filters for wine samples.

*Clean* samples are labeled and have valid alcohol and pH readings. *Scorable* samples, labeled or not, have
valid readings and only finite feature values. *Usable* samples meet both criteria and are used for training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numbers import all_finite, exceeds

LABEL = "quality"
# A sample is identified by its lab-assigned ID or by its source line in the lab file.
_IDENTIFIERS = ("sample_id", "line_id")


def get_feature_columns(samples: DataFrame) -> list[str]:
    """Return all column names except the identifiers and the label, in schema order."""
    return [name for name in samples.columns if name not in (*_IDENTIFIERS, LABEL)]


def clean(samples: DataFrame) -> DataFrame:
    """Drop unlabeled samples and those with a failed (null, zero or negative) alcohol or pH reading. NaN is kept."""
    return samples.filter(
        col(LABEL).isNotNull()
        & _has_valid_reading("alcohol")
        & _has_valid_reading("ph")
    )


def filter_scorable(
    samples: DataFrame, feature_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep samples with positive alcohol and pH and finite values in `feature_columns` (all features by default)."""
    return samples.filter(
        all_finite(feature_columns or get_feature_columns(samples))
        & (col("alcohol") > 0)
        & (col("ph") > 0)
    )


def usable(samples: DataFrame) -> DataFrame:
    """Return the samples suitable for training: scorable and labeled."""
    return filter_scorable(samples).filter(col(LABEL).isNotNull())


def cleaning_report(samples: DataFrame) -> DataFrame:
    """Count samples by the first validation check they fail, or as usable if they pass all checks."""
    outcome_rules = {
        "unrated": col(LABEL).isNull(),
        "bad_alcohol": ~_has_valid_reading("alcohol").eqNullSafe(True),
        "bad_ph": ~_has_valid_reading("ph").eqNullSafe(True),
        "incomplete": ~all_finite(get_feature_columns(samples)).eqNullSafe(True),
        "usable": lit(True),
    }
    outcomes = samples.select(
        coalesce(*(when(rule, name) for name, rule in outcome_rules.items())).alias(
            "outcome"
        )
    )

    def summarize_outcome(outcome: str) -> Column:
        count = count_if(col("outcome") == outcome)
        share = try_divide(count, F.count("*"))
        return struct(
            lit(outcome).alias("outcome"),
            count.alias("samples"),
            share.alias("sample_share"),
        )

    return outcomes.agg(
        array(*map(summarize_outcome, outcome_rules)).alias("tallies")
    ).select(inline("tallies"))


def _has_valid_reading(column_name: str) -> Column:
    return exceeds(col(column_name), 0)
