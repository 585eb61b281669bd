"""Declarative validation rules with the same semantics for table columns and settings in JSON documents.

| rule_type | a value passes if it                                   |
|-----------|--------------------------------------------------------|
| fixed     | equals `fixed_value`                                   |
| allowlist | is one of `allowed_values`                             |
| regex     | fully matches `regex_pattern`                          |
| range     | is a number from `min_value` to `max_value`, inclusive |
| forbidden | never passes                                           |
| unlimited | always passes                                          |

A missing value is first filled with `default_value`, falling back to `fixed_value`. If it is still missing,
it passes only if the rule is optional or of type `forbidden`.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    isnan,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType

from tallyworks.functions.parsing import parse_number, whole

RULE_TYPES = ("fixed", "allowlist", "regex", "range", "forbidden", "unlimited")

Scalar = str | bool | int | float


def satisfies_rule(
    rule: Column, text: Column, number: Column, patterns: Sequence[str]
) -> Column:
    """Check whether a value, given as text and as a number with defaults applied, satisfies a rule. Never null.

    `rule` is a struct of rule_type, fixed_value, allowed_values, whole_pattern, min_value, max_value and
    is_optional. It may come from a rules table; a literal rule is constant-folded to its own check. `patterns` lists
    the possible values of whole_pattern. They are embedded in the plan as literals, so Spark compiles each only once.
    """
    rule_type = rule["rule_type"]
    in_range = ~isnan(number) & number.between(
        coalesce(rule["min_value"], lit(float("-inf"))),
        coalesce(rule["max_value"], lit(float("inf"))),
    )
    regex_matches = (
        when(rule["whole_pattern"] == pattern, text.rlike(pattern))
        for pattern in patterns
    )
    is_valid = (
        when(text.isNull(), rule["is_optional"] | (rule_type == "forbidden"))
        .when(rule_type == "fixed", text == rule["fixed_value"])
        .when(rule_type == "allowlist", array_contains(rule["allowed_values"], text))
        .when(rule_type == "regex", coalesce(*regex_matches, lit(False)))
        .when(rule_type == "range", in_range)
        .otherwise(rule_type != "forbidden")
    )
    return coalesce(is_valid, lit(False))


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. For an array column, it applies to every element."""

    rule_type: str
    fixed_value: Scalar | None = None
    allowed_values: Sequence[Scalar] = ()
    regex_pattern: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    default_value: Scalar | None = None
    is_optional: bool = False

    def __post_init__(self) -> None:
        if self.rule_type not in RULE_TYPES:
            raise ValueError(
                f"rule_type must be one of {RULE_TYPES}, not {self.rule_type!r}"
            )

    def filled(self, value: Column, data_type: DataType) -> Column:
        """Replace nulls with the rule's default value."""
        if isinstance(data_type, ArrayType):
            return transform(
                value, lambda element: self.filled(element, data_type.elementType)
            )
        default = self.fixed_value if self.default_value is None else self.default_value
        return coalesce(value, lit(default).cast(data_type))

    def accepts(self, value: Column, data_type: DataType) -> Column:
        """Check the value against the rule after filling defaults. A null or empty array counts as a missing value."""
        if isinstance(data_type, ArrayType):
            element_type = data_type.elementType
            all_valid = forall(
                value, lambda element: self.accepts(element, element_type)
            )
            accepts_null = self.accepts(lit(None).cast(element_type), element_type)
            return when(size(value) > 0, all_valid).otherwise(accepts_null)
        filled_value = self.filled(value, data_type)
        text = filled_value.cast("string")
        number = (
            filled_value.cast("double")
            if isinstance(data_type, NumericType)
            else parse_number(text)
        )
        pattern = None if self.regex_pattern is None else whole(self.regex_pattern)
        return satisfies_rule(
            self._as_struct(data_type, pattern),
            text,
            number,
            [pattern] if pattern else [],
        )

    def _as_struct(self, data_type: DataType, pattern: str | None) -> Column:
        def cast_to_string(operand: Scalar | None) -> Column:
            return lit(operand).cast(data_type).cast("string")

        return struct(
            lit(self.rule_type).alias("rule_type"),
            cast_to_string(self.fixed_value).alias("fixed_value"),
            array(*map(cast_to_string, self.allowed_values))
            .cast("array<string>")
            .alias("allowed_values"),
            lit(pattern).cast("string").alias("whole_pattern"),
            lit(self.min_value).cast("double").alias("min_value"),
            lit(self.max_value).cast("double").alias("max_value"),
            lit(self.is_optional).alias("is_optional"),
        )


def fill_defaults(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Replace nulls in each rule's column with that rule's default value."""
    return df.withColumns(
        {
            name: rule.filled(col(name), df.schema[name].dataType)
            for name, rule in rules.items()
        }
    )


def get_valid_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that satisfy every rule, with defaults filled in."""
    return fill_defaults(
        df.filter(~reduce(operator.or_, _build_failure_conditions(df, rules).values())),
        rules,
    )


def get_invalid_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that violate any rule, unchanged, with the failing column names in `failed_rules`."""
    failure_conditions = _build_failure_conditions(df, rules)
    failed_rules = array_compact(
        array(
            *(when(is_invalid, name) for name, is_invalid in failure_conditions.items())
        )
    )
    return df.filter(reduce(operator.or_, failure_conditions.values())).withColumn(
        "failed_rules", failed_rules
    )


def count_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Count rows checked, nulls (before defaults) and violations for each rule in a single scan."""
    rule_counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(col(name).isNull()).alias("missing"),
            count_if(is_invalid).alias("violations"),
        )
        for name, is_invalid in _build_failure_conditions(df, rules).items()
    ]
    return df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))


def _build_failure_conditions(
    df: DataFrame, rules: Mapping[str, Rule]
) -> dict[str, Column]:
    if not rules:
        raise ValueError("at least one rule is needed")
    return {
        name: ~rule.accepts(col(name), df.schema[name].dataType)
        for name, rule in rules.items()
    }
