"""Validate submitted cluster configurations (*specs*) against a table of policy rules.

A spec's `config` is a JSON object, and a rule constrains the setting at its `attr_path` as described in
`tallyworks.operators.rules`. Rules are embedded in the query plan as literals, so each row carries only its policy
index. Each config is parsed once and validated against all of its policy's rules in the task that read it.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_prepend,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    inline,
    lit,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_reflect,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyworks.functions.json_values import extract_json_values
from tallyworks.functions.parsing import parse_number, whole
from tallyworks.operators.joins import estimate_size_bytes
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.operators.rules import satisfies_rule
from tallyworks.operators.upsert import latest_per_key
from tallyworks.sources.outputs import publish_table
from tallyworks.sources.scratch import materialize
from tallyworks.streaming.jobs import UpsertJob

UNREADABLE = "unreadable"
RULE_BYTES_PER_PASS = 1024 * 1024


@dataclass(frozen=True)
class ComplianceAudit:
    """The verdict for every spec, plus the quarantined malformed specs with their raw config."""

    verdicts: DataFrame
    quarantine: DataFrame


def get_latest_specs(specs: DataFrame) -> DataFrame:
    """Return the latest submitted spec for each cluster."""
    return latest_per_key(specs, ["cluster_id"], ["submitted_at", "spec_id"])


def with_verdict(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each spec's violated rules (`broken`) and its `verdict`.

    Verdicts in order of precedence: `unreadable`, `no_policy`, `fail`, `pass`.
    """

    def add_verdict(df: DataFrame, policies: _PolicyLiterals) -> DataFrame:
        invalid_values = F.filter(
            "found", lambda value: _violates_rule(value, policies)
        )
        violated_rules = transform(
            array_distinct(invalid_values["path_no"]), policies.rule
        )
        verdict = (
            when(col("found").isNull(), UNREADABLE)
            .when(policies.number.isNull(), "no_policy")
            .when(size("broken") > 0, "fail")
            .otherwise("pass")
        )
        checked = with_column_evaluated_once(
            df, "broken", coalesce(violated_rules, array())
        )
        return checked.select(*specs.columns, "broken", verdict.alias("verdict"))

    return _apply_policy_check(specs, _prepare_rule_operands(rules), add_verdict)


def audit(specs: DataFrame, rules: DataFrame, output_dir: str) -> ComplianceAudit:
    """Write each spec's failed rules, partitioned by verdict. Malformed specs retain their raw config."""
    is_unreadable = col("verdict") == UNREADABLE
    findings = with_verdict(specs, rules).select(
        "spec_id",
        "cluster_id",
        "verdict",
        sort_array(array_distinct("broken.attr_path")).alias("failed_rules"),
        when(is_unreadable, col("config")).alias("config"),
    )
    published = publish_table(findings, output_dir, partition_by=["verdict"])
    return ComplianceAudit(
        published.drop("config"),
        published.filter(is_unreadable).select("spec_id", "cluster_id", "config"),
    )


def count_violations_per_rule(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the parseable specs that each rule applies to and how many of them violate it."""
    # Each checked spec emits one row with a null rule_id for the policy total, plus one row per violated rule.
    rule_ids = when(
        col("verdict").isin("pass", "fail"),
        array_prepend("broken.rule_id", lit(None).cast("bigint")),
    )
    exploded = with_verdict(specs, rules).select(
        "policy_name", explode(rule_ids).alias("rule_id")
    )
    per_rule = (
        rules.select("policy_name", "rule_id", "attr_path")
        .unionByName(
            exploded.groupBy("policy_name", "rule_id").count(), allowMissingColumns=True
        )
        .groupBy("rule_id", "policy_name")
        .agg(
            F.max("attr_path").alias("attr_path"),
            coalesce(F.sum("count"), lit(0)).alias("violations"),
        )
    )
    policy_total = when(col("rule_id").isNull(), col("violations")).otherwise(0)
    specs_checked = (
        F.max(policy_total)
        .over(Window.partitionBy("policy_name"))
        .alias("specs_checked")
    )
    return per_rule.select(
        "rule_id", "policy_name", "attr_path", specs_checked, "violations"
    ).dropna(subset="rule_id")


def resolve_effective_settings(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the effective value and its `origin` for each parseable spec and non-wildcard rule."""
    non_wildcard_rules = rules.filter(~col("attr_path").contains("*"))
    settings = _explode_rule_values(
        specs,
        non_wildcard_rules.select(
            "policy_name", "attr_path", "default_value", "fixed_value"
        ),
    )
    sources = {
        "given": col("text"),
        "default": col("default_value"),
        "fixed": col("fixed_value"),
    }
    origin = coalesce(
        *(when(value.isNotNull(), name) for name, value in sources.items()),
        lit("absent"),
    )
    effective_value = coalesce(*sources.values())
    return settings.select(
        "spec_id",
        "attr_path",
        effective_value.alias("effective_value"),
        origin.alias("origin"),
    )


def find_forbidden_settings(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the value and exact path of every setting in a parseable spec that its policy forbids."""
    forbidden_rules = rules.filter(col("rule_type") == "forbidden").select(
        "policy_name", "attr_path", "rule_id"
    )
    violations = _explode_rule_values(specs, forbidden_rules).filter(
        col("text").isNotNull()
    )
    return violations.selectExpr(
        "spec_id", "cluster_id", "rule_id", "path AS found_path", "text AS found_value"
    )


def compliance_job(specs: DataFrame, folder: str, rules: DataFrame) -> UpsertJob:
    """Build a streaming job that upserts the verdict for each cluster's latest spec. Specs may arrive out of order.

    Streaming state holds the latest spec per cluster, and each trigger validates only clusters with new input.
    """

    def compute_verdicts(latest_specs: DataFrame) -> DataFrame:
        failed_count = size("broken").alias("failed_count")
        return with_verdict(latest_specs, rules).select(
            "cluster_id", "spec_id", "submitted_at", "verdict", failed_count
        )

    return UpsertJob(
        get_latest_specs(specs), folder, ["cluster_id"], finish=compute_verdicts
    )


class _PolicyLiterals:
    """A set of policies embedded as query plan literals. Rules are indexed consecutively across policies."""

    def __init__(self, rules: DataFrame):
        serialized_rules = sorted(
            rules.select("policy_name", to_json(struct("*"))).collect()
        )
        by_policy = defaultdict(list)
        for name, rule_json in serialized_rules:
            by_policy[name].append(json.loads(rule_json))
        self.paths = [
            [rule["attr_path"] for rule in policy_rules]
            for policy_rules in by_policy.values()
        ]
        self.patterns = sorted(
            {
                rule.get("whole_pattern")
                for policy_rules in by_policy.values()
                for rule in policy_rules
            }
            - {None}
        )
        policy_names = from_json(lit(json.dumps(list(by_policy))), "array<string>")
        self.number = (
            nullif(array_position(policy_names, col("policy_name")), lit(0)) - 1
        )
        self._rules = from_json(
            lit(f"[{','.join(rule_json for _, rule_json in serialized_rules)}]"),
            ArrayType(rules.schema),
        )

    def rule(self, index: Column) -> Column:
        return self._rules[index]


def _apply_policy_check(
    specs: DataFrame,
    rules: DataFrame,
    check: Callable[[DataFrame, _PolicyLiterals], DataFrame],
) -> DataFrame:
    """Extract the values at each spec's policy paths into `found` (null if malformed), then apply `check`.

    If the rules' estimated size is too large for one plan, policies are hash-partitioned across several passes.
    """
    pass_count = max(1, math.ceil(estimate_size_bytes(rules) / RULE_BYTES_PER_PASS))

    def run_pass(pass_index: int) -> DataFrame:
        in_partition = pmod(xxhash64("policy_name"), pass_count) == pass_index
        policies = _PolicyLiterals(rules.filter(in_partition))
        extracted_values = extract_json_values(
            col("config"), policies.paths, policies.number
        )
        return check(
            with_column_evaluated_once(
                specs.filter(in_partition), "found", extracted_values
            ),
            policies,
        )

    return reduce(
        DataFrame.union,
        (materialize(run_pass(index)) for index in range(1, pass_count)),
        run_pass(0),
    )


def _explode_rule_values(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `path` and `text` of each parseable spec's values for each rule, along with the rule's columns."""

    def explode_values(df: DataFrame, policies: _PolicyLiterals) -> DataFrame:
        rule_cols = {
            name: policies.rule(col("path_no"))[name] for name in rules.columns
        }
        return df.select("spec_id", "cluster_id", inline("found")).withColumns(
            rule_cols
        )

    return _apply_policy_check(specs, rules, explode_values)


def _prepare_rule_operands(rules: DataFrame) -> DataFrame:
    """Prepare rules for `satisfies_rule`. An invalid regex becomes null, failing its rule rather than the job."""

    def is_valid_regex(pattern: Column) -> Column:
        return try_reflect(
            lit("java.util.regex.Pattern"), lit("compile"), pattern
        ).isNotNull()

    anchored = format_string(whole("%s"), "regex_pattern")
    pattern = when(
        is_valid_regex(col("regex_pattern")) & is_valid_regex(anchored), anchored
    )
    return rules.withColumn("whole_pattern", pattern).drop("regex_pattern", "is_hidden")


def _violates_rule(value: Column, policies: _PolicyLiterals) -> Column:
    rule = policies.rule(value["path_no"])
    text = coalesce(value["text"], rule["default_value"], rule["fixed_value"])
    return ~satisfies_rule(rule, text, parse_number(text), policies.patterns)
