"""Policy documents as deployed in workspaces: JSON objects with one rule per attribute path.

{"description": "...", "autoscale.max_workers": {"type": "range", "minValue": 1, "maxValue": 20}}
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyworks.functions.json_values import (
    decode_objects,
    number_to_float,
    scalar_text,
)
from tallyworks.functions.parsing import parse_number
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.sources.outputs import publish_table

_RULE_ARROW_TYPE = pa.struct(
    {
        "attr_path": pa.string(),
        "rule_type": pa.string(),
        "fixed_value": pa.string(),
        "allowed_values": pa.list_(pa.string()),
        "regex_pattern": pa.string(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
        "default_value": pa.string(),
        "is_optional": pa.bool_(),
        "is_hidden": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RuleTable:
    """Rules parsed from policy documents, plus the quarantined documents that are not JSON objects."""

    rules: DataFrame
    quarantine: DataFrame


def read_policy_files(spark: SparkSession, json_dir: str) -> DataFrame:
    """Read one row per JSON file under `json_dir`, with its path as `file_id` and its stem as `policy_name`."""
    files = spark.read.text(
        json_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files.select(
        col("_metadata.file_path").alias("file_id"),
        regexp_replace("_metadata.file_name", r"\.json\z", "").alias("policy_name"),
        col("value").alias("body"),
    )


def publish_rules(files: DataFrame, output_dir: str) -> RuleTable:
    """Write one row per document and rule, with an `is_sound` flag, and quarantine malformed documents in one pass."""
    is_parseable = col("rules").isNotNull()
    exploded = _with_rules(files).select(
        "file_id",
        when(is_parseable, "rules").otherwise("quarantine").alias("kind"),
        when(~is_parseable, col("body")).alias("body"),
        inline(coalesce("rules", array(lit(None)))),
    )
    published = publish_table(
        exploded.withColumn("is_sound", _is_valid_rule()),
        output_dir,
        partition_by=["kind"],
    )
    return RuleTable(
        rules=published.where(col("kind") == "rules").drop("kind", "body"),
        quarantine=published.where(col("kind") == "quarantine").select(
            "file_id", "body"
        ),
    )


def build_active_rules(files: DataFrame) -> DataFrame:
    """Build the central rules table from one document per policy. Specs whose policy is malformed get `no_policy`."""
    rules = _with_rules(files).select("policy_name", inline("rules"))
    return rules.select(xxhash64("policy_name", "attr_path").alias("rule_id"), "*")


def drift(files: DataFrame, central_rules: DataFrame) -> DataFrame:
    """Return the rules `added`, `removed` or `changed` in each parseable document relative to its central policy.

    A document is compared with its policy in the task that read it, so documents are never shuffled.
    """
    policies = central_rules.groupBy("policy_name").agg(
        collect_list(_normalize_rule(struct("*"))).alias("central")
    )
    documents = _with_rules(files).where(col("rules").isNotNull())
    joined = lookup_join(documents, policies, ["policy_name"]).select(
        "file_id",
        "workspace_id",
        transform("rules", _normalize_rule).alias("local"),
        coalesce("central", array()).alias("central"),
    )
    drifted_paths = array_union(
        array_except("local", "central")["attr_path"],
        array_except("central", "local")["attr_path"],
    )

    def classify_drift(path: Column) -> Column:
        drift_type = (
            when(~array_contains("central.attr_path", path), "added")
            .when(~array_contains("local.attr_path", path), "removed")
            .otherwise("changed")
        )
        return struct(path.alias("attr_path"), drift_type.alias("drift"))

    return joined.select(
        "file_id", "workspace_id", inline(transform(drifted_paths, classify_drift))
    )


def _with_rules(files: DataFrame) -> DataFrame:
    """Add `rules`, an array with one struct per object-valued top-level key, or null for a malformed document."""

    def parse_rule(path: str, definition: dict[str, Any]) -> dict[str, Any]:
        values = definition.get("values")
        return {
            "attr_path": scalar_text(path),
            "rule_type": scalar_text(definition.get("type")),
            "fixed_value": scalar_text(definition.get("value")),
            "allowed_values": (
                list(map(scalar_text, values)) if isinstance(values, list) else None
            ),
            "regex_pattern": scalar_text(definition.get("pattern")),
            "min_value": number_to_float(definition.get("minValue")),
            "max_value": number_to_float(definition.get("maxValue")),
            "default_value": scalar_text(definition.get("defaultValue")),
            "is_optional": definition.get("isOptional") is True,
            "is_hidden": definition.get("hidden") is True,
        }

    def extract_rules(document: dict[str, Any]) -> list[dict[str, Any]]:
        return [
            parse_rule(path, definition)
            for path, definition in document.items()
            if isinstance(definition, dict)
        ]

    @arrow_udf(from_arrow_type(pa.list_(_RULE_ARROW_TYPE)))
    def parse_document_rules(bodies: pa.Array) -> pa.Array:
        documents = decode_objects(bodies)
        return pa.array(
            [
                None if document is None else extract_rules(document)
                for document in documents
            ],
            pa.list_(_RULE_ARROW_TYPE),
        )

    return with_column_evaluated_once(files, "rules", parse_document_rules("body"))


def _normalize_rule(rule: Column) -> Column:
    """Normalize a rule for comparison: drop `is_hidden`, and deduplicate and sort the allowed values."""
    fields = {
        name: rule[name] for name in _RULE_ARROW_TYPE.names if name != "is_hidden"
    }
    fields["allowed_values"] = sort_array(array_distinct(rule["allowed_values"]))
    return struct(*(value.alias(name) for name, value in fields.items()))


def _is_valid_rule() -> Column:
    """Check that a rule has a known type and valid operands for that type."""
    rule_type = col("rule_type")
    min_value = col("min_value")
    max_value = col("max_value")
    default = parse_number(col("default_value"))
    has_non_numeric_default = col("default_value").isNotNull() & default.isNull()
    is_invalid_range = (
        (min_value > max_value)
        | (min_value > default)
        | (default > max_value)
        | has_non_numeric_default
    )
    is_valid = (
        when(rule_type == "fixed", col("fixed_value").isNotNull())
        .when(rule_type == "allowlist", size(array_compact("allowed_values")) > 0)
        .when(rule_type == "regex", col("regex_pattern").isNotNull())
        .when(rule_type == "range", ~is_invalid_range.eqNullSafe(True))
        .otherwise(rule_type.isin("forbidden", "unlimited"))
    )
    return is_valid.eqNullSafe(True)
