"""Entry points that run the policy jobs on a directory of input tables. All writes go to scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.placement import ensure_parallelism
from tallyworks.plans.policies import compliance, costs, documents
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.tables import load_table
from tallyworks.streaming.replay import run_over_table


def policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and violated rules for every submitted configuration."""
    output_dir = scratch_path(spark, "policy-audit")
    return compliance.audit(
        _load_specs(spark, data_dir), _rules(spark, data_dir), output_dir
    ).verdicts


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the configurations checked against each rule and how many violate it."""
    return compliance.count_violations_per_rule(
        _load_specs(spark, data_dir), _rules(spark, data_dir)
    )


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each configuration's effective settings and their origins."""
    return compliance.resolve_effective_settings(
        _load_specs(spark, data_dir), _rules(spark, data_dir)
    )


def forbidden_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every forbidden setting in the configurations, including individual array elements."""
    return compliance.find_forbidden_settings(
        _load_specs(spark, data_dir), _rules(spark, data_dir)
    )


def cost_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly cost of the current configurations by environment and cost center."""
    return costs.cost_by_center(
        load_table(spark, data_dir, "cluster_specs"), _rules(spark, data_dir)
    )


def compliance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each cluster's current verdict from a stream of submissions."""
    make_job = partial(compliance.compliance_job, rules=_rules(spark, data_dir))
    return run_over_table(spark, data_dir, "cluster_specs", make_job)


def file_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the rules in the deployed policy documents."""
    return documents.publish_rules(
        _files(spark, data_dir), scratch_path(spark, "policy-rules")
    ).rules


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the deployed policy documents and the central rules."""
    return documents.drift(_files(spark, data_dir), _rules(spark, data_dir))


def _load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "cluster_specs"), "spec_id")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "policy_files"), "file_id")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "policy_rules")
