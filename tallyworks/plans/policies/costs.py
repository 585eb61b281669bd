"""Cluster costs based on each cluster's latest configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyworks.functions.json_values import extract_json_values
from tallyworks.functions.numbers import finite_or_null
from tallyworks.functions.parsing import parse_number
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.policies.compliance import get_latest_specs

# Config paths for a cluster's environment, cost center and hourly cost in billing units.
ENVIRONMENT_PATH = "custom_tags.ENV"
COST_CENTER = "custom_tags.COST_CENTER"
COST_PATH = "dbus_per_hour"


def cost_by_center(specs: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate cluster count, hourly cost and clusters over their policy's cap by environment and cost center."""
    raw_values = extract_json_values(
        col("config"), [[ENVIRONMENT_PATH, COST_CENTER, COST_PATH]]
    )["text"]
    env, cost_center, cost = (col("texts")[index] for index in range(3))
    settings = {
        "env": env,
        "cost_center": cost_center,
        "cost": finite_or_null(parse_number(cost)),
    }
    clusters = (
        get_latest_specs(specs)
        .select("cluster_id", "policy_name", raw_values.alias("texts"))
        .withColumns(settings)
    )
    caps = (
        rules.filter(col("attr_path") == COST_PATH)
        .groupBy("policy_name")
        .agg(F.min("max_value").alias("cap"))
    )
    clusters_with_caps = lookup_join(clusters, caps, ["policy_name"])
    return clusters_with_caps.groupBy("env", "cost_center").agg(
        count("*").alias("clusters"),
        F.sum("cost").alias(COST_PATH),
        count_if(col("cost") > col("cap")).alias("over_cap"),
    )
