"""Test cluster policies using synthetic configurations and policy documents."""

from functools import partial

from tallyworks.operators.joins import lookup_join, estimate_size_bytes
from tallyworks.plans.policies import (
    compliance,
    costs,
    documents,
    expected_sql,
    queries,
)
from tallyworks.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    table,
    write_files,
)

POLICY = """{
  "description": "two lines\\nof text",
  "version": {"type": "forbidden"},
  "version": {"type": "fixed", "value": 1.50, "hidden": true},
  "size.max": {"type": "range", "minValue": "1", "maxValue": 1e1, "defaultValue": 10.0},
  "disks.*.kind": {"type": "allowlist", "values": ["s\\u00fcd", 2.0, false], "isOptional": true}
}"""


def create_cluster_specs(spark, *configs):
    return table(
        spark,
        "cluster_specs",
        [(spec_id, 1, "live", at(), config) for spec_id, config in enumerate(configs)],
    )


def rules(spark, tmp_path):
    policy_dir = write_files(tmp_path / "policies", {"live.json": POLICY})
    return documents.build_active_rules(documents.read_policy_files(spark, policy_dir))


def test_publish_rules_parses_policies_and_quarantines_malformed_files(spark, tmp_path):
    policy_dir = write_files(
        tmp_path / "in",
        {"a/live.json": POLICY, "cut.json": POLICY[:-1], "notes.txt": "{}"},
    )
    published = documents.publish_rules(
        documents.read_policy_files(spark, policy_dir), str(tmp_path / "out")
    )
    assert_same_rows(
        published.rules.drop("file_id"),
        [
            (
                "version",
                "fixed",
                "1.50",
                None,
                None,
                None,
                None,
                None,
                False,
                True,
                True,
            ),
            (
                "size.max",
                "range",
                None,
                None,
                None,
                None,
                10.0,
                "10.0",
                False,
                False,
                True,
            ),
            (
                "disks.*.kind",
                "allowlist",
                None,
                ["süd", "2.0", "false"],
                None,
                None,
                None,
                None,
                True,
                False,
                True,
            ),
        ],
    )
    assert collect_rows(published.quarantine.select("body")) == [(POLICY[:-1],)]


def test_audit_compares_exact_text_and_quarantines_malformed_configs(spark, tmp_path):
    expected_by_config = {
        "{}": ("pass", []),
        '{"version": "1.50", "size": {"max": "1e1"}, "disks": [{"kind": 2.0}, {}, {"kind": "süd"}]}': (
            "pass",
            [],
        ),
        '{"version": 1.5, "disks": [{"kind": 2}, {"kind": false}, {"kind": 3}]}': (
            "fail",
            ["disks.*.kind", "version"],
        ),
        '{"version": 1.50, "size": {"max": [1]}}': ("fail", ["size.max"]),
        '{"version": 1.50},': ("unreadable", []),
    }
    audit = compliance.audit(
        create_cluster_specs(spark, *expected_by_config),
        rules(spark, tmp_path),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        audit.verdicts,
        [
            (spec_id, 1, *expected)
            for spec_id, expected in enumerate(expected_by_config.values())
        ],
    )
    assert collect_rows(audit.quarantine) == [(4, 1, '{"version": 1.50},')]


def test_effective_settings_preserve_literal_text(spark, tmp_path):
    settings_df = compliance.resolve_effective_settings(
        create_cluster_specs(spark, '{"version": 2.10}', '{"size": 4}'),
        rules(spark, tmp_path),
    )
    assert sorted(collect_rows(settings_df)) == [
        (0, "size.max", "10.0", "default"),
        (0, "version", "2.10", "given"),
        (1, "size.max", "10.0", "default"),
        (1, "version", "1.50", "fixed"),
    ]


def test_results_are_unchanged_when_rules_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        documents, "lookup_join", partial(lookup_join, max_broadcast_bytes=0)
    )
    bytes_per_pass = (
        estimate_size_bytes(load_table(spark, odd_dir, "policy_rules")) // 2
    )
    monkeypatch.setattr(compliance, "RULE_BYTES_PER_PASS", bytes_per_pass)
    assert_matches_sql(
        queries.policy_audit(spark, odd_dir), expected_sql.SPEC_VERDICTS, odd_dir
    )
    assert_matches_sql(
        queries.file_drift(spark, odd_dir), expected_sql.POLICY_DRIFT, odd_dir
    )
    assert_matches_sql(
        queries.compliance_stream(spark, odd_dir),
        expected_sql.CURRENT_VERDICTS,
        odd_dir,
    )


def test_allowlist_requires_at_least_one_non_null_scalar(spark, tmp_path):
    allowlists = "[null]", '[{"x": 1}]', "[null, 1]"
    bodies = [
        f'{{"a": {{"type": "allowlist", "values": {values}}}}}' for values in allowlists
    ]
    files_df = table(
        spark,
        "policy_files",
        [(file_id, 1, "live", body) for file_id, body in enumerate(bodies)],
    )
    rules_df = documents.publish_rules(files_df, str(tmp_path)).rules
    assert_same_rows(
        rules_df.select("file_id", "is_sound"), [(0, False), (1, False), (2, True)]
    )


def test_violation_counts_per_rule_exclude_malformed_specs(spark, tmp_path):
    configs = [
        "{}",
        '{"version": 2, "disks": [{"kind": 1}, {"kind": 3}]}',
        '{"version": 3}',
        "broken",
    ]
    counts_df = compliance.count_violations_per_rule(
        create_cluster_specs(spark, *configs), rules(spark, tmp_path)
    ).drop("rule_id")
    assert_same_rows(
        counts_df,
        [
            ("live", "version", 3, 2),
            ("live", "size.max", 3, 0),
            ("live", "disks.*.kind", 3, 1),
        ],
    )


def test_cost_by_center_uses_latest_spec_per_cluster(spark):
    def make_config(dbus_per_hour):
        return f'{{"dbus_per_hour": {dbus_per_hour}, "custom_tags": {{"ENV": "LIVE", "COST_CENTER": "A"}}}}'

    spec_rows = [
        (1, 1, "capped", at(2), make_config(11)),
        (2, 1, "capped", at(1), make_config(99)),
        (3, 2, "capped", at(1), make_config('"10"')),
        (4, 3, "unknown", at(1), make_config(50.5)),
        (5, 4, "capped", at(1), "broken"),
    ]
    max_dbu_rule = (
        1,
        "capped",
        "dbus_per_hour",
        "range",
        None,
        None,
        None,
        None,
        10.0,
        None,
        False,
        False,
    )
    report_df = costs.cost_by_center(
        table(spark, "cluster_specs", spec_rows),
        table(spark, "policy_rules", [max_dbu_rule]),
    )
    assert_same_rows(report_df, [("LIVE", "A", 3, 71.5, 1), (None, None, 1, None, 0)])


def test_drift_ignores_display_flags_and_allowlist_order(spark, tmp_path):
    equivalent = POLICY.replace('"hidden": true', '"hidden": false').replace(
        "2.0, false]", "false, 2.0, 2.0]"
    )
    modified = POLICY.replace("1.50", "1.5").replace("size.max", "size.min")
    files_df = table(
        spark,
        "policy_files",
        [
            (n, 7, "live", body)
            for n, body in enumerate([equivalent, modified, "broken"])
        ],
    )
    expected = [
        (1, 7, "version", "changed"),
        (1, 7, "size.min", "added"),
        (1, 7, "size.max", "removed"),
    ]
    assert_same_rows(documents.drift(files_df, rules(spark, tmp_path)), expected)
