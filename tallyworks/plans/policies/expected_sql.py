"""Reference DuckDB SQL that independently computes the policy queries' expected results from the input tables."""


def _as_object(expr: str) -> str:
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def _as_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def _extract_scalar(key: str) -> str:
    return f"CASE WHEN json_type(rule -> '{key}') NOT IN ('OBJECT', 'ARRAY') THEN rule ->> '{key}' END"


def _extract_number(key: str) -> str:
    return f"CASE WHEN json_type(rule -> '{key}') <> 'VARCHAR' THEN try_cast(rule ->> '{key}' AS DOUBLE) END"


_SPECS = f"SELECT *, {_as_object('config')} AS document FROM cluster_specs"

# Flatten each config into dotted paths and values, then match them against the rules' path patterns.
_MATCHED_SETTINGS = rf"""
    SELECT spec.spec_id, spec.cluster_id, rule.*, setting.path AS found_path, setting.text AS found_value
    FROM ({_SPECS}) AS spec
    JOIN policy_rules AS rule USING (policy_name)
    LEFT JOIN (
        SELECT spec_id, translate(node.fullkey[3:], '[]"', '.') AS path, node.value ->> '$' AS text
        FROM ({_SPECS}), LATERAL json_tree(document) AS node
    ) AS setting
        ON setting.spec_id = spec.spec_id AND setting.text IS NOT NULL
        AND rule.attr_path IN (setting.path, regexp_replace(setting.path, '\.[0-9]+\b', '.*', 'g'))
    WHERE spec.document IS NOT NULL"""

_CHECKS = f"""
    SELECT spec_id, rule_id, attr_path, bool_or((CASE
            WHEN text IS NULL THEN is_optional OR rule_type = 'forbidden'
            WHEN rule_type = 'fixed' THEN text = fixed_value
            WHEN rule_type = 'allowlist' THEN list_contains(allowed_values, text)
            WHEN rule_type = 'regex' THEN try(regexp_full_match(text, regex_pattern))
            WHEN rule_type = 'range'
                THEN {_as_number("text")} BETWEEN coalesce(min_value, '-inf') AND coalesce(max_value, 'inf')
            ELSE rule_type <> 'forbidden' END) IS NOT TRUE) AS failed
    FROM (SELECT *, coalesce(found_value, default_value, fixed_value) AS text FROM ({_MATCHED_SETTINGS})) GROUP BY ALL"""

_VERDICTS = f"""
    SELECT spec_id, cluster_id, submitted_at, CASE
            WHEN any_value(document) IS NULL THEN 'unreadable' WHEN count(rule_id) = 0 THEN 'no_policy'
            WHEN bool_or(failed) THEN 'fail' ELSE 'pass' END AS verdict,
        coalesce(list_sort(list(DISTINCT attr_path) FILTER (failed)), []) AS failed_rules,
        (count(*) FILTER (failed))::INT AS failed_count
    FROM ({_SPECS}) LEFT JOIN ({_CHECKS}) USING (spec_id) GROUP BY spec_id, cluster_id, submitted_at"""

_LATEST_PER_CLUSTER = "QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY submitted_at DESC, spec_id DESC) = 1"

SPEC_VERDICTS = f"SELECT spec_id, cluster_id, verdict, failed_rules FROM ({_VERDICTS})"

CURRENT_VERDICTS = f"SELECT cluster_id, spec_id, submitted_at, verdict, failed_count FROM ({_VERDICTS}) {_LATEST_PER_CLUSTER}"

VIOLATIONS_PER_RULE = f"""
    SELECT rule_id, policy_name, attr_path, count(spec_id) AS specs_checked, count(*) FILTER (failed) AS violations
    FROM policy_rules LEFT JOIN ({_CHECKS}) USING (rule_id, attr_path) GROUP BY ALL"""

EFFECTIVE_SETTINGS = f"""
    SELECT spec_id, attr_path, coalesce(found_value, default_value, fixed_value) AS effective_value, CASE
        WHEN found_value IS NOT NULL THEN 'given' WHEN default_value IS NOT NULL THEN 'default'
        WHEN fixed_value IS NOT NULL THEN 'fixed' ELSE 'absent' END AS origin
    FROM ({_MATCHED_SETTINGS}) WHERE NOT contains(attr_path, '*')"""

FORBIDDEN_SETTINGS = f"""
    SELECT spec_id, cluster_id, rule_id, found_path, found_value
    FROM ({_MATCHED_SETTINGS}) WHERE rule_type = 'forbidden' AND found_value IS NOT NULL"""

COST_BY_CENTER = f"""
    SELECT env, cost_center, count(*) AS clusters, sum(cost) AS dbus_per_hour, count(*) FILTER (cost > cap) AS over_cap
    FROM (
        SELECT policy_name, document ->> '$.custom_tags.ENV' AS env,
            document ->> '$.custom_tags.COST_CENTER' AS cost_center,
            {_as_number("(document ->> '$.dbus_per_hour')")} AS cost
        FROM ({_SPECS} {_LATEST_PER_CLUSTER})
    )
    LEFT JOIN (
        SELECT policy_name, min(max_value) AS cap FROM policy_rules WHERE attr_path = 'dbus_per_hour' GROUP BY ALL
    ) USING (policy_name)
    GROUP BY ALL"""

_FILES = f"SELECT * FROM (SELECT *, {_as_object('body')} AS document FROM policy_files) WHERE document IS NOT NULL"

DOCUMENT_RULES = f"""
    SELECT *, (CASE rule_type
            WHEN 'forbidden' THEN true WHEN 'unlimited' THEN true
            WHEN 'fixed' THEN fixed_value IS NOT NULL
            WHEN 'allowlist' THEN len(allowed_values) > 0
            WHEN 'regex' THEN regex_pattern IS NOT NULL
            WHEN 'range' THEN (min_value > max_value) IS NOT TRUE AND (default_value IS NULL
                OR {_as_number("default_value")} BETWEEN coalesce(min_value, '-inf') AND coalesce(max_value, 'inf'))
        END) IS TRUE AS is_sound
    FROM (
        SELECT file_id, attr_path, {_extract_scalar("type")} AS rule_type, {_extract_scalar("value")} AS fixed_value,
            CASE WHEN json_type(rule -> 'values') = 'ARRAY' THEN rule ->> '$.values[*]' END AS allowed_values,
            {_extract_scalar("pattern")} AS regex_pattern,
            {_extract_number("minValue")} AS min_value, {_extract_number("maxValue")} AS max_value,
            {_extract_scalar("defaultValue")} AS default_value,
            ((rule -> 'isOptional')::VARCHAR = 'true') IS TRUE AS is_optional,
            ((rule -> 'hidden')::VARCHAR = 'true') IS TRUE AS is_hidden
        FROM (
            SELECT file_id, entry.key AS attr_path, arg_max(entry.value, entry.id) AS rule
            FROM ({_FILES}), LATERAL json_each(document) AS entry GROUP BY ALL
        )
        WHERE json_type(rule) = 'OBJECT'
    )"""

_NORMALIZED_RULE = """(rule_type, fixed_value, list_sort(list_distinct(allowed_values)), regex_pattern,
    min_value, max_value, default_value, is_optional) AS meaning"""

POLICY_DRIFT = f"""
    SELECT DISTINCT file_id, workspace_id, attr_path, CASE
        WHEN central.meaning IS NULL THEN 'added' WHEN deployed.meaning IS NULL THEN 'removed'
        ELSE 'changed' END AS drift
    FROM (SELECT file_id, attr_path, {_NORMALIZED_RULE} FROM ({DOCUMENT_RULES})) AS deployed
    FULL JOIN (
        SELECT file_id, attr_path, {_NORMALIZED_RULE} FROM ({_FILES}) JOIN policy_rules USING (policy_name)
    ) AS central USING (file_id, attr_path)
    JOIN policy_files USING (file_id)
    WHERE deployed.meaning IS DISTINCT FROM central.meaning"""
