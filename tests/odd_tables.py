"""Small synthetic input tables with nulls, duplicates, ties and malformed records."""

from __future__ import annotations

import json
import random

from tests.support import INF, NAN, at, make_line_rows

SALES_HEADER = "order_id,item_id,category,country,price,quantity,ts"
LAB_HEADER = (
    '"fixed acidity";"volatile acidity";"citric acid";"residual sugar";"chlorides";"free sulfur dioxide";'
    '"total sulfur dioxide";"density";"pH";"sulphates";"alcohol";"quality"'
)

_CATEGORIES = ["Books"] * 5 + [
    None,
    "",
    " Books",
    "books",
    "Café",
    "Café",
    'a "b", c',
    "x\\",
    "a\nb",
    "null",
]
_COUNTRIES = ["US"] * 6 + ["CA"] * 3 + [None, "", "us", "US ", "DE"]
_PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -5.0,
    39.99,
    40.0,
    50.0,
    50.005,
    60.125,
    74.99,
    75.0,
    75.0,
    100.0,
    1234.56789,
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "retail_items": _shuffle_with_duplicates(
            rng, [_generate_sale(rng, item_id) for item_id in range(-40, 360)]
        ),
        "retail_updates": _shuffle_with_duplicates(rng, _generate_updates(rng)),
        "retail_csv_lines": _generate_sales_files(rng),
        "category_depts": [
            ("Books", "Media"),
            ("Café", "Food"),
            ("", "Blank"),
            ("Unsold", "Media"),
        ],
        "wine_samples": [
            (sample_id, *_generate_wine(rng)) for sample_id in range(-70, 3000, 7)
        ],
        "wine_csv_lines": _generate_lab_files(rng),
        "rate_ticks": _shuffle_with_duplicates(rng, _generate_ticks(rng)),
        "request_log_lines": _shuffle_with_duplicates(
            rng, [_generate_log_line(rng, line_id) for line_id in range(400)]
        ),
        "cluster_specs": [
            _generate_cluster_spec(rng, spec_id) for spec_id in range(300)
        ],
        "policy_rules": _rules(),
        "policy_files": [_generate_policy_file(rng, file_id) for file_id in range(60)],
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates and shuffle the rows, skewed so that copies of the last row make up a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 5) + rows[-1:] * (len(rows) * 3 // 5)
    return rng.sample(rows, len(rows))


def _generate_sale(rng: random.Random, item_id: int | None) -> tuple:
    timestamp = at(
        rng.choice([1, 2, 5, 7]),
        rng.randrange(24),
        rng.choice([0, 0.000001, 3599.999999]),
    )
    return (
        item_id,
        rng.choice(
            [None, 7, 7, 7, rng.randrange(-5, 60), rng.randrange(-5, 60), 2**62]
        ),
        rng.choice(_CATEGORIES),
        rng.choice(_COUNTRIES),
        rng.choice(_PRICES),
        rng.choice([None, -1, 0, 1, 1, 2, 4, 5]),
        rng.choice([None, *[timestamp] * 7]),
    )


def _generate_updates(rng: random.Random) -> list[tuple]:
    """Generate update batches with non-consecutive numbers, including one with no applicable updates."""
    rows = [(-1, 5, at(9), 3, 7, "Books", "DE", 60.0, 1, at())]
    for update_id in range(300):
        item_id = rng.choice([None, 3, 3, *[rng.randrange(300, 400)] * 4])
        rows.append(
            (
                update_id,
                rng.choice([-1, 0, 9]),
                at(9, seconds=rng.randrange(3)),
                *_generate_sale(rng, item_id),
            )
        )
    return rows


def _generate_sales_files(rng: random.Random) -> list[tuple]:
    integers = ["1", "2", "+3", "-4", '"5"'] * 4 + [
        "",
        " 1",
        "2.5",
        "x",
        "3000000000",
        "9" * 20,
    ]
    column_values = [
        integers,
        integers,
        ["Books", "Games", "", '""', " Books ", '"a, b"', '"say ""hi"""', "x\\", "#1"],
        ["US", "US", "CA", '"US"', "us", ""],
        ["60", "75.5", "6e1", "99.", ".5"] * 2
        + ["", "NaN", "nan", "Infinity", "1e999", "60d", "0x40", " 60", '"6,1"'],
        integers,
        ["2025-03-29T08:15:00.250Z", "2025-03-30T23:59:59Z"] * 3
        + ["", "2025-02-30T00:00:00Z", "2025", "today"],
    ]

    def generate_line() -> str:
        fields = [*map(rng.choice, column_values), "", "extra"]
        return ",".join(fields[: rng.choice([0, 2, 6, 8, 9, *[7] * 12])])

    names = [
        "ds=2025-03-29/a.csv",
        "ds=2025-03-30/a.csv",
        "ds=2025-02-30/a.csv",
        "ds=later/a.csv",
        "loose.csv",
    ]
    files = {
        name: [SALES_HEADER, *(generate_line() for _ in range(80))] for name in names
    }
    return make_line_rows({**files, "ds=2025-03-31/header-only.csv": [SALES_HEADER]})


def _generate_wine(rng: random.Random) -> tuple:
    features = [
        round(rng.uniform(0.1, 0.9) * scale, 3)
        for scale in (9, 1, 1, 5, 1, 30, 90, 1, 5, 1, 15)
    ]
    features[7] = 0.997
    quality = round(3 + features[10] / 3 - features[1] + rng.gauss(0, 0.5))
    if rng.random() < 0.4:
        features[rng.choice([1, 2, 4, 8, 10, 10])] = rng.choice(
            [None, NAN, INF, -INF, 0.0, -0.5]
        )
    return (*features, rng.choice([None, *[quality] * 9]))


def _generate_lab_files(rng: random.Random) -> list[tuple]:
    def generate_line(edge_cases: list[str]) -> str:
        fields = [
            "" if value is None else str(value).replace("nan", "NaN")
            for value in _generate_wine(rng)
        ]
        if edge_cases and rng.random() < 0.3:
            fields[rng.choice([0, 3, 5, 11])] = rng.choice(edge_cases)
        return ";".join([*fields, "extra"][: rng.choice([0, 4, 13, *[12] * 20])])

    malformed_numbers = ["n/a", "10,4", " 5", '"5"', "1e999", "5f"]
    edge_cases_by_file = {
        "tidy.csv": [],
        "wide.csv": ["3000000000", "+7"],
        "wordy.csv": malformed_numbers,
    }
    files = {
        name: [LAB_HEADER, *(generate_line(values) for _ in range(120))]
        for name, values in edge_cases_by_file.items()
    }
    return make_line_rows(
        {
            **files,
            "header-only.csv": [LAB_HEADER],
            "whole.csv": [LAB_HEADER, "1;;3", f"{'9' * 20};;-3"],
        }
    )


def _generate_ticks(rng: random.Random) -> list[tuple]:
    """Generate ticks on or near window boundaries that arrive early, on time, at the cutoff or late, some twice."""
    rows = []
    for value in range(-30, 270):
        event_seconds = rng.randrange(0, 1200, 10) + rng.choice([0, 0, 4, 9.999999])
        for delay in rng.sample(
            [-900, -1, 0, 0, 1, 59, 60, 60, 60.000001, 300], rng.choice([1, 1, 2])
        ):
            rows.append(
                (
                    value // 2,
                    at(seconds=event_seconds),
                    at(seconds=event_seconds + delay),
                )
            )
    return rows


def _generate_log_line(rng: random.Random, line_id: int) -> tuple:
    path = rng.choice(
        ["/"] * 5
        + ["", "/a b", "/A", "/café", "/x | Duration: 9.0000s | Status: 500", "/$1\\"]
    )
    duration = rng.choice([0.001, 0.001, rng.random(), 12.5])
    status = rng.choice(["200", "200", "499", "500", "599", "600", "007"])
    line = f"Request: {rng.choice(['GET', 'GET', 'P|T'])} {path} | Duration: {duration:.4f}s | Status: {status}"
    malformed = [
        None,
        "",
        line.lower(),
        f" {line}",
        f"{line} ",
        f"{line}\r",
        f"{line}\n",
        line[:-1],
        f"{line}\n{line}",
    ]
    logged_at = at(seconds=rng.choice([0, 59.999999, 60, 7200]))
    return (
        line_id,
        rng.choice(["a", "a", "b", ""]),
        logged_at,
        rng.choice(malformed + [line] * 20 + [line + line]),
    )


def _rules() -> list[tuple]:
    def make_rule(policy: str, path: str, kind: str, **overrides) -> tuple:
        operands = dict.fromkeys(
            ["fixed", "allowed", "pattern", "low", "high", "default"]
        )
        return (
            policy,
            path,
            kind,
            *{**operands, "optional": False, "hidden": False, **overrides}.values(),
        )

    rules = [
        make_rule("strict", "kind", "fixed", fixed="job"),
        make_rule("strict", "kind", "regex", pattern="j.b|x"),
        make_rule("strict", "secure", "fixed", fixed="true", hidden=True),
        make_rule("strict", "dbus_per_hour", "range", high=10.0),
        make_rule(
            "strict",
            "custom_tags.ENV",
            "allowlist",
            allowed=["LIVE", "café"],
            default="LIVE",
        ),
        make_rule("strict", "scripts.*.file", "forbidden"),
        make_rule("loose", "dbus_per_hour", "range", low=2.5, default="3"),
        make_rule(
            "loose", "scripts.*.store", "regex", pattern="^/ok/[a-z]+$", optional=True
        ),
        make_rule("loose", "scripts.1.store", "unlimited", default="none"),
        make_rule("loose", "kind", "forbidden"),
        make_rule("loose", "secure", "someday", optional=True),
        make_rule("broken", "kind", "regex", pattern="(unclosed", optional=True),
        make_rule("broken", "custom_tags.ENV", "allowlist", allowed=[], optional=True),
        make_rule("unused", "kind", "unlimited"),
    ]
    return [(rule_id, *fields) for rule_id, fields in enumerate(rules)]


def _generate_cluster_spec(rng: random.Random, spec_id: int) -> tuple:
    scripts = [
        {"file": ""},
        {"file": "/x"},
        {"file": None},
        {"store": "/ok/a"},
        {"store": "/ok/a\n"},
        None,
        5,
    ]
    settings = {
        "kind": rng.choice(["job", "job", "Job", "jobs", "", None]),
        "secure": rng.choice([True, "true", False, 1]),
        "dbus_per_hour": rng.choice([2.5, 10, 10.25, "7", "lots", "NaN", -1, True]),
        "custom_tags": rng.choice(
            [
                {"ENV": "LIVE", "COST_CENTER": 12},
                {"ENV": "café"},
                {"env": "LIVE"},
                "none",
            ]
        ),
        "scripts": rng.choices(scripts, k=rng.randrange(4)),
    }
    policy = rng.choice(["strict"] * 3 + ["loose"] * 3 + ["broken", "STRICT", None])
    cluster_id = rng.choice([1, rng.randrange(200), rng.randrange(200)])
    config = rng.choice([None, *[_generate_json_text(rng, settings)] * 20])
    return (spec_id, cluster_id, policy, at(rng.choice([1, 2])), config)


def _generate_policy_file(rng: random.Random, file_id: int) -> tuple:
    bounds = {
        "minValue": rng.choice([None, 1, 20, "1"]),
        "maxValue": 10,
        "defaultValue": rng.choice([None, 5, 11]),
    }
    allowed = rng.choice([["café", "LIVE", "LIVE"], ["LIVE"], [], [1, True], "LIVE"])
    document = {
        "description": "words",
        "secure": {
            "type": rng.choice(["fixed", "fixed", "Fixed", None]),
            "value": rng.choice([True, "true", None]),
        },
        "dbus_per_hour": {"type": "range", **bounds},
        "custom_tags.ENV": {
            "type": "allowlist",
            "values": allowed,
            "defaultValue": "LIVE",
        },
        "scripts.*.file": {
            "type": "forbidden",
            "isOptional": rng.choice([False, True, "true"]),
            "hidden": True,
        },
        "scripts.*.store": {
            "type": "regex",
            "pattern": "^/ok/[a-z]+$",
            "isOptional": True,
        },
        "extra": rng.choice(
            [{}, [], {"type": "regex"}, {"type": "fixed", "value": {"a": 1}}]
        ),
    }
    return (
        file_id,
        file_id // 3,
        rng.choice(["strict", "loose", "unknown"]),
        _generate_json_text(rng, document),
    )


def _generate_json_text(rng: random.Random, fields: dict) -> str:
    """Serialize most of the fields as JSON, occasionally returning truncated text, trailing content or a non-object."""
    sampled_fields = {
        key: value for key, value in fields.items() if rng.random() < 0.75
    }
    text = json.dumps(
        sampled_fields, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [
            "",
            "[]",
            "null",
            '"text"',
            text[:-1],
            f"{text} {{}}",
            *[f" {text}\r\n"] * 4,
            *[text] * 30,
        ]
    )
