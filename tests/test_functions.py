import csv
import datetime as dt
import io
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from tallyworks.functions.delimited import has_valid_quoting, split_record
from tallyworks.functions.json_values import extract_json_values
from tallyworks.functions.membership import null_safe_isin
from tallyworks.functions.money import round_to_cents, rounded_total
from tallyworks.functions.numbers import exceeds
from tallyworks.functions.parsing import parse_columns
from tallyworks.functions.stats import correlation_sql
from tallyworks.functions.timestamps import to_instant, to_utc_time
from tallyworks.sources.tables import literal_table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    collect_rows,
    make_sale_row,
    session_setting,
    write_parquet,
)


def evaluate(spark, expression, data_type, values):
    """Evaluate an expression over a column `x` of the given values and return the results in order."""
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


PARSE_CASES = {
    "int": {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "2147483648": None,
        "2.0": None,
        " 7": None,
        "7\n": None,
        "٧": None,
        "": None,
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e3": None,
    },
    "double": {"1.5": 1.5, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "NaN": NAN}
    | dict.fromkeys(
        ["nan", "Infinity", "1e999", "1d", "0x1p3", "1,5", "1.5 ", ".", ""]
    ),
    "string": {" a ": " a ", "null": "null", "": None},
    "timestamp_ntz": {
        "2025-03-02T08:00:00.250Z": at(2, 8, 0.25),
        "2025-03-02T08:00:00": at(2, 8),
        "2025-03-02T08:00Z": at(2, 8),
        "2025-03-02T00:30:00+01:30": at(1, 23),
        "2025-03-02T07:30:00-0030": at(2, 8),
        "2025-03-02T03:00:00-05": at(2, 8),
    }
    | dict.fromkeys(
        [
            "2025-02-30T00:00:00Z",
            "2025-03-02T25:00:00Z",
            "2025-03-02",
            "2025",
            "now",
            "",
        ]
    ),
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_columns_accepts_only_well_formed_values(spark, data_type):
    raw_df = literal_table(
        spark,
        [(text, text) for text in PARSE_CASES[data_type]],
        "text string, x string",
    )
    assert_same_rows(
        parse_columns(raw_df, StructType.fromDDL(f"x {data_type}")),
        PARSE_CASES[data_type].items(),
    )


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(500)
    ]
    csv.writer(buffer := io.StringIO()).writerows(records)
    fields = split_record(col("x"))
    assert evaluate(spark, fields, "string", buffer.getvalue().splitlines()) == records
    assert all(
        evaluate(
            spark, has_valid_quoting(col("x")), "string", buffer.getvalue().splitlines()
        )
    )


def test_invalid_quoting_is_detected_at_any_line_length(spark):
    lines = ['a,"b', 'a"b', '"a"b,c', ' "a"', '"""', '"' + 'a""' * 100_000]
    assert not any(evaluate(spark, has_valid_quoting(col("x")), "string", lines))


def test_half_cents_round_away_from_zero(spark):
    amounts = [1.005, -1.005, 2.675, 0.335 * 3, 1.00499, -0.001, None]
    assert evaluate(spark, round_to_cents(col("x")), "double", amounts) == [
        1.01,
        -1.01,
        2.68,
        1.01,
        1.0,
        0.0,
        None,
    ]


@pytest.mark.parametrize("tasks", [1, 7])
def test_rounded_total_matches_decimal_arithmetic(spark, tasks):
    rng = random.Random(2)
    groups = [
        [Decimal(rng.randrange(-(10**5), 10**7) * 5) / 1000 for _ in range(200)]
        for _ in range(40)
    ]
    rows = [
        (group_id, float(amount))
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    totals_df = (
        literal_table(spark, rows, "g int, x double")
        .repartition(tasks)
        .groupBy("g")
        .agg(rounded_total("x"))
    )
    expected = [
        float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amounts in groups
    ]
    assert sorted(collect_rows(totals_df)) == list(enumerate(expected))


def test_exceeds_matches_nan_omitted_from_parquet_statistics(spark, tmp_path):
    path = write_parquet(
        tmp_path / "sales.parquet",
        "retail_items",
        [make_sale_row(1, price=1.0), make_sale_row(2, price=NAN)],
    )
    assert collect_rows(
        spark.read.parquet(path).filter(exceeds(col("price"), 5)).select("item_id")
    ) == [(2,)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1], [True, False, False]), ([2, None], [False, True, True]), ([], [False] * 3)],
)
def test_null_safe_isin_treats_null_as_a_value(spark, values, expected):
    assert evaluate(spark, null_safe_isin("x", values), "int", [1, 2, None]) == expected


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], None),
        ([(1, 2)], None),
        ([(0.1, y) for y in range(9)], None),
        ([(0.1 * y, -y) for y in range(9)], -1.0),
    ],
)
def test_undefined_correlation_is_null(spark, points, expected):
    correlation_df = literal_table(spark, points, "x double, y double").selectExpr(
        correlation_sql("x", "y")
    )
    assert_same_rows(correlation_df, [(expected,)])


def test_utc_conversion_is_independent_of_session_time_zone(spark):
    timestamps = [at(9, 2, 0.000001), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert (
            evaluate(
                spark, to_utc_time(to_instant(col("x"))), "timestamp_ntz", timestamps
            )
            == timestamps
        )
        assert evaluate(
            spark, unix_micros(to_instant(col("x"))), "timestamp_ntz", timestamps
        ) == [1741485600000001, -1]


def extract_json_paths(spark, document, paths):
    (extracted,) = evaluate(
        spark, extract_json_values(col("x"), [paths]), "string", [document]
    )
    return [tuple(entry.values()) for entry in extracted]


def test_json_extraction_preserves_literal_text(spark):
    document = r'{"a": 1.50, "b": -0, "c": 1E+3, "d": true, "e": "q\"é", "f": "", "g": null, "h": [1, {"i": "j"}]}'
    texts = [
        text for _, _, text in extract_json_paths(spark, document, list("abcdefgh"))
    ]
    assert texts == ["1.50", "-0", "1E+3", "true", 'q"é', "", None, '[1,{"i":"j"}]']


def test_json_paths_support_keys_indexes_and_wildcards(spark):
    document = '{"a": [{"b": [5, null, 6]}, 7, {"b": [8]}], "x.y": 1, "k": 1, "k": 2, "s": "\\ud800"}'
    assert extract_json_paths(
        spark,
        document,
        ["a.*.b.*", "a.*.b.0", "a.1", "a.3", "a.-1", "x.y", "k", "k.*", "K", "s"],
    ) == [
        (0, "a.0.b.0", "5"),
        (0, "a.0.b.2", "6"),
        (0, "a.2.b.0", "8"),
        (1, "a.0.b.0", "5"),
        (1, "a.2.b.0", "8"),
        (2, "a.1", "7"),
        (3, "a.3", None),
        (4, "a.-1", None),
        (5, "x.y", None),
        (6, "k", "2"),
        (7, "k.*", None),
        (8, "K", None),
        (9, "s", "?"),
    ]


def test_json_extraction_requires_a_single_valid_object(spark):
    invalid_documents = [
        None,
        "",
        "[]",
        "1",
        '{"a": 1} x',
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a":' * 100_000,
    ]
    is_valid = extract_json_values(col("x"), [["a"]]).isNotNull()
    assert evaluate(spark, is_valid, "string", [" {}\r\n", *invalid_documents]) == [
        True
    ] + [False] * len(invalid_documents)


def test_json_extraction_handles_huge_numbers_and_deep_nesting(spark):
    nested = [
        f'{{"a": {"[" * depth}1{"]" * depth}}}'
        for depth in (50, *range(900, 1100, 7), *range(9900, 10_100))
    ]
    documents = ['{"a": [' + "9" * 5000 + "]}", *nested]
    texts = evaluate(
        spark, extract_json_values(col("x"), [["a"]])[0]["text"], "string", documents
    )
    assert texts[:2] == ["[Infinity]", "[" * 50 + "1" + "]" * 50]


def test_amounts_near_double_max_do_not_overflow(spark):
    amounts_df = literal_table(spark, [(1e307,), (2e307,), (0.015,)], "x double")
    assert amounts_df.agg(rounded_total("x")).first()[0] == pytest.approx(3e307)
    assert collect_rows(amounts_df.select(round_to_cents(col("x")))) == [
        (1e307,),
        (2e307,),
        (0.02,),
    ]
