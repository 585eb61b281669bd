"""Tests for sales file export and ingestion. The malformed lines and edge-case strings are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path
from statistics import fmean

import pytest

from tallyworks.errors import MalformedRecordError
from tallyworks.plans.retail import exports, queries, raw_files, streams
from tallyworks.plans.retail.layered import load_layers
from tallyworks.plans.retail.sales import MARKETS, SALE_COLUMNS, enrich
from tallyworks.plans.retail.synthetic import CATEGORIES, synthetic_sales
from tallyworks.sources.lines import read_line_table
from tallyworks.sources.tables import load_table
from tallyworks.streaming.replay import replay_files
from tests.odd_tables import SALES_HEADER
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    make_line_rows,
    collect_rows,
    run_sql,
    make_sale_row,
    session_setting,
    table,
    write_files,
    write_parquet,
)

VALID_LINE = '1,2,"Nuts, Bolts",US,60.5,3,2025-03-01T00:00:00.250Z'
VALID_SALE = (1, 2, "Nuts, Bolts", "US", 60.5, 3, at(seconds=0.25))
EDGE_CASE_FILES = {
    "ds=2025-03-01/a.csv": [
        SALES_HEADER,
        " ",
        "\t",
        "",
        '1,2,"Bo\roks",US,60,2,',
        SALES_HEADER,
        *[VALID_LINE] * 40,
    ],
    "ds=2025-03-01/b.csv": ["", VALID_LINE],
    "c.csv": [VALID_LINE, "3,4,Books,CA,70,1,"],
}


def test_export_round_trips_edge_case_strings_numbers_and_timestamps(spark, tmp_path):
    rng = random.Random(7)
    fragments = [*'a,"\\ \t\n\r#\0é😀 ﻿\x85', "\r\n", "null", "NULL", "\\N"]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, NAN, INF, -INF, None]
    timestamps = [
        at(seconds=0.000001),
        at(9, 2),
        dt.datetime(1582, 10, 10),
        dt.datetime(1, 1, 1),
        dt.datetime.max,
        None,
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    rows = [
        make_sale_row(
            item_id,
            category=random_text(),
            country=random_text(),
            price=rng.choice(prices),
            ts=rng.choice(timestamps),
        )
        for item_id in range(3000)
    ]
    expected = [
        (
            order_id,
            item_id,
            category or None,
            country or None,
            price,
            quantity,
            ts,
            ts and ts.date(),
        )
        for item_id, order_id, category, country, price, quantity, ts in rows
    ]
    assert_same_rows(
        exports.export_sales(table(spark, "retail_items", rows), str(tmp_path)),
        expected,
        tolerance=0,
    )


def test_export_writes_headers_and_overwrites_previous_export(spark, tmp_path):
    exports.export_sales(
        table(
            spark,
            "retail_items",
            [make_sale_row(1, ts=at(1)), make_sale_row(2, ts=at(2))],
        ),
        str(tmp_path),
    )
    second_export = exports.export_sales(
        table(spark, "retail_items", [make_sale_row(3, ts=at(2))]), str(tmp_path)
    )
    assert collect_rows(second_export.select("item_id")) == [(3,)]
    (file,) = tmp_path.glob("*/*.csv")
    assert (file.parent.name, file.read_text().splitlines()[0]) == (
        "ds=2025-03-02",
        SALES_HEADER,
    )


def test_recent_days_report_prunes_other_partitions(spark, tmp_path):
    sales = [make_sale_row(day, ts=at(day)) for day in (1, 6, 7, 9)] + [
        make_sale_row(0, ts=None)
    ]
    exports.archive_sales(table(spark, "retail_items", sales), str(tmp_path))
    for file in tmp_path.glob("*/*.parquet"):
        if file.parent.name not in ("ds=2025-03-07", "ds=2025-03-09"):
            file.write_text("no longer Parquet")
    for days, expected_days in [(3, [7, 9]), (2, [9])]:
        report = exports.recent_days_report(spark, str(tmp_path), days)
        assert_same_rows(
            report, [(at(day).date(), "US", 1, 1, 60.0) for day in expected_days]
        )


def test_ingest_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        SALES_HEADER,
        '5,6,"never closed,US',
        VALID_LINE,
        "",
        "," * 30_000,
        "#7,8,a\\,CA,x,2.5,2025-02-30T00:00Z",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"ds=2025-03-05/a.csv": "\r\n".join(lines), "ds=soon/b.csv": "header\n9"},
    )
    ingested_df = raw_files.ingest(
        raw_files.read_sales_files(spark, input_dir), str(tmp_path / "out")
    )
    partition_date = at(5).date()
    assert_same_rows(
        ingested_df,
        [
            (5, 6, '"never closed', "US", None, None, None, partition_date),
            (*VALID_SALE, partition_date),
            (*[None] * 7, partition_date),
            (None, 8, "a\\", "CA", None, None, None, partition_date),
            (9, *[None] * 7),
        ],
    )


def test_validated_load_keeps_valid_rows_and_quarantines_rejected_lines(
    spark, tmp_path
):
    rejected = {
        '1,2,a"b,US,x': ("bad_quoting", None),
        f"{VALID_LINE},": ("field_count", None),
        "1,2,a,US,cheap,many,": ("bad_value", "price"),
    }
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": "\n".join([SALES_HEADER, *rejected, VALID_LINE, "", ",,,,,,"])},
    )
    result = raw_files.load_validated(
        read_line_table(spark, input_dir), str(tmp_path / "out")
    )
    assert_same_rows(result.sales.select(*SALE_COLUMNS), [VALID_SALE, (None,) * 7])
    expected = [
        (line_no, *rejected[line], line) for line_no, line in enumerate(rejected, 2)
    ]
    assert_same_rows(result.quarantine.drop("line_id", "file_name"), expected)


def test_strict_load_writes_nothing_if_a_line_is_rejected(spark, tmp_path):
    def load_strict(*lines):
        lines_df = table(
            spark, "retail_csv_lines", make_line_rows({"a.csv": [SALES_HEADER, *lines]})
        )
        return raw_files.load_validated(lines_df, str(tmp_path / "out"), strict=True)

    with pytest.raises(MalformedRecordError, match="field_count in line 3 of a.csv"):
        load_strict(VALID_LINE, "1,2")
    assert not (tmp_path / "out").exists()
    assert collect_rows(load_strict(VALID_LINE).sales) == [(1, *VALID_SALE, None)]


def test_synthetic_sales_have_expected_values_and_distributions(spark, filled_dir):
    ((row_count, max_ts),) = collect_rows(
        run_sql("SELECT count(*), max(ts) FROM retail_items", filled_dir)
    )
    rows = sorted(collect_rows(queries.synthetic_rows(spark, filled_dir)))
    timestamps = [
        max_ts - dt.timedelta(hours=item_id % 72) for item_id in range(row_count)
    ]
    assert [(*row[:4], *row[6:]) for row in rows] == [
        (
            item_id // 10,
            item_id,
            CATEGORIES[item_id % 5],
            MARKETS[item_id % 7],
            ts,
            ts.date(),
        )
        for item_id, ts in enumerate(timestamps)
    ]
    prices = [row[4] for row in rows]
    quantities = [row[5] for row in rows]
    assert 10 <= min(prices) < max(prices) < 100
    assert set(quantities) == {1, 2, 3, 4}
    assert fmean(prices) == pytest.approx(55, abs=130 / math.sqrt(row_count))
    assert fmean(quantities) == pytest.approx(2.5, abs=6 / math.sqrt(row_count))
    assert sorted(collect_rows(synthetic_sales(spark, 50, max_ts))) == [
        row[:7] for row in rows[:50]
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_table_directory_and_stream_sources_return_same_records(
    spark, tmp_path, line_end
):
    expected = raw_files.parse_sales_lines(
        table(spark, "retail_csv_lines", make_line_rows(EDGE_CASE_FILES))
    )
    expected = expected.select(*SALE_COLUMNS)
    assert expected.count() == 46 and (
        1,
        2,
        "Bo\roks",
        "US",
        60.0,
        2,
        None,
    ) in collect_rows(expected)

    input_dir = write_files(
        tmp_path / "in",
        {name: line_end.join(lines) for name, lines in EDGE_CASE_FILES.items()},
    )
    job = streams.build_ingest_job(spark, input_dir, str(tmp_path / "job"))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert_same_rows(
            raw_files.read_sales_files(spark, input_dir).drop("file_name"), expected
        )
        assert_same_rows(
            raw_files.parse_sales_lines(read_line_table(spark, input_dir)).select(
                *SALE_COLUMNS
            ),
            expected,
        )
        job.drain()
    assert_same_rows(job.read(), enrich(expected))


def test_stream_replays_whole_files_without_losing_lines(spark, tmp_path):
    files = {**EDGE_CASE_FILES, "d.csv": [SALES_HEADER, '5,6,"Bo\noks",US,60,2,']}
    write_parquet(
        tmp_path / "retail_csv_lines.parquet",
        "retail_csv_lines",
        make_line_rows(files)[::-1],
    )
    lines_df = load_table(spark, str(tmp_path), "retail_csv_lines")
    with replay_files(lines_df) as replay:
        staged = [
            file.read_bytes().decode()
            for file in Path(replay.waiting.path).rglob("*.txt")
        ]
    assert sorted(staged) == sorted(
        "\r\n".join([*file_lines, ""]) for file_lines in files.values()
    )
    expected = enrich(raw_files.parse_sales_lines(lines_df).select(*SALE_COLUMNS))
    assert_same_rows(queries.csv_ingest_stream(spark, str(tmp_path)), expected)


def test_ingesting_an_export_preserves_all_rows(spark, sample_dir, tmp_path):
    exported_df = exports.export_sales(
        load_table(spark, sample_dir, "retail_items"), str(tmp_path / "export")
    )
    records_df = raw_files.read_sales_files(
        spark, str(tmp_path / "export"), multi_line=True
    )
    assert not exported_df.filter("contains(category, '\\n')").isEmpty()
    assert_same_rows(raw_files.ingest(records_df, str(tmp_path / "table")), exported_df)


def test_layered_load_reconciles_line_counts_and_is_idempotent(spark, tmp_path):
    files = {
        "a.csv": [
            SALES_HEADER,
            "1,2",
            "1,7,Books,DE,60,1,",
            "1,,Books,US,60,1,",
            VALID_LINE,
            "",
            "1,8,Books,US,,1,",
        ],
        "b.csv": [
            SALES_HEADER,
            "5,2,Games,CA,70.005,1,",
            "5,2,Games,CA,9,1,",
            "5,3,Games,CA,80,,",
        ],
        "c.csv": [SALES_HEADER],
    }
    lines_df = table(spark, "retail_csv_lines", make_line_rows(files))
    *_, result = (load_layers(lines_df, str(tmp_path)) for _ in range(2))
    expected = [
        ("a.csv", 5, 1, 2, 1, 1, 0, None),
        ("b.csv", 3, 0, 1, 0, 0, 2, 70.01),
        ("c.csv", 0, 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(result.account, expected)
    assert_same_rows(result.bronze, lines_df)
    assert_same_rows(
        result.quarantine.select("outcome", "line"),
        [("rejected", "1,2"), ("keyless", "1,,Books,US,60,1,")],
    )
    assert_same_rows(result.silver.read().select("item_id"), [(2,), (3,)])
    assert collect_rows(result.gold) == [("CA", "Games", 1, 1, 70.01)]
