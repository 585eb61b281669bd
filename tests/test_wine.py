"""Tests for wine lab file ingestion and analysis. The malformed headers and values are synthetic."""

import pytest

from tallyworks.errors import HeaderMismatchError
from tallyworks.plans.wine import analysis, expected_sql, lab_files, queries
from tallyworks.plans.wine.samples import clean, get_feature_columns, usable
from tallyworks.sources.tables import literal_table, load_table
from tests.support import (
    INF,
    NAN,
    assert_quantiles_within_rank_error,
    assert_same_rows,
    make_line_rows,
    collect_rows,
    run_sql,
    table,
    write_parquet,
)

HEADER = '"Free SO2";"pH";"quality"'


@pytest.mark.parametrize(
    ("other_file", "expected"),
    [
        pytest.param(
            ['"quality";"pH";"Free SO2"', "7;9;1.5"], (1.5, 9.0, 7), id="other order"
        ),
        pytest.param(['"Free SO2";"p', "1.5;3;7"], (1.5, 3.0, 7), id="cut-off header"),
        pytest.param(["", "1.5;3;7"], (1.5, 3.0, 7), id="empty header"),
        pytest.param(
            [HEADER, "n/a;3,5;7.0;extra"], (None, None, None), id="stray text"
        ),
    ],
)
def test_ingest_derives_columns_from_headers(spark, tmp_path, other_file, expected):
    files = {
        "a.csv": [HEADER, "1;2;3"],
        "b.csv": [HEADER, "", "NaN;-1"],
        "c.csv": other_file,
    }
    lab_files.ingest(
        table(spark, "wine_csv_lines", make_line_rows(files)), str(tmp_path)
    )
    ingested_df = spark.table("wine_data")
    assert ingested_df.dtypes == [
        ("free_so2", "double"),
        ("ph", "double"),
        ("quality", "int"),
    ]
    assert_same_rows(ingested_df, [(1.0, 2.0, 3), (NAN, -1.0, None), expected])


@pytest.mark.parametrize("with_tannin", [1, 2])
def test_schema_drift_never_silently_drops_columns(spark, with_tannin):
    extended_lines = ['"quality";"tannin";"Free SO2";"pH"', "3;9;1;2"]
    base_lines = [HEADER, "1;2;3"]
    files = {
        f"{n}.csv": extended_lines if n < with_tannin else base_lines for n in range(3)
    }
    lines_df = table(spark, "wine_csv_lines", make_line_rows(files))
    with pytest.raises(HeaderMismatchError, match="tannin"):
        lab_files.parse_lab_files(lines_df)
    selected_df = lab_files.parse_lab_files(
        lines_df, keep=(), columns=["tannin", "ph", "quality"]
    )
    assert_same_rows(
        selected_df, [(9.0 if n < with_tannin else None, 2.0, 3) for n in range(3)]
    )


def test_invalid_alcohol_values_go_to_null_bin_sorted_first(spark):
    alcohol_values = [9.99, 9.0, -0.5, None, NAN, INF, 1e19, -1e19]
    samples_df = literal_table(
        spark,
        [(alcohol, None) for alcohol in alcohol_values],
        "alcohol double, quality int",
    )
    assert collect_rows(analysis.ask(samples_df, analysis.ALCOHOL_BINS)) == [
        (None, None, 5),
        (-1, None, 1),
        (9, None, 2),
    ]


def test_publish_report_writes_each_result_in_sort_order(spark, odd_dir, tmp_path):
    def read_output(name):
        return collect_rows(run_sql(f"FROM '{tmp_path}/{name}/*.parquet'", odd_dir))

    analysis.publish_report(load_table(spark, odd_dir, "wine_samples"), str(tmp_path))
    assert_same_rows(
        read_output("summary"),
        collect_rows(run_sql(expected_sql.QUALITY_SUMMARY, odd_dir)),
    )
    assert_same_rows(
        read_output("correlation"),
        collect_rows(run_sql(expected_sql.ALCOHOL_CORRELATION, odd_dir)),
    )
    null_bin, *bins = [row[0] for row in read_output("alcohol_bins")]
    assert (null_bin, bins) == (None, sorted(bins))
    qualities = [row[-1] or 0 for row in read_output("shortlist")]
    assert qualities == sorted(qualities, reverse=True)


def test_clean_is_idempotent(spark, odd_dir):
    cleaned_df = queries.clean_rows(spark, odd_dir)
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_approx_quartiles_are_observed_values_within_rank_error(spark, filled_dir):
    samples_df = usable(load_table(spark, filled_dir, "wine_samples"))
    groups = {
        (quality, feature): group_pdf[feature].tolist()
        for quality, group_pdf in samples_df.toPandas().groupby("quality")
        for feature in get_feature_columns(samples_df)
    }
    rows = collect_rows(queries.feature_quantiles_approx(spark, filled_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for quality, feature, _, *estimates in rows:
        assert_quantiles_within_rank_error(
            estimates, [0.25, 0.5, 0.75], groups[quality, feature], 0.01
        )


def test_single_incompatible_value_widens_type_per_file_and_globally(spark):
    files = {
        "a.csv": [HEADER, "1;2.5;", "3000000000;NaN"],
        "b.csv": [HEADER, "+7;n/a;5;extra"],
    }
    assert_same_rows(
        lab_files.infer_column_types(
            table(spark, "wine_csv_lines", make_line_rows(files))
        ),
        [
            *[
                ("a.csv", "free_so2", "bigint", 2),
                ("a.csv", "ph", "double", 2),
                ("a.csv", "quality", "string", 0),
            ],
            *[
                ("b.csv", "free_so2", "int", 1),
                ("b.csv", "ph", "string", 1),
                ("b.csv", "quality", "int", 1),
            ],
            *[
                (None, "free_so2", "bigint", 3),
                (None, "ph", "string", 3),
                (None, "quality", "int", 1),
            ],
        ],
    )


def test_inferred_scan_preserves_strings_and_normalizes_number_format(spark, tmp_path):
    header = '"a";"b";"c";"d";"e";"quality"'
    files = {
        "one.csv": [
            header,
            "+007;3000000000;29;n/a;;5;extra",
            "",
            "1;1;0.00015;1.50",
            "1;1;0.00015;1.50",
        ],
        "lab 2/two.csv": [header, ";;2e23;10,4;;6.0", ";;10000000", ";;NaN"],
    }
    write_parquet(
        tmp_path / "wine_csv_lines.parquet", "wine_csv_lines", make_line_rows(files)
    )
    types = ["int", "bigint", "double", "string", "string", "double"]
    expected = [
        ("7", "3000000000", "29.0", "n/a", None, "5.0"),
        *[("1", "1", "1.5E-4", "1.50", None, None)] * 2,
        (None, None, "2.0E23", "10,4", None, "6.0"),
        (None, None, "1.0E7", None, None, None),
        (None, None, "NaN", None, None, None),
    ]
    assert_same_rows(
        queries.csv_inferred_scan(spark, str(tmp_path)),
        [(*row, types) for row in expected],
    )
    assert spark.table("wine_data").dtypes == list(
        zip([*"abcde", "quality"], types, strict=True)
    )


def test_inferred_scan_returns_all_rows_with_merged_schema(spark, filled_dir):
    scan_df = queries.csv_inferred_scan(spark, filled_dir)
    merged_schema_sql = f"SELECT column_name, inferred_type FROM ({expected_sql.INFERRED_TYPES}) WHERE file_name IS NULL"
    assert dict(spark.table("wine_data").dtypes) == dict(
        collect_rows(run_sql(merged_schema_sql, filled_dir))
    )
    assert scan_df.count() == len(run_sql(expected_sql.PARSED_LAB_FILES, filled_dir))
