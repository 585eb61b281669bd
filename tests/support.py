"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS, literal_table

NAN = float("nan")
INF = float("inf")


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(day: int = 1, hour: int = 0, seconds: float = 0) -> dt.datetime:
    """Return a timestamp in March 2025."""
    return dt.datetime(2025, 3, day, hour) + dt.timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return literal_table(spark, rows, SCHEMAS[name])


def make_sale_row(item_id: int | None, **fields) -> tuple:
    """Build a retail_items row whose defaults qualify as an enriched sale; `fields` overrides them."""
    defaults = {
        "order_id": 1,
        "category": "Books",
        "country": "US",
        "price": 60.0,
        "quantity": 1,
        "ts": at(),
    }
    return (item_id, *{**defaults, **fields}.values())


def make_update_row(
    update_id: int, batch_no: int, item_id: int | None, made: int = 0, **fields
) -> tuple:
    """Build a retail_updates row timestamped `made` seconds after the start of 30 March."""
    return (
        update_id,
        batch_no,
        at(30, seconds=made),
        *make_sale_row(item_id, **fields),
    )


def make_line_rows(files: dict[str, Sequence[str]]) -> list[tuple]:
    """Build a (line_id, file_name, line_no, line) row for each line of the given files."""
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def write_parquet(path: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write rows to one Parquet file using the named input table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_query_plan(frame: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def get_plan_nodes_above_scans(frame: DataFrame, scan_text: str) -> list[list[str]]:
    """Return the plan nodes from scan to root for each file scan whose description contains `scan_text`."""

    def iter_scan_paths(node, ancestors: list[str]) -> Iterator[list[str]]:
        path = [node.simpleString(100), *ancestors]
        children = node.children()
        if "FileScan" in path[0] and scan_text in path[0]:
            yield path
        for i in range(children.size()):
            yield from iter_scan_paths(children.apply(i), path)

    return list(
        iter_scan_paths(frame._jdf.queryExecution().executedPlan().initialPlan(), [])
    )


def shuffled_bytes(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    frame.collect()
    return sum_shuffle_bytes(frame._jdf.queryExecution().executedPlan().executedPlan())


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_rows(frame: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    arrow_table = frame.toArrow() if isinstance(frame, DataFrame) else frame
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, treating NaNs as equal and comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_quantiles_within_rank_error(
    estimates: list[float],
    quantiles: list[float],
    values: list[float],
    relative_error: float,
) -> None:
    """Assert that the estimates are sorted and each occurs in `values` within the rank error of its quantile."""
    assert estimates == sorted(estimates)
    values, rank_tolerance = sorted(values), relative_error * len(values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert any(
            abs(rank - quantile * len(values)) <= rank_tolerance for rank in ranks
        ), (estimate, quantile)


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` over the tables in `folder`."""
    expected = run_sql(sql, folder)
    assert (
        frame.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    try:
        assert_same_rows(frame, collect_rows(expected))
    except AssertionError as exc:
        exc.add_note(f"over the tables in {folder}")
        raise


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
