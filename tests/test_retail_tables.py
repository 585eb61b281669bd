"""Tests for the silver and gold tables and the end-to-end retail job."""

import re
from pathlib import Path

import pytest

from tallyworks.errors import (
    MergeKeyConflictError,
    OutOfOrderBatchError,
    VersionSupersededError,
)
from tallyworks.plans.retail import gold, silver
from tallyworks.plans.retail.end_to_end import run_retail_job
from tallyworks.plans.retail.reports import revenue_by
from tallyworks.sources import bucketed, layers
from tallyworks.sources.catalog import TableName
from tallyworks.sources.layers import LayerStore
from tests.support import (
    assert_same_rows,
    at,
    make_update_row,
    collect_rows,
    make_sale_row,
    session_setting,
    get_plan_nodes_above_scans,
    table,
)

SALES = [
    *(make_sale_row(day, ts=at(day)) for day in (1, 1, 2, 3)),
    make_sale_row(4, ts=None),
    make_sale_row(5, price=50.0),
]


@pytest.fixture
def corrections(spark):
    return lambda *rows: table(spark, "retail_updates", rows)


@pytest.fixture
def items(spark, tmp_path):
    items = silver.get_silver_table(spark, str(tmp_path / "silver"))
    silver.load(items, table(spark, "retail_items", SALES))
    return items


def read_quantities(items, version=None):
    return dict(collect_rows(items.read(version).select("item_id", "quantity")))


def assert_up_to_date(daily_revenue, items):
    assert_same_rows(
        daily_revenue.read(), revenue_by(items.read(), "ds", "country", "category")
    )


def test_reload_creates_new_version_with_same_rows(spark, items):
    assert silver.load(items, table(spark, "retail_items", SALES)).version == 1
    assert_same_rows(items.read(1), items.read(0))


def test_merge_batches_resumes_from_rejected_batch(spark, tmp_path, items, corrections):
    null_key_row = make_update_row(3, 2, None)
    batches = corrections(
        make_update_row(1, 1, 1, made=9, quantity=7),
        make_update_row(2, 2, 1, made=0, quantity=8),
        null_key_row,
    )
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(MergeKeyConflictError, match="null_key"):
        silver.merge_batches(items, batches, quarantine_path, strict=True)
    assert read_quantities(items) == {1: 7, 2: 1, 3: 1, 4: 1}

    reopened = silver.get_silver_table(spark, items.path)
    assert [
        version.batch_no
        for version in silver.merge_batches(reopened, batches, quarantine_path)
    ] == [2]
    assert silver.merge_batches(reopened, batches, quarantine_path) == []
    assert read_quantities(items) == {1: 8, 2: 1, 3: 1, 4: 1}
    assert collect_rows(
        spark.read.parquet(quarantine_path).select(*batches.columns)
    ) == [null_key_row]


def test_merge_is_idempotent(items, corrections):
    batch = corrections(
        make_update_row(1, 1, 1, quantity=None), make_update_row(2, 1, 9)
    )
    first_commit = silver.merge(items, batch)
    second_commit = silver.merge(items, batch)
    assert silver.get_item_changes(
        items, first_commit.version, second_commit.version
    ).isEmpty()


def test_rollback_preserves_history_and_appears_in_item_changes(items, corrections):
    silver.merge(
        items,
        corrections(
            make_update_row(1, 1, 1, quantity=2, category=None),
            make_update_row(2, 1, 9),
        ),
    )
    assert silver.roll_back_version(items, 1).version == 2
    assert (
        read_quantities(items) == read_quantities(items, 0) != read_quantities(items, 1)
    )
    expected = [
        (1, "update", ["category", "quantity"], 120.0, 60.0),
        (9, "delete", [], 60.0, None),
    ]
    assert_same_rows(silver.get_item_changes(items, 1, 2), expected)


def test_refresh_rewrites_only_affected_partitions(tmp_path, items, corrections):
    def list_gold_files():
        return set((tmp_path / "gold").glob("*/*.parquet"))

    daily_revenue = gold.DailyRevenueTable(items, str(tmp_path / "gold"))
    daily_revenue.refresh()
    files_before = list_gold_files()
    silver.merge(
        items,
        corrections(
            make_update_row(1, 1, 2, ts=at(8)),
            make_update_row(2, 1, 4, ts=at(3), order_id=2),
        ),
    )
    daily_revenue.refresh()
    assert_up_to_date(daily_revenue, items)
    files_after = list_gold_files()
    assert {file.parent.name for file in files_before & files_after} == {
        "ds=2025-03-01"
    }
    gold.DailyRevenueTable(items, str(tmp_path / "gold")).refresh()
    assert list_gold_files() == files_after


def test_interrupted_refresh_recovers_after_merge_rollback(
    tmp_path, items, corrections, monkeypatch
):
    def write_and_crash(*args, write=gold.rewrite_days):
        write(*args)
        raise InterruptedError

    daily_revenue = gold.DailyRevenueTable(items, str(tmp_path / "gold"))
    daily_revenue.refresh()
    silver.merge(items, corrections(make_update_row(1, 1, 2, ts=at(8))))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "rewrite_days", write_and_crash)
        daily_revenue.refresh()
    silver.roll_back_version(items, 1)
    daily_revenue.refresh()
    assert_up_to_date(daily_revenue, items)


def test_retail_job_can_be_rerun_and_its_output_dropped(spark, tmp_path, corrections):
    inputs = table(spark, "retail_items", SALES), corrections(
        make_update_row(1, 1, 1, category="")
    )
    first_run, second_run = (
        run_retail_job(*inputs, str(tmp_path), "shop", "items", "spark_catalog")
        for _ in range(2)
    )
    expected = [
        ("loaded", "US", "Books", 1, 4, 240.0, 1),
        ("merged", "US", "Books", 1, 3, 180.0, 1),
        ("merged", "US", None, 1, 1, 60.0, 2),
    ]
    assert_same_rows(second_run.report, expected)
    assert_same_rows(spark.table("shop.items"), second_run.table.read())
    second_run.drop()
    assert not spark.catalog.tableExists("shop.items")
    assert not Path(second_run.folder.path).exists()
    assert_same_rows(first_run.report, expected)


def test_job_report_scans_base_once_and_keeps_edge_case_rows(
    spark, tmp_path, corrections
):
    sales = [
        make_sale_row(1),
        make_sale_row(1),
        make_sale_row(2),
        make_sale_row(3, category="", order_id=None),
        make_sale_row(4, category="Toys", quantity=None),
    ]
    updates = [
        *[make_update_row(1, 1, 1, category="Games")] * 2,
        make_update_row(2, 1, 4, quantity=2),
        make_update_row(3, 1, 5, country="CA", order_id=None, quantity=None),
        make_update_row(4, 1, None),
    ]
    report = run_retail_job(
        table(spark, "retail_items", sales), corrections(*updates), str(tmp_path)
    ).report
    expected = [
        ("loaded", "US", "Books", 1, 2, 120.0, 1),
        ("loaded", "US", None, 0, 1, 60.0, 2),
        ("loaded", "US", "Toys", 1, None, None, 3),
        ("merged", "US", "Books", 1, 3, 180.0, 1),
        ("merged", "US", "Games", 1, 1, 60.0, 2),
        ("merged", "US", None, 0, 1, 60.0, 2),
        ("merged", "CA", "Books", 0, None, None, 1),
    ]
    assert_same_rows(report, expected)
    (plan_nodes,) = get_plan_nodes_above_scans(report, "tallyworks_buckets")
    join_index = next(i for i, node in enumerate(plan_nodes) if "Join" in node)
    assert not any(
        node.startswith(("Sort", "Exchange")) for node in plan_nodes[:join_index]
    )


def test_hash_join_uses_more_partitions_than_buckets_when_many_keys_change(
    items, corrections, monkeypatch
):
    monkeypatch.setattr(layers, "HASHED_KEYS_PER_TASK", 2)
    silver.merge(
        items,
        corrections(*(make_update_row(n, 1, n, quantity=2) for n in range(3, 23))),
    )
    both_versions_df = items.read_both(0, 1, "old", "new")
    (plan_nodes,) = get_plan_nodes_above_scans(both_versions_df, "tallyworks_buckets")
    assert any(
        re.match(r"Exchange hashpartitioning\(item_id#\w+, 10\)", node)
        for node in plan_nodes
    )
    assert_same_rows(both_versions_df.filter("new").drop("old", "new"), items.read(1))


def test_gold_refresh_reflects_full_overwrite(spark, tmp_path, items):
    daily_revenue = gold.DailyRevenueTable(items, str(tmp_path / "gold"))
    daily_revenue.refresh()
    silver.load(items, table(spark, "retail_items", [make_sale_row(9, ts=at(20))]))
    daily_revenue.refresh()
    assert collect_rows(daily_revenue.read()) == [
        (at(20).date(), "US", "Books", 1, 1, 60.0)
    ]


def test_out_of_order_batch_is_rejected_or_quarantined(
    spark, tmp_path, items, corrections
):
    first, late, third, fourth = (
        make_update_row(n, n, 1, quantity=n) for n in (1, 2, 3, 4)
    )
    silver.merge_batches(items, corrections(first, late))
    silver.roll_back_version(items, 2)
    silver.merge_batches(items, corrections(third))
    all_batches = corrections(first, late, third, fourth)
    with pytest.raises(OutOfOrderBatchError, match=r"\[2\]"):
        silver.merge_batches(items, all_batches)
    assert read_quantities(items)[1] == 3

    silver.merge_batches(items, all_batches, str(tmp_path / "quarantine"))
    assert read_quantities(items)[1] == 4
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(*all_batches.columns)
    ) == [late]


def test_rollback_is_idempotent_but_fails_after_later_merges(items, corrections):
    silver.merge(items, corrections(make_update_row(1, 1, 1, quantity=2)))
    assert [silver.roll_back_version(items, 1).version for _ in range(2)] == [2, 2]
    assert read_quantities(items)[1] == 1
    silver.merge(items, corrections(make_update_row(2, 1, 1, quantity=3)))
    with pytest.raises(VersionSupersededError):
        silver.roll_back_version(items, 1)


def test_catalog_view_tracks_merges_by_path_and_recovers_after_crash(
    spark, items, corrections, monkeypatch
):
    def crash(*_args):
        raise InterruptedError

    items.register(TableName("shop", "named"))
    batches = [
        make_update_row(1, 1, 1, quantity=7),
        make_update_row(2, 2, 1, quantity=9),
    ]
    silver.merge_batches(
        silver.get_silver_table(spark, items.path), corrections(batches[0])
    )
    assert_same_rows(spark.table("shop.named"), items.read(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableName, "define_view", crash)
        silver.merge(items, corrections(batches[1]), batch_no=2)
    assert (
        silver.merge_batches(
            silver.get_silver_table(spark, items.path), corrections(*batches)
        )
        == []
    )
    assert_same_rows(spark.table("shop.named"), items.read(2))


def test_merge_does_not_reclaim_catalog_name_reassigned_to_another_table(
    spark, tmp_path, items, corrections
):
    items.register(TableName("shop", "moved"))
    new_table = silver.get_silver_table(spark, str(tmp_path / "it's new"), items.name)
    silver.load(new_table, table(spark, "retail_items", [make_sale_row(77)]))
    silver.merge(
        silver.get_silver_table(spark, items.path),
        corrections(make_update_row(1, 1, 1)),
    )
    assert collect_rows(spark.table("shop.moved").select("item_id")) == [(77,)]


def test_table_is_readable_without_catalog_entry(spark, tmp_path):
    items = silver.get_silver_table(spark, str(tmp_path / "it's 100% new"))
    silver.load(items, table(spark, "retail_items", SALES))
    rows_before = collect_rows(items.read())
    items.leave_catalog()
    assert_same_rows(items.read(), rows_before)
    assert len(rows_before) == 4


def test_bucketed_base_is_not_shuffled_and_refresh_prunes_partitions(
    spark, tmp_path, corrections, monkeypatch
):
    def capture_arg(func, arg_index):
        return lambda *args, **kwargs: captured_dfs.append(args[arg_index]) or func(
            *args, **kwargs
        )

    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 40_000)
    items = silver.get_silver_table(
        spark, str(tmp_path / "silver"), TableName("shop", "large")
    )
    captured_dfs = []
    silver.load(
        items,
        table(
            spark,
            "retail_items",
            [make_sale_row(n, ts=at(1 + n % 3)) for n in range(1500)],
        ),
    )
    daily_revenue = gold.DailyRevenueTable(items, str(tmp_path / "gold"))
    daily_revenue.refresh()
    assert 1 < items.describe().folders[0].buckets < 8

    monkeypatch.setattr(LayerStore, "store", capture_arg(LayerStore.store, 1))
    monkeypatch.setattr(gold, "rewrite_days", capture_arg(gold.rewrite_days, 0))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        silver.merge_batches(
            items,
            corrections(
                make_update_row(1, 1, 3, quantity=2), make_update_row(2, 2, 9000)
            ),
        )
        daily_revenue.refresh()
        dfs = [items.read(), spark.table("shop.large"), *captured_dfs]
        for (plan_nodes,) in (
            get_plan_nodes_above_scans(df, "tallyworks_buckets") for df in dfs
        ):
            join_index = next(i for i, node in enumerate(plan_nodes) if "Join" in node)
            assert "Bucketed: true" in plan_nodes[0] and not any(
                "Exchange" in node for node in plan_nodes[:join_index]
            )
    assert len(dfs) == 5 and re.search(
        r"PartitionFilters: \[[^]]*ds#\d+ = 2025-03-01", plan_nodes[0]
    )
    assert_up_to_date(daily_revenue, items)
