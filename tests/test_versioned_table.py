import random

import pytest
from pyspark.sql.functions import lit

from tallyworks.errors import MergeKeyConflictError, VersionNotFoundError
from tallyworks.sources import versioned
from tallyworks.sources.catalog import TableName
from tallyworks.sources.tables import literal_table
from tallyworks.sources.layers import Bucketed
from tallyworks.sources.versioned import VersionedTable
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "key int, value int")


@pytest.fixture
def table(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path / "a table"), ["key"])
    table.overwrite(pairs((1, 5), (2, 3), (None, 0)))
    return table


def test_merge_upserts_full_rows_and_reports_counts(table, pairs):
    commit = table.merge(pairs((2, None), (None, 7), (9, 1)))
    assert_same_rows(table.read(), [(1, 5), (2, None), (None, 7), (9, 1)])
    assert (commit.row_count, commit.rows_inserted, commit.rows_updated) == (4, 1, 2)


def test_merge_keeps_latest_source_row_per_key(spark, table):
    source_df = literal_table(
        spark, [(1, 10, 2), (1, 20, 1), (2, 30, None)], "key int, value int, serial int"
    )
    table.merge(source_df, order=["serial"])
    assert_same_rows(table.read(), [(1, 10), (2, 30), (None, 0)])


def test_rejected_or_failed_write_leaves_table_unchanged(spark, table, pairs):
    with pytest.raises(MergeKeyConflictError):
        table.merge(pairs((1, 6), (1, 7)))
    with pytest.raises(ValueError, match="cannot merge"):
        table.merge(pairs((1, 6)).withColumn("value", lit("text")))
    failing_df = spark.range(9).selectExpr(
        "int(id) AS key", "if(id = 8, raise_error('broken input'), 1) AS value"
    )
    with pytest.raises(Exception, match="broken input"):
        table.overwrite(failing_df)
    assert collect_rows(table.history().select("version", "operation")) == [
        (0, "WRITE")
    ]
    table.merge(pairs((2, 4)))
    assert_same_rows(table.read(), [(1, 5), (2, 4), (None, 0)])


@pytest.mark.parametrize("version", [-1, 1])
def test_read_raises_on_missing_version(table, version):
    with pytest.raises(VersionNotFoundError):
        table.read(version)


def test_new_versions_are_visible_to_other_instances(spark, table, pairs):
    other_table = VersionedTable(spark, table.path, ["key"])
    snapshot_df = other_table.read()
    table.put(pairs((1, 6)), batch_no=4)
    assert (list(other_table.versions()), other_table.last_batch_no()) == ([0, 1], 4)
    assert_same_rows(snapshot_df, [(1, 5), (2, 3), (None, 0)])


def test_catalog_table_tracks_latest_version(spark, table, pairs):
    table.name = TableName("versioned_tests", "pairs", catalog="spark_catalog")
    table.register(table.name)
    table.register(table.name)
    for write in (
        lambda: table.merge(pairs((1, 6), (3, 3))),
        lambda: table.put(pairs((3, 4), (None, 1))),
    ):
        write()
        assert_same_rows(spark.table("versioned_tests.pairs"), table.read())
    table.restore(0)
    assert_same_rows(spark.table("versioned_tests.pairs"), table.read(0))
    assert collect_rows(table.history().select("operation", "restored_from"))[-1] == (
        "RESTORE",
        0,
    )


@pytest.mark.parametrize("layout", [None, Bucketed(partition_by="value")])
def test_all_versions_remain_readable_after_compaction_and_restore(
    spark, tmp_path, pairs, monkeypatch, layout
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    rng = random.Random(6)
    table = VersionedTable(spark, str(tmp_path), ["key"], layout=layout)
    snapshots = [dict.fromkeys(range(80), 0)]
    table.overwrite(pairs(*snapshots[0].items()))
    for batch_size in [3, 0, 4, 3, 2, None, 9, 30, 5]:
        if batch_size is None:
            table.restore(3)
            snapshots.append(snapshots[3])
        else:
            changes = {
                key: rng.randrange(2) for key in rng.sample(range(70, 100), batch_size)
            }
            table.merge(pairs(*changes.items()))
            snapshots.append(snapshots[-1] | changes)

    commits = [table.describe(version) for version in table.versions()]
    assert max(len(commit.folders) for commit in commits) == 3
    assert commits[4].folders[0] == commits[0].folders[0] != commits[-1].folders[0]
    for commit, snapshot in zip(commits, snapshots, strict=True):
        assert_same_rows(table.read(commit.version), snapshot.items())
        assert commit.row_count == len(snapshot)
    for old, new in [(0, 5), (5, 6), (2, 2), (3, 9)]:
        comparison_rows = [
            (key, snapshots[old].get(key), snapshots[new].get(key))
            for key in range(100)
        ]
        changes = table.changes_between(old, new).selectExpr(
            "key", "old.value AS old", "new.value AS new"
        )
        assert_same_rows(changes, [row for row in comparison_rows if row[1] != row[2]])


@pytest.mark.parametrize("layout", [None, Bucketed()])
def test_read_both_returns_rows_of_each_version(spark, tmp_path, pairs, layout):
    table = VersionedTable(spark, str(tmp_path), ["key"], layout=layout)
    edge_case_key = 0 if layout else None
    table.overwrite(pairs((1, 5), (2, None), (edge_case_key, 3)))
    table.merge(pairs())
    table.merge(pairs((edge_case_key, None), (9, 1)))
    table.merge(pairs((edge_case_key, 3), (9, 2)))
    table.overwrite(pairs((1, 6)))
    for old, new in [(0, 1), (0, 2), (0, 3), (2, 3), (3, 0), (0, 4)]:
        combined_rows = collect_rows(table.read_both(old, new, "old", "new"))
        assert_same_rows(
            [(key, value) for key, value, in_old, _ in combined_rows if in_old],
            table.read(old),
        )
        assert_same_rows(
            [(key, value) for key, value, _, in_new in combined_rows if in_new],
            table.read(new),
        )


def test_compacting_small_deltas_does_not_rewrite_earlier_large_delta(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.overwrite(pairs(*((key, 0) for key in range(500))))
    large_folders = table.put(pairs(*((key, 1) for key in range(100)))).folders
    for key in range(98, 104):
        assert table.put(pairs((key, 2))).folders[:2] == large_folders
    assert len(table.describe().folders) <= 4
    assert_same_rows(table.read().groupBy("value").count(), [(0, 396), (1, 98), (2, 6)])


def test_bucketed_table_rejects_null_keys(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ["key"], layout=Bucketed())
    table.overwrite(pairs((1, 1)))
    for write in (table.overwrite, table.merge, table.put):
        with pytest.raises(MergeKeyConflictError, match="null"):
            write(pairs((2, 2), (None, 3)))
    assert collect_rows(table.read()) == [(1, 1)]
