"""A keyed Parquet table with upserts, history, time travel and rollback, built on plain Spark writes.

    <path>/data/_written_in=<version>/_attempt=<unique name>/   immutable data layers
    <path>/history/<version>.json                               each version's layers and operation metadata
    <path>/names/<catalog name>                                 catalog names that track the latest version

A version consists of a base layer plus delta layers from later merges, so a merge writes only the changed rows.
The history entry is written last and commits the version, so a failed write is never visible to readers.
Concurrent writers are not supported.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyworks.errors import MergeKeyConflictError, VersionNotFoundError
from tallyworks.operators.upsert import latest_per_key
from tallyworks.sources.catalog import TableName
from tallyworks.sources.files import Location
from tallyworks.sources.layers import WRITTEN_IN, Bucketed, LayerMetadata, LayerStore

# Compact the latest layers once the number of delta layers exceeds this limit, to keep reads cheap.
MAX_CHANGE_FOLDERS = 12
# Compaction stops at a layer over this many times the total size of later layers, so large ones are rarely rewritten.
COMPACTION_RATIO = 2

_HISTORY_COLUMNS = (
    "version bigint, operation string, batch_no bigint, row_count bigint, rows_inserted bigint, "
    "rows_updated bigint, restored_from bigint, committed_at timestamp"
)


@dataclass(frozen=True)
class Version:
    """A history entry. The first item in `folders` is the base layer. Counts are None if they were not computed.

    `touched` lists the partition values affected by this version, including those that rows moved out of.
    """

    version: int
    operation: str
    schema: dict
    folders: list[LayerMetadata]
    batch_no: int | None = None
    last_batch_no: int | None = None
    row_count: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    restored_from: int | None = None
    committed_at: str | None = None
    touched: list[str | None] | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names


class VersionedTable:
    """A handle to the table stored at `path`, whose rows are uniquely identified by `keys`.

    A catalog `name` is saved with the table on the next write. It then tracks the latest version, regardless of
    which handle writes. All handles to a table must use the same `layout`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        name: TableName | None = None,
        layout: Bucketed | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.name = name
        self._layout = layout
        self._folder = Location(spark, path)
        self._history = self._folder / "history"
        self._names = self._folder / "names"
        self._versions_seen = 0

    def versions(self) -> range:
        """Return the committed versions. They are contiguous, so the history directory is listed only once."""
        count = self._versions_seen or self._history.count("[0-9]*.json")
        while self._entry(count).exists():
            count += 1
        self._versions_seen = count
        return range(count)

    def describe(self, version: int | None = None) -> Version:
        """Return the history entry for a version, defaulting to the latest."""
        versions = self._existing_versions()
        if version is not None and version not in versions:
            raise VersionNotFoundError(f"{self.path} has no version {version}")
        entry = json.loads(
            self._entry(versions[-1] if version is None else version).read_text()
        )
        return Version(
            **{
                **entry,
                "folders": [LayerMetadata(*layer) for layer in entry["folders"]],
            }
        )

    def history(self) -> DataFrame:
        """Return one row per committed version, oldest first."""
        self._existing_versions()
        return (
            self.spark.read.schema(_HISTORY_COLUMNS)
            .json(self._history.path)
            .orderBy("version")
        )

    def last_batch_no(self) -> int | None:
        """Return the last batch number included in the current version, assuming batches are applied in order."""
        return self.describe().last_batch_no if self.versions() else None

    def merged_batches(self) -> set[int]:
        """Return all batch numbers included in the current version."""
        entries = (
            self.history().select("operation", "batch_no", "restored_from").collect()
        )
        batches, version = set(), len(entries) - 1
        while version >= 0:
            operation, batch_no, restored_from = entries[version]
            batches.add(batch_no)
            version = {"WRITE": -1, "RESTORE": restored_from}.get(
                operation, version - 1
            )
        return batches - {None}

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version, defaulting to the latest. Later writes do not affect the result."""
        entry = self.describe(version)
        return self._layers(entry.schema).rows(entry.folders)

    def read_both(
        self, old_version: int, new_version: int, in_old_col: str, in_new_col: str
    ) -> DataFrame:
        """Read two versions, with boolean columns `in_old_col` and `in_new_col` marking which contain each row.

        If the old version is the bucketed base of the new one, that base is scanned only once.
        """
        old = self.describe(old_version)
        new = self.describe(new_version)
        base, *deltas = new.folders
        old_df = self.read(old_version).withColumn(in_old_col, lit(True))
        if old.folders == new.folders:
            return old_df.withColumn(in_new_col, lit(True))
        if old.folders == [base] and base.buckets:
            layer_store = self._layers(new.schema)
            old_df = layer_store.with_unchanged(old_df, new.folders, in_new_col)
            added_df = layer_store.rows(deltas)
        else:
            old_df = old_df.withColumn(in_new_col, lit(False))
            added_df = self.read(new_version)
        return old_df.unionByName(
            added_df.withColumns({in_old_col: lit(False), in_new_col: lit(True)})
        )

    def changes_between(self, old_version: int, new_version: int) -> DataFrame:
        """Return the changed keys with their rows as `old` and `new` structs, null where the key is absent."""
        old = self.describe(old_version)
        new = self.describe(new_version)
        layer_store = self._layers(new.schema)
        df = layer_store.scan({*old.folders, *new.folders})
        if old.folders[0] == new.folders[0]:
            differing_layers = set(old.folders) ^ set(new.folders)
            delta_df = (
                layer_store.scan(differing_layers) if differing_layers else df.limit(0)
            )
            df = layer_store.join(df, delta_df.select(*self.keys), "left_semi")

        def get_row_as_of(entry: Version) -> Column:
            is_in_version = col(WRITTEN_IN).isin(
                [layer.written_in for layer in entry.folders]
            )
            return max_by(struct(*new.columns), when(is_in_version, col(WRITTEN_IN)))

        comparison_df = df.groupBy(*self.keys).agg(
            get_row_as_of(old).alias("old"), get_row_as_of(new).alias("new")
        )
        return comparison_df.filter(~col("old").eqNullSafe(col("new")))

    def partitions_touched(
        self, old_version: int, new_version: int
    ) -> set[str | None] | None:
        """Return the partition values affected between a version and a later one, as strings, or None if unknown."""
        per_version = [
            self.describe(version).touched
            for version in range(old_version + 1, new_version + 1)
        ]
        return (
            None
            if None in per_version
            else {value for partitions in per_version for value in partitions}
        )

    def overwrite(self, rows: DataFrame, batch_no: int | None = None) -> Version:
        """Commit a version that contains exactly `rows`, which must have unique keys."""
        schema = rows.schema.jsonValue()
        base = self._layers(schema).store(rows, len(self.versions()), is_base=True)
        entry = Version(
            base.written_in, "WRITE", schema, [base], batch_no, last_batch_no=batch_no
        )
        return self._commit(
            replace(entry, row_count=base.rows, rows_inserted=base.rows, rows_updated=0)
        )

    def merge(
        self, source: DataFrame, order: Sequence[str] = (), batch_no: int | None = None
    ) -> Version:
        """Upsert `source` into the table by key and commit a new version.

        Source rows are deduplicated by key, keeping the row with the greatest `order` values. The `order` columns
        need not be in the table. Without `order`, duplicate keys raise `MergeKeyConflictError`. Matching reads
        only the table's keys and its partition column, if any.
        """
        current = self.describe()
        self._check_columns(source.drop(*set(order) - set(current.columns)), current)
        layer_store = self._layers(current.schema)
        partition_col = self._layout and self._layout.partition_by
        deduplicated_df = latest_per_key(
            source, self.keys, order or self.keys, _rivals=F.count("*") > 1
        )
        joined_df = layer_store.with_stored(
            deduplicated_df,
            current.folders,
            [partition_col] if partition_col else [],
            "_old",
        )

        observation = Observation()
        metrics = [
            count_if(isnull("_old")).alias("new"),
            count_if("_rivals").alias("contested"),
        ]
        if partition_col:
            new_partition, old_partition = (
                array(col(c).cast("string"))
                for c in (partition_col, f"_old.{partition_col}")
            )
            old_partition = when(isnotnull("_old"), old_partition)
            metrics.append(
                flatten(
                    array_union(collect_set(new_partition), collect_set(old_partition))
                ).alias("touched")
            )
        delta = layer_store.store(
            joined_df.observe(observation, *metrics).select(*current.columns),
            current.version + 1,
        )
        num_inserted = observation.get["new"]
        num_duplicate_keys = observation.get["contested"]
        if num_duplicate_keys and not order:
            raise MergeKeyConflictError(
                f"{num_duplicate_keys} values of {self.keys} come more than once in the merge source"
            )
        entry = replace(
            self._with_changes(current, delta, "MERGE", batch_no),
            row_count=(
                None if current.row_count is None else current.row_count + num_inserted
            ),
            rows_inserted=num_inserted,
            rows_updated=delta.rows - num_inserted,
            touched=observation.get.get("touched"),
        )
        return self._commit(entry)

    def put(self, rows: DataFrame, batch_no: int | None = None) -> Version:
        """Upsert rows known to have unique keys. Unlike `merge`, this skips the counts to avoid a table scan."""
        current = self.describe()
        self._check_columns(rows, current)
        delta = self._layers(current.schema).store(
            rows.select(*current.columns), current.version + 1
        )
        return self._commit(self._with_changes(current, delta, "PUT", batch_no))

    def restore(self, version: int) -> Version:
        """Roll back to an earlier version by committing it as a new version. No data is copied."""
        entry = replace(
            self.describe(version),
            version=len(self.versions()),
            operation="RESTORE",
            batch_no=None,
        )
        reverted_partitions = self.partitions_touched(version, entry.version - 1)
        touched = None if reverted_partitions is None else list(reverted_partitions)
        return self._commit(
            replace(
                entry,
                rows_inserted=0,
                rows_updated=0,
                restored_from=version,
                touched=touched,
            )
        )

    def register(self, name: TableName) -> None:
        """Register the table under a catalog name, replacing any existing binding. This is idempotent."""
        self.name = name
        self.refresh_names()

    def refresh_names(self) -> None:
        """Point the table's catalog views at the latest version, except those now owned by another table.

        This runs after every commit. It also repairs stale views if a write failed between commit and refresh.
        """
        self._remember_name()
        names = [
            TableName(**json.loads((self._names / file).read_text()))
            for file in self._names.names()
        ]
        if names and self.versions():
            entry = self.describe()
            owner = self._folder.qualified()
            for name in names:
                if name == self.name or name.view_owner(self.spark) in (None, owner):
                    name.define_view(
                        self.spark,
                        self._layers(entry.schema).rows_sql(entry.folders),
                        owner,
                    )

    def leave_catalog(self) -> None:
        """Drop the catalog entries for this handle's name and the bucketed layers. No files are modified."""
        if self.name:
            self.name.drop(self.spark)
        for base, schema in {
            entry.folders[0]: entry.schema
            for entry in map(self.describe, self.versions())
        }.items():
            if base.buckets:
                self._layers(schema).bucketed(base).forget()

    def _layers(self, schema: dict) -> LayerStore:
        return LayerStore(
            self._folder / "data", self.keys, StructType.fromJson(schema), self._layout
        )

    def _existing_versions(self) -> range:
        if versions := self.versions():
            return versions
        raise VersionNotFoundError(f"{self.path} has no versions")

    def _entry(self, version: int) -> Location:
        return self._history / f"{version:012d}.json"

    def _remember_name(self) -> None:
        if (
            self.name
            and not (file := self._names / quote(str(self.name), safe="")).exists()
        ):
            file.create_text(json.dumps(asdict(self.name)))

    def _commit(self, entry: Version) -> Version:
        entry = replace(
            entry,
            committed_at=dt.datetime.now(dt.UTC).isoformat(timespec="milliseconds"),
        )
        self._remember_name()
        self._entry(entry.version).create_text(json.dumps(asdict(entry)))
        self.refresh_names()
        return entry

    def _with_changes(
        self,
        current: Version,
        delta: LayerMetadata,
        operation: str,
        batch_no: int | None,
    ) -> Version:
        layers = [*current.folders, delta] if delta.rows else current.folders
        if len(layers) > 1 + MAX_CHANGE_FOLDERS:
            retained = layers[:-2]
            to_compact = layers[-2:]
            layer_store = self._layers(current.schema)
            while retained and retained[-1].rows <= COMPACTION_RATIO * sum(
                layer.rows for layer in to_compact
            ):
                to_compact.insert(0, retained.pop())
            layers = [
                *retained,
                layer_store.store(
                    layer_store.rows(to_compact), delta.written_in, is_base=not retained
                ),
            ]
        last_batch_no = current.last_batch_no if batch_no is None else batch_no
        return Version(
            delta.written_in, operation, current.schema, layers, batch_no, last_batch_no
        )

    @staticmethod
    def _check_columns(rows: DataFrame, current: Version) -> None:
        expected = StructType.fromJson(current.schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in expected
        }:
            raise ValueError(
                f"cannot merge {rows.schema.simpleString()} into {expected.simpleString()}"
            )
