"""Merge-on-read storage for versioned tables: a base layer plus delta layers of changed rows.

Each layer is an immutable Parquet directory with at most one row per key. The current row for a key comes from
the latest layer that contains it, so a read is an anti join followed by a union.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from tallyworks.errors import MergeKeyConflictError
from tallyworks.operators.joins import null_safe_join
from tallyworks.sources.bucketed import BucketedFolder, estimate_bucket_count
from tallyworks.sources.catalog import quoted
from tallyworks.sources.files import Location, unique_name

WRITTEN_IN = "_written_in"
_ATTEMPT = "_attempt"
# A hash join's hash table cannot spill to disk, so changed keys beyond this limit are spread across more tasks.
HASHED_KEYS_PER_TASK = 1_000_000


class LayerMetadata(NamedTuple):
    """Metadata for one layer. `buckets` is 0 for unbucketed Parquet."""

    written_in: int
    name: str
    rows: int
    buckets: int = 0


@dataclass(frozen=True)
class Bucketed:
    """Storage layout for a large table with non-null keys.

    The base layer is bucketed by key, so reads and merges avoid shuffling it. Set `partition_by` to a
    low-cardinality column to enable partition pruning on the base layer.
    """

    partition_by: str | None = None


@dataclass(frozen=True)
class LayerStore:
    """Reads and writes layers with the given schema under the `data` directory."""

    data: Location
    keys: Sequence[str]
    schema: StructType
    layout: Bucketed | None

    def store(
        self, rows: DataFrame, version: int, is_base: bool = False
    ) -> LayerMetadata:
        """Write a new layer and return its metadata."""
        num_buckets = estimate_bucket_count(rows) if is_base and self.layout else 0
        layer = LayerMetadata(
            version,
            f"{WRITTEN_IN}={version}/{_ATTEMPT}={unique_name('write')}",
            0,
            num_buckets,
        )
        observation = Observation()
        metrics = count("*").alias("rows"), expr(
            f"COUNT({', '.join(map(quoted, self.keys))})"
        ).alias("keyed")
        if num_buckets:
            target = self.bucketed(layer)
            target.write(target.arranged(rows).observe(observation, *metrics))
        else:
            sorted_df = (
                rows.sortWithinPartitions(*self._partition_by)
                if self._partition_by
                else rows
            )
            sorted_df.observe(observation, *metrics).write.parquet(
                (self.data / layer.name).path
            )
        if self.layout and observation.get["keyed"] < observation.get["rows"]:
            raise MergeKeyConflictError(
                f"a bucketed table takes no rows with null in {self.keys}"
            )
        return layer._replace(rows=observation.get["rows"])

    def bucketed(self, layer: LayerMetadata) -> BucketedFolder:
        return BucketedFolder(
            self.data / layer.name, self.keys, layer.buckets, self._partition_by
        )

    def scan(self, folders: Iterable[LayerMetadata]) -> DataFrame:
        """Read all rows of the given layers, with a `WRITTEN_IN` column holding the version that wrote each."""
        spark = self.data.spark
        scans = []
        unbucketed_paths = []
        for layer in sorted(folders):
            if layer.buckets:
                bucketed_df = spark.table(
                    str(self.bucketed(layer).declare(self.schema))
                )
                scans.append(
                    bucketed_df.withColumn(
                        WRITTEN_IN, lit(layer.written_in).cast("bigint")
                    )
                )
            else:
                unbucketed_paths.append((self.data / layer.name).path)
        if unbucketed_paths:
            reader = spark.read.schema(
                StructType([*self.schema]).add(WRITTEN_IN, "long")
            )
            scans.append(
                reader.option("basePath", self.data.path).parquet(*unbucketed_paths)
            )
        return reduce(
            DataFrame.union,
            (scan.select(*self.schema.names, WRITTEN_IN) for scan in scans),
        )

    def rows(self, folders: Sequence[LayerMetadata]) -> DataFrame:
        """Return the latest row for each key. The first layer is anti-joined against only the keys of the others."""
        base, *deltas = folders
        if not deltas:
            return self.scan([base]).drop(WRITTEN_IN)
        delta_keys_df = self.scan(deltas).select(*self.keys)
        unchanged_df = self.join(
            self._base_for(base, estimate_bucket_count(delta_keys_df)),
            delta_keys_df,
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(deltas)).select(*self.schema.names)

    def with_stored(
        self,
        rows: DataFrame,
        folders: Sequence[LayerMetadata],
        columns: Sequence[str],
        name: str,
    ) -> DataFrame:
        """Add a struct of each key's stored `columns`, or null for new keys. Reads only the keys and those columns."""
        base, *deltas = folders
        num_tasks = max(estimate_bucket_count(rows), base.buckets)
        stored_row = struct(WRITTEN_IN, *columns)
        base_df = self._base_for(base, num_tasks).select(
            *self.keys, stored_row.alias(name)
        )
        joined_df = self.join(
            rows.repartition(num_tasks, *self.keys) if base.buckets else rows,
            base_df,
            "left",
        )
        if not deltas:
            return joined_df
        joined_df = self.join(
            joined_df,
            self._newest(deltas).select(*self.keys, stored_row.alias("_changed")),
            "left",
        )
        return joined_df.withColumn(name, coalesce("_changed", name)).drop("_changed")

    def with_unchanged(
        self, rows: DataFrame, folders: Sequence[LayerMetadata], name: str
    ) -> DataFrame:
        """Flag the rows of a bucketed base whose key is in no delta layer. Uses a hash join to avoid a sort."""
        base, *deltas = folders
        num_tasks = math.ceil(
            sum(layer.rows for layer in deltas) / HASHED_KEYS_PER_TASK
        )
        delta_df = (
            self._newest(deltas).select(*self.keys, WRITTEN_IN).hint("shuffle_hash")
        )
        joined_df = self.join(
            (
                rows.repartition(num_tasks, *self.keys)
                if base.buckets < num_tasks
                else rows
            ),
            delta_df,
            "left",
        )
        return joined_df.select(*rows.columns, isnull(WRITTEN_IN).alias(name))

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on the keys. Bucketed joins require plain equality, and only unbucketed tables allow null keys."""
        return (
            left.join(right, list(self.keys), how)
            if self.layout
            else null_safe_join(left, right, self.keys, how)
        )

    def rows_sql(self, folders: Sequence[LayerMetadata]) -> str:
        """Return the SQL equivalent of `rows`, since a catalog can only store a view as SQL text."""
        columns = ", ".join(map(quoted, self.schema.names))
        keys = [quoted(key) for key in self.keys]
        base, *deltas = (
            f"SELECT *, {layer.written_in} AS {WRITTEN_IN} FROM {self._source_sql(layer)}"
            for layer in folders
        )
        if not deltas:
            return f"SELECT {columns} FROM ({base})"
        equality_op = "=" if self.layout else "<=>"
        return f"""
            WITH base AS ({base}), changes AS ({" UNION ALL ".join(deltas)})
            SELECT {columns} FROM base
            LEFT ANTI JOIN changes ON {" AND ".join(f"base.{key} {equality_op} changes.{key}" for key in keys)}
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, ROW_NUMBER() OVER (PARTITION BY {", ".join(keys)} ORDER BY {WRITTEN_IN} DESC) AS _age
                FROM changes
            ) WHERE _age = 1"""

    @property
    def _partition_by(self) -> list[str]:
        return (
            [self.layout.partition_by]
            if self.layout and self.layout.partition_by
            else []
        )

    def _source_sql(self, layer: LayerMetadata) -> str:
        if layer.buckets:
            return str(self.bucketed(layer).declare(self.schema))
        return f"parquet.{quoted((self.data / layer.name).qualified())}"

    def _base_for(self, base: LayerMetadata, num_tasks: int) -> DataFrame:
        """Read the base layer for a join, repartitioning it if too few buckets would limit parallelism."""
        base_df = self.scan([base])
        return (
            base_df.repartition(num_tasks, *self.keys)
            if 0 < base.buckets < num_tasks
            else base_df
        )

    def _newest(self, folders: Sequence[LayerMetadata]) -> DataFrame:
        delta_df = self.scan(folders)
        if len(folders) == 1:
            return delta_df
        # Window partitions stay small because each key has at most one row per layer.
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(WRITTEN_IN))
        )
        return delta_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
