"""Parquet directories bucketed by key, so a join on that key only shuffles the other side.

Spark keeps bucketing metadata only in its catalog, so each directory is registered as an external table and
re-registered in any session where it is missing. Only the data files need to be durable.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.sources.catalog import TableName, quoted, sql_string_literal
from tallyworks.sources.files import Location
from tallyworks.sources.scratch import scratch_root

BUCKET_BYTES = 256 * 1024 * 1024
_DATABASE = "tallyworks_buckets"


def estimate_bucket_count(rows: DataFrame) -> int:
    """Derive a bucket count from the optimizer's size estimate, capped at the number of shuffle partitions."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(math.ceil(estimated_bytes / BUCKET_BYTES), shuffle_partitions))


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet directory bucketed and sorted by `keys`, with one file per bucket in each `partition_by` partition."""

    location: Location
    keys: Sequence[str]
    buckets: int
    partition_by: Sequence[str] = ()

    @property
    def name(self) -> TableName:
        """The catalog table name, derived from a hash of the location."""
        return TableName(
            _DATABASE,
            f"at_{hashlib.sha256(self.location.qualified().encode()).hexdigest()[:32]}",
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per bucket, as required by `write`."""
        return rows.repartition(self.buckets, *self.keys)

    def write(self, df: DataFrame) -> None:
        """Write a DataFrame repartitioned by `arranged` to the directory, which must be new."""
        self._create_database()
        writer = (
            df.write.partitionBy(*self.partition_by)
            .bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        writer.saveAsTable(str(self.name), "parquet", path=self.location.qualified())

    def declare(self, schema: StructType) -> TableName:
        """Register the external table and its partitions in the catalog if missing, and return the table name."""
        spark, name = self.location.spark, self.name
        if not spark.catalog.tableExists(str(name)):
            self._create_database()
            keys_sql, partitions_sql = (
                ", ".join(map(quoted, columns))
                for columns in (self.keys, self.partition_by)
            )
            partition_clause = (
                f"PARTITIONED BY ({partitions_sql})" if partitions_sql else ""
            )
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}
                CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.buckets} BUCKETS
                LOCATION {sql_string_literal(self.location.qualified())}"""
            )
        # Always check, since a session may have stopped between creating the table and recovering its partitions.
        if self.partition_by and not spark.sql(f"SHOW PARTITIONS {name}").collect():
            spark.catalog.recoverPartitions(str(name))
        return name

    def forget(self) -> None:
        """Drop the external table from the catalog without deleting its data files."""
        self.location.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _create_database(self) -> None:
        spark = self.location.spark
        self.name.create_database(spark, (scratch_root(spark) / _DATABASE).qualified())
