"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

What is written there outlives any executor, so a lost executor costs only its running tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import is_single_machine
from tallyworks.sources.catalog import TableName
from tallyworks.sources.files import Location, ManagedFolder, unique_name

_DATABASE = "tallyworks_scratch"


def scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch directory. If unset, only single-machine sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for data that must stay available to a returned DataFrame."""
    return (scratch_root(spark) / unique_name(prefix)).path


def scratch_table_name(spark: SparkSession, prefix: str) -> TableName:
    """Return a unique table name in the scratch database, which is separate from permanent tables."""
    name = TableName(_DATABASE, unique_name(prefix))
    name.create_database(spark, (scratch_root(spark) / _DATABASE).qualified())
    return name


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a scratch directory for use in a `with` block, which deletes it on exit."""
    return ManagedFolder(scratch_root(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, which snapshots the data and truncates the lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` across the actions in a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
