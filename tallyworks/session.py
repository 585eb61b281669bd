"""Build a SparkSession with the configuration the jobs are tuned for.

All jobs also run on an externally created session in any time zone, and never stop the session they receive.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Above this many groups per task, sketches fall back to sort-based aggregation. The default is only 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset to inherit it from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks can access the local filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already explicitly configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
