"""Join strategies for skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyworks.sources.catalog import quoted

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 2_000_000
# Salt at most this many of the most frequent keys. Any other key accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as `groupBy` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes from its JSON-serialized rows."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a lookup table, broadcasting it if it is small enough and using `salted_join` otherwise."""
    if estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a shuffle join that salts skewed keys and replicates their lookup rows to every salt bucket.

    The salt is a hash of the fact row, excluding map columns, so it is deterministic across task retries.
    Identical rows share a bucket and are left to Spark's adaptive skew handling.
    """
    bucket_counts_df = facts.groupBy(*keys).agg(
        ceil(count("*") / rows_per_slice).alias("_slices")
    )
    skewed_keys_df = broadcast(
        bucket_counts_df.filter("_slices > 1")
        .orderBy(desc("_slices"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    num_buckets = coalesce("_slices", lit(1))
    salt = pmod(
        xxhash64(
            *(quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype)
        ),
        num_buckets,
    )
    salted_df = (
        null_safe_join(facts, skewed_keys_df, keys, "left")
        .withColumn("_slice", salt)
        .drop("_slices")
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = null_safe_join(lookup, skewed_keys_df, keys, "left").select(
        *lookup.columns, all_salts.alias("_slice")
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_slice"], how).drop(
        "_slice"
    )
