"""Deterministic train/test splits and cross-validation folds.

`randomSplit` samples by row position, so its result depends on partitioning and can leak rows between
splits after a retry. These assignments depend only on a row's key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallyworks.functions.numbers import deterministic_rand

TRAIN = "train"
TEST = "test"


def split_at_random(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    train_share: float = 0.8,
    folds: int = 3,
) -> DataFrame:
    """Add `split` and, for training rows, `fold`, both derived from a seeded hash of `id_cols`."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    random_value = deterministic_rand(seed, *map(col, id_cols))
    return _assign_split_and_fold(
        df,
        random_value < train_share,
        xxhash64(lit("fold"), lit(seed), *id_cols),
        folds,
    )


def split_by_key(
    df: DataFrame, key: str, train_tenths: int = 8, folds: int = 3
) -> DataFrame:
    """Add `split` from an integer key modulo 10 and `fold` from the key modulo `folds`, reproducible in any tool."""
    return _assign_split_and_fold(
        df, pmod(key, lit(10)) < train_tenths, col(key), folds
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)


def _assign_split_and_fold(
    df: DataFrame, is_training: Column, fold_key: Column, folds: int
) -> DataFrame:
    if folds < 1:
        raise ValueError("folds must be at least 1")
    return df.withColumns(
        {
            "split": when(is_training, TRAIN).otherwise(TEST),
            "fold": when(is_training, pmod(fold_key, lit(folds)).cast("int")),
        }
    )
