import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from tallyworks.operators.joins import lookup_join, salted_join
from tallyworks.operators.moments import compute_group_moments, merge_moments
from tallyworks.operators.placement import split_large_groups
from tallyworks.operators.profiling import correlate_columns
from tallyworks.operators.ranking import (
    descending_rank,
    add_row_numbers,
    distributed_dense_rank,
)
from tallyworks.operators.rules import (
    Rule,
    get_invalid_rows,
    fill_defaults,
    count_violations,
)
from tallyworks.operators.splits import split_at_random, split_by_key
from tallyworks.operators.upsert import latest_per_key
from tallyworks.sources.tables import literal_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_setting,
)

FACT_ROWS = [
    (row_id, ["hot", "hot", None, "rare", "unlisted"][row_id % 5])
    for row_id in range(300)
]
LABELS = {"hot": 1, None: 2, "rare": 3, "unused": 4}


@pytest.fixture
def facts(spark):
    return literal_table(spark, FACT_ROWS, "id int, key string")


@pytest.fixture
def lookup(spark):
    return literal_table(spark, LABELS.items(), "key string, label int")


@pytest.mark.parametrize(("max_bytes", "is_shuffled"), [(10_000, False), (10, True)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, facts, lookup, max_bytes, is_shuffled
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = lookup_join(facts, lookup, ["key"], max_broadcast_bytes=max_bytes)
        assert ("SortMergeJoin" in get_query_plan(joined_df)) == is_shuffled
        assert_same_rows(
            joined_df, [(row_id, key, LABELS.get(key)) for row_id, key in FACT_ROWS]
        )


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, lookup):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        rows = collect_rows(
            salted_join(facts, lookup, ["key"], rows_per_slice=7).select(
                "*", spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:3] for row in rows],
        [(row_id, key, LABELS.get(key)) for row_id, key in FACT_ROWS],
    )
    assert (
        max(
            Counter(
                partition_id for _, key, _, partition_id in rows if key == "hot"
            ).values()
        )
        < 60
    )


@pytest.mark.parametrize(
    ("large_rows", "max_listed", "large_keys"),
    [
        (120, 5, set()),
        (100, 5, {"hot"}),
        (50, 5, {"hot", None, "rare", "unlisted"}),
        (100, 0, {"hot", None, "rare", "unlisted"}),
    ],
)
def test_split_large_groups_assigns_each_row_to_exactly_one_output(
    facts, large_rows, max_listed, large_keys
):
    small_groups_df, large_groups_df = split_large_groups(
        facts, "key", large_rows, max_listed
    )
    assert_same_rows(
        small_groups_df, [row for row in FACT_ROWS if row[1] not in large_keys]
    )
    assert_same_rows(
        [] if large_groups_df is None else large_groups_df,
        [row for row in FACT_ROWS if row[1] in large_keys],
    )


@pytest.mark.parametrize("band_width", [0.3, 5, 1000])
def test_distributed_dense_rank_matches_window_function(spark, band_width):
    rng = random.Random(3)
    values = [
        None,
        INF,
        -INF,
        1e300,
        0.0,
        *(rng.randrange(-400, 400) / 10 for _ in range(60)),
    ]
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), rng.choice(values))
        for row_id in range(600)
    ]
    df = literal_table(spark, rows, "id int, key string, x double")
    expected_df = df.withColumn("rank", descending_rank("x", ["key"]))
    assert_same_rows(
        distributed_dense_rank(df, "x", ["key"], "rank", band_width), expected_df
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = add_row_numbers(
            spark.range(5000), [desc(col("id") % 3), asc("id")]
        )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted(range(5000), key=lambda n: (-(n % 3), n)), 1)
    )


def test_latest_per_key_keeps_latest_row_including_nulls(spark):
    rows = [
        ("old", "a", 1, 9),
        (None, "a", 2, 0),
        ("untimed", "a", None, 99),
        ("only", None, None, None),
    ]
    df = literal_table(spark, rows, "value string, key string, day int, serial int")
    assert_same_rows(latest_per_key(df, ["key"], ["day", "serial"]), [rows[1], rows[3]])


def test_random_split_depends_only_on_key_and_seed(spark):
    def collect_split(df, seed=5):
        return sorted(
            collect_rows(split_at_random(df, ["id"], seed, train_share=0.6, folds=4))
        )

    df = spark.range(20_000)
    assert (
        collect_split(df)
        == collect_split(df.repartition(3).sortWithinPartitions(desc("id")))
        != collect_split(df, seed=6)
    )
    sizes = Counter((split, fold) for _, split, fold in collect_split(df))
    assert sizes == pytest.approx(
        {("test", None): 8000, **{("train", fold): 3000 for fold in range(4)}}, abs=200
    )


def test_split_by_key_uses_non_negative_modulo(spark):
    keys_df = literal_table(spark, [(-1,), (-4,), (7,), (8,)], "id bigint")
    expected = [
        (-1, "test", None),
        (-4, "train", 2),
        (7, "train", 1),
        (8, "test", None),
    ]
    assert collect_rows(split_by_key(keys_df, "id")) == expected


def test_moments_are_numerically_stable_with_large_mean(spark):
    values = np.random.default_rng(4).normal([1e9, 0, 0.1], [1, 1e-6, 0], (300, 3))
    df = literal_table(
        spark,
        [(n % 3, *row) for n, row in enumerate(values)],
        "g int, a double, b double, c double",
    )
    merged = merge_moments(
        compute_group_moments(df, ["a", "b", "c"], col("g")).values()
    )
    assert merged.count == 300
    assert merged.mean == pytest.approx(values.mean(axis=0), rel=1e-12)
    assert merged.covariance[:2, :2] == pytest.approx(
        np.cov(values[:, :2].T, bias=True), rel=1e-6, abs=0
    )
    assert not merged.covariance[2].any()


def test_correlate_columns_excludes_non_finite_values_pairwise(spark):
    rows = [
        (1, 2, 0.1, None),
        (2, 4, 0.1, NAN),
        (3, 7, 0.1, INF),
        (NAN, 1, 5.0, None),
        (9, None, None, 1),
    ]
    df = literal_table(spark, rows, "a double, b double, c double, d double")
    correlations = {
        ("a", "b"): np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1],
        ("b", "c"): np.corrcoef([2, 4, 7, 1], [0.1, 0.1, 0.1, 5])[0, 1],
    }
    counts = dict(zip(combinations("abcd", 2), [3, 3, 1, 4, 0, 0], strict=True))
    assert_same_rows(
        correlate_columns(df, "dcba"),
        [(*pair, counts[pair], correlations.get(pair)) for pair in counts],
    )


@pytest.mark.parametrize(
    ("rule", "data_type", "passing", "failing"),
    [
        (Rule("fixed", fixed_value=True), "boolean", [True, None], [False]),
        (Rule("fixed", fixed_value=2), "double", [2.0], [2.5]),
        (
            Rule("allowlist", allowed_values=["a", "b"]),
            "string",
            ["a"],
            ["A", "", None],
        ),
        (Rule("allowlist", is_optional=True), "string", [None], ["a"]),
        (
            Rule("regex", regex_pattern="a|bc"),
            "string",
            ["a", "bc"],
            ["abc", "a\n", None],
        ),
        (Rule("range", min_value=1), "double", [1.0, 1e9], [0.99, NAN, None]),
        (
            Rule("range", max_value=4, default_value=9),
            "string",
            ["4", "-1e3"],
            ["5", "four", None],
        ),
        (Rule("forbidden"), "string", [None], [""]),
        (Rule("unlimited"), "int", [0], [None]),
        (Rule("forbidden"), "array<string>", [None, [], [None]], [[None, "a"]]),
        (Rule("range", max_value=4), "array<int>", [[1, 4]], [[1, 5], [1, None], []]),
    ],
)
def test_rules_flag_and_count_invalid_values(spark, rule, data_type, passing, failing):
    values = passing + failing
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    assert_same_rows(
        get_invalid_rows(df, {"x": rule}), [(value, ["x"]) for value in failing]
    )
    assert collect_rows(count_violations(df, {"x": rule})) == [
        ("x", len(values), values.count(None), len(failing))
    ]


def test_fill_defaults_replaces_only_nulls(spark):
    df = literal_table(
        spark, [(None, None, [None, 2]), (0, "", None)], "a int, b string, c array<int>"
    )
    range_rule = Rule("range", default_value=1)
    filled_df = fill_defaults(
        df, {"a": range_rule, "b": Rule("fixed", fixed_value="x"), "c": range_rule}
    )
    assert collect_rows(filled_df) == [(1, "x", [1, 2]), (0, "", None)]


def test_unknown_rule_type_raises_value_error():
    with pytest.raises(ValueError, match="rule_type"):
        Rule("between")
