import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.search import (
    PivotTable,
    pivot_distances,
    quantize,
    select_farthest_pivots,
    top_k,
)
from tallyworks.sources.tables import literal_table
from tests.support import INF, NAN, assert_same_rows, get_query_plan


def vectors(spark, rows):
    return literal_table(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        dot_products = {
            key: sum(a * b for a, b in zip(query, vector, strict=False))
            for key, vector in candidates.items()
        }
        scores = {
            key: max(-(2**63), min(score, 2**63 - 1))
            for key, score in dot_products.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return rows


def test_top_k_matches_brute_force_across_blocks_with_ties_and_skew(spark):
    random_vectors = np.random.default_rng(0).integers(-3, 4, (300, 5)).tolist()
    rows = {
        key - 20: [2, 2, 0, 0, 1] if key % 3 == 0 else vector
        for key, vector in enumerate(random_vectors)
    }
    queries = {key: vector for key, vector in rows.items() if key % 4 == 0}
    result = top_k(
        vectors(spark, queries.items()),
        vectors(spark, rows.items()),
        7,
        pivots=6,
        block_rows=50,
    )
    assert_same_rows(result, brute_force_top_k(queries, rows, 7))
    assert not any(
        node in get_query_plan(result)
        for node in ("Cartesian", "NestedLoop", "BroadcastExchange")
    )


def test_many_cells_use_one_shuffle_per_side_with_bounded_partitions(spark):
    rows = dict(enumerate(np.random.default_rng(2).integers(-9, 10, (120, 4)).tolist()))
    df = vectors(spark, rows.items())
    result = top_k(df, df, 3, pivots=4, block_rows=8)
    partition_counts = [
        int(count)
        for count in re.findall(r"\(cell#\d+\)?, (\d+)\)", get_query_plan(result))
    ]
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    assert len(partition_counts) == 2 and max(partition_counts) <= max_partitions
    assert_same_rows(result, brute_force_top_k(rows, rows, 3))


@pytest.mark.parametrize("size", [100, 10**6, 10**9])
def test_pivot_table_prunes_most_candidates_and_stays_exact(size):
    points = np.random.default_rng(1).integers(-size, size, (4000, 3))
    distances = pivot_distances(points, select_farthest_pivots(points[:500], 16))
    pivot_table = PivotTable(np.arange(4000), points, distances, 2.0 * size)
    for query_id in range(10):
        ids, scores = pivot_table.search(
            query_id, points[query_id], distances[query_id], 5
        )
        expected = brute_force_top_k(
            {query_id: points[query_id].tolist()}, dict(enumerate(points.tolist())), 5
        )
        assert list(zip(ids, scores, strict=True)) == [row[2:] for row in expected]
    assert pivot_table.scored < 0.1 * 10 * 4000


def test_top_k_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [3],
        4: [0, 1, 9],
        5: [2**62, -(2**62)],
        6: [-(2**63), 5],
        7: [1, 2],
    }
    edge_cases = [(None, [9, 9]), (8, None), (9, [1, None]), (1, [1, 2]), (3, [4])]
    df = vectors(spark, [*valid_vectors.items(), *edge_cases]).withColumns(
        {name: lit(0) for name in ("id", "score", "cell")}
    )
    assert_same_rows(
        top_k(df, df, 20), brute_force_top_k(valid_vectors, valid_vectors, 20)
    )


def test_top_k_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    rows = [([0.5, -0.001, 0.0],), ([],), (None,), ([1.0, None],), ([NAN],), ([-INF],)]
    result = literal_table(spark, rows, "v array<float>").select(quantize("v", 64))
    assert [row[0] for row in result.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
