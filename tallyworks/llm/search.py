"""Exact top-k inner product search with pivot-based pruning.

The distances from every vector to a set of pivots are precomputed. By the triangle inequality, the distance d
between two vectors is at least the largest difference between their distances to a pivot. Since
dot(q, x) = (|q|^2 + |x|^2 - d^2) / 2, that lower bound on d gives an upper bound on the score. Candidates are scored
in descending order of upper bound, stopping once the next bound is below the k-th best score.

Queries and candidates are hash-partitioned into blocks by id. A cell pairs one query block with one candidate
block, and each task searches its cells sequentially. This avoids broadcasting either side and distributes duplicate
vectors across all tasks.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyworks.operators.ranking import top_n_rows
from tallyworks.sources.scratch import materialize

PIVOT_SAMPLE_ROWS = 2048
_SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)
# Several times the relative rounding error of a stored distance. Bounds are widened by this so they always hold.
_ROUNDING_TOLERANCE = 1e-6


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component to floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component.
    """
    components = col(vector).cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates for each query by inner product, excluding self-matches.

    Both inputs need an integer key and an integer vector. The output has `query_id`, a one-based `rank`, the
    candidate key and `score`. Ties are broken by the smaller key, and a query with fewer than `k` candidates returns
    them all. Pivots are selected from a sample of PIVOT_SAMPLE_ROWS candidates and affect only performance.

    Rows with a null key, vector or component are dropped. Shorter or empty vectors are zero-padded. Rows are
    deduplicated by key, keeping the lexicographically smallest vector. Scores are clamped to the bigint range. The
    result is empty if either input is empty, and other columns are ignored.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be at least 1")
    queries, candidates = _prepare_vectors(queries, key, vector), _prepare_vectors(
        candidates, key, vector
    )
    size_aggs = count("*"), coalesce(F.max(size("vector")), lit(0))
    (num_queries, query_dim), (num_candidates, dim) = (
        df.agg(*size_aggs).first() for df in (queries, candidates)
    )
    dim = max(dim, query_dim, 1)
    sample = (
        candidates.orderBy(xxhash64("id"), "id")
        .limit(PIVOT_SAMPLE_ROWS)
        .toArrow()["vector"]
    )
    distances = _distances_to(
        select_farthest_pivots(_vectors_to_matrix(sample.combine_chunks(), dim), pivots)
    )

    num_candidate_blocks = max(1, math.ceil(num_candidates / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(
        math.ceil(num_queries / block_rows),
        math.ceil(parallelism / num_candidate_blocks),
    )
    num_cells = num_candidate_blocks * num_query_blocks
    # Cap the task count: the number of cells grows with the product of the input sizes and can overwhelm a stage.
    num_tasks = min(
        num_cells,
        max(
            parallelism,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    row_start = pmod(F.hash("id"), num_query_blocks) * num_candidate_blocks
    col_index = pmod(F.hash("id"), num_candidate_blocks)

    def group_by_cell(df: DataFrame, cell_ids: Column):
        replicated_df = df.withColumn("distances", distances).withColumn(
            "cell", explode(cell_ids)
        )
        return replicated_df.repartitionById(num_tasks, "cell").groupBy("cell")

    grouped_queries = group_by_cell(
        queries, sequence(row_start, row_start + num_candidate_blocks - 1)
    )
    grouped_candidates = group_by_cell(
        candidates, sequence(col_index, lit(num_cells - 1), lit(num_candidate_blocks))
    )
    scores_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda left, right: _search_cell(left, right, k, dim),
        "query_id bigint, id bigint, score bigint",
    )
    top_k_df = top_n_rows(scores_df, [desc("score"), col("id")], k, within=["query_id"])
    return top_k_df.select(
        "query_id", col("sort_position").alias("rank"), col("id").alias(key), "score"
    )


def select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select well-separated pivots by farthest-first traversal, starting from the origin."""
    points = np.vstack([np.zeros(sample.shape[1]), sample])
    pivot_indices = [0]
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < min(num_pivots, len(points)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
        pivot_indices.append(int(min_distances.argmax()))
    return points[pivot_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    ).astype(np.float32)


class PivotTable:
    """Index of a block of candidates and their pivot distances. `scored` counts the inner products computed."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        max_query_norm: float,
    ):
        self.ids = ids
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        self.vectors = vectors.astype(
            _select_exact_dtype(math.sqrt(self.squares.max()) * max_query_norm)
        )
        self.distances = np.ascontiguousarray(distances.T)
        self.farthest = distances.max(axis=1)
        self.scored = 0
        self._gaps = np.empty_like(self.distances)

    def ceilings(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score for the query."""
        diffs = np.abs(
            np.subtract(self.distances, distances[:, None], out=self._gaps),
            out=self._gaps,
        )
        min_distances = np.maximum(
            diffs.max(axis=0) - _ROUNDING_TOLERANCE * (self.farthest + distances.max()),
            0,
        )
        squared_norm_sums = self.squares + np.square(query, dtype=float).sum()
        return (
            squared_norm_sums * (1 + _ROUNDING_TOLERANCE)
            - np.square(min_distances, dtype=float)
        ) / 2

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores, highest score first. Candidates are scored in batches of doubling size."""
        upper_bounds = np.maximum(self.ceilings(query, distances), -(2.0**63))
        remaining = np.argsort(-upper_bounds)
        query = query.astype(self.vectors.dtype)
        ids = scores = np.empty(0, np.int64)
        threshold, batch_size = -math.inf, 4 * k
        while len(remaining) and upper_bounds[remaining[0]] >= threshold:
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            products = _as_bigint(self.vectors.take(batch, axis=0) @ query)
            is_eligible = (products >= threshold) & (self.ids[batch] != query_id)
            ids = np.append(ids, self.ids[batch[is_eligible]])
            scores = np.append(scores, products[is_eligible])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
            self.scored += len(batch)
            batch_size *= 2
        return ids, scores


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.select(
        col(key).cast("bigint"), col(vector).cast("array<bigint>")
    ).toDF("id", "vector")
    valid_df = typed_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _distances_to(pivots: np.ndarray) -> Column:
    @arrow_udf("array<float>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = pivot_distances(
            _vectors_to_matrix(vectors, pivots.shape[1]), pivots
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1, dtype=np.int32) * len(pivots),
            distances.ravel(),
        )

    return compute_distances("vector")


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int, dim: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _SCORE_SCHEMA.empty_table()
    query_ids, vectors, distances = _block_to_arrays(queries, dim)
    pivot_table = PivotTable(
        *_block_to_arrays(candidates, dim), np.linalg.norm(vectors, axis=1).max()
    )
    ids, scores = zip(
        *map(partial(pivot_table.search, k=k), query_ids, vectors, distances),
        strict=True,
    )
    columns = [
        np.repeat(query_ids, list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=_SCORE_SCHEMA)


def _block_to_arrays(
    block: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distances = (
        block["distances"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.num_rows, -1)
    )
    return (
        block["id"].to_numpy(),
        _vectors_to_matrix(block["vector"].combine_chunks(), dim),
        distances,
    )


def _vectors_to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to `max_sum` exactly."""
    if max_sum < 2**23:
        return np.float32
    return np.float64 if max_sum < 2**52 else object


def _as_bigint(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, -(2**63), 2**63 - 1) if products.dtype == object else products
    ).astype(np.int64)
