"""Connected components, computed with NumPy within a task or with joins over a DataFrame of edges."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tallyworks.operators.joins import null_safe_join, salted_join
from tallyworks.sources.scratch import materialize, scratch_folder


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each (left, right) pair. `roots` maps each index to the lowest in its component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component. Roots are omitted.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014). The number
    of iterations is polylogarithmic in the component size. No step increases the edge count or collects a node's
    neighbours. Each iteration is checkpointed to shared scratch storage, so losing an executor costs at most one.
    """
    spark = input_edges.sparkSession
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = input_edges.select(*endpoints).filter("node > root").distinct()
    with scratch_folder(spark, "components") as scratch_dir:
        for iteration in count():
            path = (scratch_dir / str(iteration)).path
            edges.write.parquet(path)
            edges = spark.read.schema(edges.schema).parquet(path)
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour. Salting handles skew from hubs."""
    joined_df = salted_join(edges, _min_neighbours(edges, "root"), ["root"])
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    upper_endpoint = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    joined_df = null_safe_join(edges, _min_neighbours(edges, "node"), ["node"], "inner")
    return joined_df.select(
        upper_endpoint.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_upper = 1 AND degree > 1").count() == 0
