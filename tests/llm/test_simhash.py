import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyworks.llm.components import connected_components
from tallyworks.llm.simhash import (
    SimHashConfig,
    bucket_masks,
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    iter_candidate_pairs,
    with_fingerprints,
)
from tallyworks.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_row_wise_operator,
    collect_column,
    documents,
    prose,
)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints: list[int]) -> list[int]:
    indices = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    return list(label_connected_components(indices, edges).values())


def generate_clustered_fingerprints() -> list[int]:
    """Generate signed fingerprints: singletons, a dense cluster, and a random walk connected only transitively."""
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 6)) for _ in range(250)
    ]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 5]))
        )
    return np.unique(np.array(fingerprints, "u8")).view("i8").tolist()


def test_fingerprint_is_bitwise_majority_of_spark_shingle_hashes(spark):
    shingles_by_text = {
        "One  two\tTHREE\nfour É": ["one two three four", "two three four É"],
        "a a a a a b": ["a a a a", "a a a a", "a a a b"],
        " only one two ": ["only one two"],
    }
    expected = []
    for shingles in shingles_by_text.values():
        hashes = (
            spark.range(1)
            .select(*(xxhash64(lit(shingle)) for shingle in shingles))
            .first()
        )
        expected.append(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in hashes) > len(shingles)
            )
        )
    actual = collect_column(
        with_fingerprints(
            documents(spark, [*shingles_by_text, "a " * 70_000, None, "", " \n"])
        ),
        "fingerprint",
    )
    assert [value % 2**64 for value in actual] == [*expected, expected[1], 0, 0, 0]


def test_pivot_table_keeps_all_similar_pairs_and_prunes_most_others():
    fingerprints = generate_clustered_fingerprints()
    batches = iter_candidate_pairs(
        np.zeros(len(fingerprints), int), np.array(fingerprints).view("u8"), 4
    )
    candidates = {
        frozenset(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }
    pairs = list(combinations(range(len(fingerprints)), 2))
    assert {
        frozenset((a, b))
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    } <= candidates
    assert len(candidates) < 0.15 * len(pairs)


@pytest.mark.parametrize("corpus_size", [10, 10**8, 10**11])
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(corpus_size):
    masks = bucket_masks(corpus_size, 4)
    rng = random.Random(0)
    assert corpus_size / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 1000
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("slice_rows", [20, 2048])
def test_slicing_buckets_preserves_connected_components(spark, slice_rows):
    fingerprints = generate_clustered_fingerprints()
    df = literal_table(
        spark, [(value,) for value in fingerprints * 2], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(
        df, SimHashConfig(slice_rows=slice_rows)
    ).collect()
    expected = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, expected)


def test_connected_components_of_long_path_star_and_isolated_edges(spark):
    path = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *pairwise(path),
        *((500, n) for n in range(100, 160)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    roots = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_for_edge_case_and_duplicate_texts(spark):
    long_text = prose(1, lines=200)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        long_text.upper(),
        *[prose(2)] * 20,
        *map(prose, range(3, 20)),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts).withColumn("fingerprint", lit("mine"))
    )
    components = collect_column(groups_df, "component_id")
    assert components == brute_force_components(
        collect_column(groups_df, "fingerprint")
    )
    assert (
        components[:4] == [0] * 4
        and components[len(EDGE_CASE_TEXTS) :][:3] == [len(EDGE_CASE_TEXTS)] * 3
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_keys(spark):
    rows = [
        (5, 1),
        (3, 1),
        (3, 1),
        (None, 1),
        (5, 2),
        (6, 2),
        (None, 3),
        (None, 3),
        (7, 4),
        (8, 5),
        (8, 6),
    ]
    docs = documents(spark, [prose(seed) for _, seed in rows], [key for key, _ in rows])
    deduplicated_df = drop_near_duplicates(
        docs.withColumns({name: lit("mine") for name in ("key", "row", "fingerprint")})
    )
    expected = [
        (key, prose(seed), "mine")
        for key, seed in [(3, 1), (5, 2), (None, 3), (7, 4), (8, 5), (8, 6)]
    ]
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text", "row").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_with_fingerprints_handles_edge_case_rows(spark):
    assert_row_wise_operator(spark, with_fingerprints, ["fingerprint"])
