"""Tests for embedding deduplication against brute-force cosine similarity in NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from papertone.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantize,
)
from tests.llm.corpus import to_multiset, connected_component_ids, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_near_threshold(n_vectors, dimension, seed):
    """Generate clusters with cosine similarities on both sides of 0.9. One cluster holds a third of the vectors."""
    rng = np.random.default_rng(seed)
    centroids = normalize_rows(rng.standard_t(2, (n_vectors // 10, dimension)))
    cluster_ids = np.where(
        rng.random(n_vectors) < 1 / 3, 0, rng.integers(len(centroids), size=n_vectors)
    )
    noise = normalize_rows(rng.normal(size=(n_vectors, dimension))) * rng.choice(
        [0, 0.33, 0.4], (n_vectors, 1)
    )
    return (centroids[cluster_ids] + noise) * rng.uniform(0.01, 100, (n_vectors, 1))


@pytest.mark.parametrize("dimension", [3, 64, 1100])
def test_candidate_filter_keeps_all_matches_and_prunes_dissimilar_pairs(dimension):
    matrix = make_vectors_near_threshold(1500, dimension, dimension)
    is_candidate = np.zeros((len(matrix), len(matrix)), bool)
    for candidates in find_candidate_pairs(
        quantize(np.arange(len(matrix)), matrix), len(matrix), 0.9
    ):
        is_candidate[np.ix_(candidates.rows, candidates.columns)] = candidates.mask
    similarities = normalize_rows(matrix) @ normalize_rows(matrix).T
    assert is_candidate[np.triu(similarities >= 0.9, 1)].all()
    assert similarities[is_candidate].min() > 0.7


def test_link_counts_and_components_match_brute_force_across_many_tiles(spark):
    matrix = make_vectors_near_threshold(1200, 16, 1)
    ids = np.random.default_rng(2).permutation(len(matrix)).tolist()
    is_linked = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    adjacency = [set(np.flatnonzero(row).tolist()) for row in is_linked]
    component_ids = connected_component_ids(ids, adjacency)
    result_df = find_near_duplicate_vectors(
        table(spark, list(zip(ids, matrix.tolist()))), block_bytes=25_000
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, len(neighbors), component_id, vec_id == component_id)
        for vec_id, neighbors, component_id in zip(ids, adjacency, component_ids)
    )


def test_link_counts_include_every_row_of_large_exact_duplicate_groups(spark):
    # The first three directions form a chain of matches; the last matches no other direction.
    directions = F.lit(
        [[math.cos(angle), math.sin(angle)] for angle in (0.0, 0.4, 0.8, 2.0)]
    )
    n_copies = 100_000
    direction_index = (F.col("vec_id") % 4).cast("int")
    vectors_df = (
        spark.range(4 * n_copies)
        .toDF("vec_id")
        .withColumn("embedding", F.get(directions, direction_index))
    )
    result_df = (
        find_near_duplicate_vectors(vectors_df)
        .groupBy(direction_index, "n_links", "component_id")
        .agg(F.count_if("kept"))
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (0, 2 * n_copies - 1, 0, 1),
            (1, 3 * n_copies - 1, 0, 0),
            (2, 2 * n_copies - 1, 0, 0),
            (3, n_copies - 1, 3, 1),
        ]
    )


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(unmatched_vectors),
        (20, [5.0, 0.0]),
        (21, [4.0, 3.0]),
        (None, [1e300, 0.0]),
        *[(30, [-1e-300, 0.0])] * 2,
        (None, [0.0, -1.0]),
    ]
    assert to_multiset(
        find_near_duplicate_vectors(table(spark, rows), threshold=0.8, block_bytes=40)
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(unmatched_vectors))),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            *[(30, 1, 30, True)] * 2,
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0
