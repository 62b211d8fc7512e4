"""Tests that compare approximate nearest neighbour search with brute-force results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.neighbours import nearest_neighbours
from linkloom.llm.prefix_forest import PrefixForest
from tests.brute_force import read_rows
from tests.llm.corpus import create_documents_df
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(60, 24))[rng.integers(60, size=count)] + rng.normal(
        0, 0.2, (count, 24)
    )


def compute_recall(rows, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k. Vector IDs are indices into `vectors`."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, neighbour_id, score in sorted(rows):
        assert (
            rank == len(neighbours_by_query[query_id]) + 1 and neighbour_id != query_id
        )
        assert score == approx(vectors[query_id] @ vectors[neighbour_id], rel=1e-12)
        neighbours_by_query[query_id].append((-score, neighbour_id))
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert len(set(neighbours)) == k and neighbours == sorted(neighbours)
        exact_top_k = [
            i
            for i in np.argsort(-(vectors @ vectors[query_id]), kind="stable")
            if i != query_id
        ][:k]
        hits += len(set(exact_top_k) & {neighbour_id for _, neighbour_id in neighbours})
    return hits / (k * len(neighbours_by_query))


def test_prefix_forest_has_high_recall_with_few_candidates():
    vectors = generate_clustered_vectors(6_000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(
        PrefixForest(vectors, trees=32, seed=0).candidates(
            vectors[:100], matches=1_000, at_least=10
        )
    )
    exact_top_k = np.argsort(-(vectors[:100] @ vectors.T))[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected_ids, ids)
                for expected_ids, ids in zip(exact_top_k, candidates)
            ]
        )
        > 0.95
    )
    assert np.mean([len(ids) for ids in candidates]) < 0.1 * len(vectors)


def test_matches_needed_is_sufficient_and_minimal():
    vectors = generate_clustered_vectors(500)
    forest = PrefixForest(vectors, trees=8, seed=0)
    vec_ids = np.arange(0, 500, 25)
    for vec_id, needed in zip(vec_ids, forest.matches_needed(vectors[0], vec_ids)):
        at_min, below_min = (
            next(forest.candidates(vectors[:1], count, at_least=1))
            for count in (needed, needed - 1)
        )
        assert vec_id in at_min and (needed == 0 or vec_id not in below_min)


def test_recall_over_shards_and_blocks_with_unequal_norms(spark):
    vectors = generate_clustered_vectors(3_000) * np.random.default_rng(1).lognormal(
        0, 0.5, (3_000, 1)
    )
    vectors_df = create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        k=10,
        trees=24,
        task_bytes=500_000,
    )
    assert (
        compute_recall(collect_rows(result_df), vectors, range(0, 3_000, 4), 10) >= 0.9
    )


def test_ties_between_duplicate_vectors_prefer_smaller_id(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = 3 * vectors[0]
    vectors_df = create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), k=4, trees=8, task_bytes=100_000
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 3, 9, 12]


def test_handles_edge_case_vectors_and_fewer_than_k_neighbours(cramped_spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [1e200, 1.0]),
        (4, [1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    vectors_df = create_documents_df(
        cramped_spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 1.0])], SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert sorted(collect_rows(result_df)) == [(1, 1, 3, 1e200), (1, 2, 2, -2.0)]


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    single_df = create_documents_df(spark, [(1, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert collect_rows(nearest_neighbours(vectors_df, queries_df)) == []


def test_embedding_neighbours_query_has_high_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = np.array(
        [embedding for _, embedding, _ in sorted(read_rows(folder, "embeddings"))]
    )
    actual = collect_rows(queries.embedding_neighbours(spark, folder))
    assert compute_recall(actual, vectors, range(0, len(vectors), 20), 20) >= 0.9
