"""Tests for triangle, sampling, skew, component, community and path operators on graphs with known results."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations, pairwise

import pytest
from pytest import approx

from linkloom.operators import (
    clustering,
    components,
    cores,
    modularity,
    similarity,
    sketches,
    skew,
    structure,
)
from linkloom.operators.betweenness import betweenness, required_pivot_count
from linkloom.operators.graph import Digraph, LinkGraph
from linkloom.operators.strong_components import (
    classify_bow_tie,
    find_strong_components,
)
from tests import brute_force, expectations
from tests.brute_force import LocalGraph
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_edges_df,
    collect_rows,
    table,
)


def names(prefix, count):
    return [f"{prefix}{i:03d}" for i in range(count)]


def make_clique_edges(prefix, size):
    return list(combinations(names(prefix, size), 2))


def make_random_edges(node_count, edge_count, seed=0):
    rng = random.Random(seed)
    return [tuple(rng.sample(names("n", node_count), 2)) for _ in range(edge_count)]


def test_clustering_of_clique_path_and_reciprocal_pair(spark):
    graph = LinkGraph.from_edges(
        create_edges_df(spark, "ab ac ad bc bd cd dc pq qr xy yx")
    )
    actual = collect_as_dict(clustering.node_clustering(graph).drop("id"))
    assert actual == {
        **dict.fromkeys("abcd", (3, 3, 1.0)),
        **dict.fromkeys("prxy", (1, 0, 0.0)),
        "q": (2, 0, 0.0),
    }


def test_assortativity_is_undefined_when_all_degrees_are_equal(spark):
    assert collect_rows(
        structure.profile_graph(create_edges_df(spark, "ab bc ca"))
    ) == [(3, 3, 3, 3, 0, 2, 0.0, 1, 1.0, 1.0, None)]


@pytest.mark.parametrize(("fraction", "kept"), [(0.0, 0), (1.0, 10)])
def test_triangle_estimate_with_empty_and_full_samples(spark, fraction, kept):
    signals = clustering.community_signals(
        create_edges_df(spark, make_clique_edges("k", 5)), 1, fraction
    )
    assert collect_rows(signals.summary) == [(10, 10, kept, fraction, kept)]
    assert collect_rows(signals.estimated) == [
        ("k000", 4, 6 * fraction, 6 * fraction, fraction)
    ]


def test_all_triangle_estimates_use_the_same_sample(spark):
    edges = create_edges_df(spark, make_clique_edges("k", 40))
    signals = clustering.community_signals(edges, 40, 0.5)
    standalone = collect_rows(
        clustering.estimated_clustering(LinkGraph.from_edges(edges), 40, 0.5)
    )
    assert_same_rows(collect_rows(signals.estimated), standalone)
    ((_, exact, sampled, _, estimate),) = summary = collect_rows(signals.summary)
    assert (
        collect_rows(
            clustering.triangle_summary(edges.toDF("dst", "src").repartition(3), 0.5)
        )
        == summary
    )
    assert (exact, 3 * sampled, estimate) == (
        math.comb(40, 3),
        sum(row[2] for row in standalone),
        approx(exact, rel=0.3),
    )


@pytest.mark.parametrize(("heavy", "salts"), [(0, 1), (1, 1), (3, 7), (100, 2)])
def test_salting_does_not_change_scores(spark, heavy, salts):
    edges = create_edges_df(spark, make_random_edges(10, 60))
    salted_df = skew.compute_salted_one_hop_scores(Digraph(edges), heavy, salts)
    assert_same_rows(
        collect_rows(salted_df.drop("heavy_edge_count")),
        collect_rows(skew.compute_uniform_one_hop_scores(edges)),
    )


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.5, 1.0])
def test_similar_sources_match_brute_force_jaccard(strained_spark, threshold):
    rng = random.Random(1)
    targets = {
        src: set(rng.sample(names("t", 9), rng.randrange(1, 9)))
        for src in names("s", 60)
    }
    overlaps = {
        (a, b): len(targets[a] & targets[b]) for a, b in combinations(targets, 2)
    }
    scored_pairs = [
        (a, b, count, count / len(targets[a] | targets[b]))
        for (a, b), count in overlaps.items()
    ]
    edges = create_edges_df(
        strained_spark, [(src, dst) for src in targets for dst in targets[src]]
    )
    result_df = similarity.find_similar_sources(edges, threshold, least_targets=1)
    assert_same_rows(
        collect_rows(result_df), [pair for pair in scored_pairs if pair[3] >= threshold]
    )


def test_sender_rings_merge_groups_with_duplicate_target_sets(strained_spark):
    targets = {
        "a": "12345",
        "b": "12345",
        "c": "23456",
        "d": "23456",
        "e": "23456",
        "f": "34567",
        "g": "15789",
    }
    targets |= dict.fromkeys("hij", "vwxyz") | dict.fromkeys("kl", "pqrst")
    edges = create_edges_df(
        strained_spark, [(src, dst) for src in targets for dst in targets[src]]
    )
    first_ring = {
        node: ("a", 6, similar_count)
        for node, similar_count in zip("abcdef", [4, 4, 5, 5, 5, 3])
    }
    assert collect_as_dict(
        similarity.find_sender_rings(edges)
    ) == first_ring | dict.fromkeys("hij", ("h", 3, 2))


def test_detects_large_ring_without_enumerating_all_pairs(spark):
    edges = spark.range(250_000).selectExpr(
        "string(id div 5) AS src", "concat('target', id % 5) AS dst"
    )
    assert collect_rows(
        similarity.find_sender_rings(edges)
        .groupBy("ring", "ring_size", "similar_count")
        .count()
    ) == [("0", 50_000, 49_999, 50_000)]


def test_components_of_a_long_chain(spark):
    pairs = [*pairwise(names("n", 900)), ("x", "y")]
    result_df = components.connected_components(
        LinkGraph.from_edges(create_edges_df(spark, pairs))
    )
    expectations.connected_components(collect_rows(result_df), LocalGraph(pairs))


def test_strong_components_of_a_sparse_random_graph(spark):
    pairs = make_random_edges(60, 85, seed=3) + [
        pair[::-1] for pair in make_random_edges(60, 12, seed=3)
    ]
    result_df = find_strong_components(Digraph(create_edges_df(spark, pairs)))
    expectations.strong_components(collect_rows(result_df), LocalGraph(pairs))


def test_bow_tie_with_highest_degree_node_outside_core(spark):
    pairs = [tuple(pair) for pair in "ph qh rh hs ht ha ab bc ca cz".split()]
    expectations.bow_tie_structure(
        collect_rows(classify_bow_tie(Digraph(create_edges_df(spark, pairs)))),
        LocalGraph(pairs),
    )


def test_cores_and_truss_with_long_peeling_cascades_and_dense_subgraph(spark):
    strip = names("s", 22)
    pairs = [
        *make_clique_edges("k", 9),
        *pairwise(["k000", *names("c", 14)]),
        *pairwise(strip),
        *zip(strip, strip[2:]),
    ]
    pairs += [("axle", node) for node in names("w", 14)] + list(
        pairwise(names("w", 14))
    )
    graph = LinkGraph.from_edges(create_edges_df(spark, pairs))
    expectations.core_numbers(
        collect_rows(cores.core_numbers(graph)), LocalGraph(pairs)
    )
    assert_same_rows(
        collect_rows(cores.k_truss(graph, 2)), brute_force.truss(LocalGraph(pairs), 2)
    )


def test_high_core_numbers(spark):
    pairs = (
        make_clique_edges("n", 37)
        + make_clique_edges("k", 17)
        + make_random_edges(60, 500)
        + make_random_edges(120, 300)
    )
    result_df = cores.core_numbers(LinkGraph.from_edges(create_edges_df(spark, pairs)))
    expectations.core_numbers(collect_rows(result_df), LocalGraph(pairs))


@pytest.mark.parametrize("least_support", [1, 5])
def test_k_truss_with_different_support_thresholds(spark, least_support):
    pairs = make_clique_edges("n", 7) + make_random_edges(20, 70)
    result_df = cores.k_truss(
        LinkGraph.from_edges(create_edges_df(spark, pairs)), least_support
    )
    assert_same_rows(
        collect_rows(result_df), brute_force.truss(LocalGraph(pairs), least_support)
    )


def test_modularity_finds_planted_cliques(spark):
    pairs = [pair for prefix in "abcde" for pair in make_clique_edges(prefix, 6)]
    pairs += [(f"{p}000", f"{q}001") for p, q in pairwise("abcde")]
    rows = collect_rows(modularity.modularity_hierarchy(create_edges_df(spark, pairs)))
    coarsest = [row for row in rows if row[0] == max(rows)[0]]
    assert all(
        (community, size) == (f"{node[0]}000", 6)
        for _, node, community, size, _ in coarsest
    )


def test_betweenness_is_exact_with_every_node_as_pivot(spark):
    pairs = [*make_random_edges(25, 50), ("x", "y"), ("y", "z")]
    result_df = betweenness(LinkGraph.from_edges(create_edges_df(spark, pairs)))
    assert collect_as_dict(result_df.select("node", "betweenness")) == approx(
        brute_force.betweenness(LocalGraph(pairs))
    )


def test_pivot_count_follows_error_bound_and_applies_per_component(spark):
    assert [
        required_pivot_count(0.1, 0.95),
        required_pivot_count(0.05, 0.95),
        required_pivot_count(0.9, 0.9),
    ] == [385, 1_537, 4]
    pairs = [*make_clique_edges("k", 30), *pairwise("wxyz")]
    actual = collect_as_dict(
        betweenness(
            LinkGraph.from_edges(create_edges_df(spark, pairs)), 0.9, 0.9
        ).select("node", "betweenness")
    )
    assert [actual[node] for node in "wxyz"] == [0, 2, 2, 0]


def test_estimates_date_range_from_daily_sketches(spark):
    rows = [("a", "b", 1), ("a", "b", 2), ("b", "c", 2), ("x", "y", 3)]
    edges = table(
        spark,
        [(*pair, date(2025, 3, day)) for *pair, day in rows],
        "src string, dst string, day date",
    )
    estimates = sketches.estimate_range(
        sketches.build_daily_sketches(edges), date(2025, 3, 1), date(2025, 3, 2)
    )
    assert collect_rows(estimates) == [(3, 3, 2)]
