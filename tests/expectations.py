"""Expected results for queries with no reference SQL. Each function is named after the query whose rows it validates."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
from pytest import approx

from tests import brute_force
from tests.brute_force import LocalGraph
from tests.support import assert_same_rows

Rows = list[tuple]


def edge_sample(rows: Rows, graph: LocalGraph) -> None:
    assert not Counter(rows) - Counter(graph.edges)
    for key in (slice(0), slice(0, 1), slice(1, 2), slice(0, 2)):
        sampled_counts = Counter(row[key] for row in rows)
        for value, count in Counter(edge[key] for edge in graph.edges).items():
            assert (
                abs(sampled_counts[value] - 0.3 * count)
                <= 6 * math.sqrt(0.21 * count) + 3
            )


def pagerank_summary(rows: Rows, graph: LocalGraph) -> None:
    ((*record, runtime),) = rows
    assert record == [len(graph.listed), len(graph.edges), 10, 0.85] and runtime > 0


def pagerank_converged(rows: Rows, graph: LocalGraph) -> None:
    assert _index_by_node(rows, graph) == approx(
        brute_force.stationary_ranks(graph), rel=1e-3, abs=0
    )
    assert sum(rank for _, rank in rows) == approx(1.0, rel=1e-9)


def triangle_summary(rows: Rows, graph: LocalGraph) -> None:
    ((link_count, exact, sampled, fraction, estimate),) = rows
    supports = [graph.support(*link) for link in graph.links]
    assert (link_count, exact, fraction) == (len(graph.links), sum(supports) // 3, 0.3)
    assert estimate == approx(sampled / 0.027)
    assert (
        abs(estimate - exact)
        <= 6 * math.sqrt(37 * exact + 5 * sum(math.comb(s, 2) for s in supports)) + 300
    )


def salt_bucket_load(rows: Rows, graph: LocalGraph) -> None:
    out_degrees = Counter(src for src, _ in graph.edges)
    hot_keys = sorted(out_degrees, key=lambda src: (-out_degrees[src], src))[:10]
    buckets = defaultdict(list)
    for src, dst in graph.edges:
        if src in hot_keys:
            digest = brute_force.spark_hash(src.encode(), dst.encode()).to_bytes(
                8, "big"
            )
            buckets[src, int.from_bytes(digest, "big", signed=True) % 12].append(dst)
    assert_same_rows(
        rows,
        [
            (*key, len(dsts), len(set(dsts)), len(dsts) / out_degrees[key[0]])
            for key, dsts in buckets.items()
        ],
    )


def report_convergence(rows: Rows, graph: LocalGraph) -> None:
    deltas = brute_force.l1_deltas(
        brute_force.pagerank_steps(graph.edges, graph.listed, 10)
    )
    run_info = ("pagerank_baseline", len(graph.listed), len(graph.edges))
    assert_same_rows(
        [(*row[:4], row[5]) for row in rows],
        [(*run_info, *step) for step in enumerate(deltas, 1)],
    )
    assert all(row[4] > 0 for row in rows)


def report_community_approx(rows: Rows, graph: LocalGraph) -> None:
    assert sorted(row[0] for row in rows) == sorted(graph.best_connected(20))
    for node, degree, sampled, possible, estimate, coefficient in rows:
        assert (degree, possible, estimate) == (
            graph.degree(node),
            math.comb(degree, 2),
            64 * sampled,
        )
        assert coefficient == approx(graph.clustering(node, estimate))
        exact = graph.triangles_at(node)
        overlapping = sum(
            math.comb(graph.support(node, neighbour), 2)
            for neighbour in graph.neighbours[node]
        )
        assert (
            abs(estimate - exact) <= 6 * math.sqrt(63 * exact + 6 * overlapping) + 500
        )


def report_scale_study(rows: Rows, graph: LocalGraph) -> None:
    last_delta = brute_force.l1_deltas(
        brute_force.pagerank_steps(graph.edges, graph.listed, 10)
    )[-1]
    assert [row[0] for row in rows] == [0.3, 0.6, 1.0]
    for fraction, n_nodes, n_edges, iterations, runtime, delta in rows:
        assert n_nodes == (int(10 * fraction) * len(graph.listed) + 5) // 10
        assert abs(n_edges - fraction * len(graph.edges)) <= 6 * math.sqrt(
            len(graph.edges) * fraction * (1 - fraction)
        )
        assert (iterations, delta) == (10, approx(last_delta)) and runtime > 0


def report_skew_mitigation(rows: Rows, graph: LocalGraph) -> None:
    assert sorted(row[0] for row in rows) == ["baseline", "salted_join"]
    for _, *run_info, runtime, scored_count, total in rows:
        assert run_info == [len(graph.listed), len(graph.edges), 10] and runtime > 0
        assert scored_count == len({dst for _, dst in graph.edges})
        assert total == approx(len(graph.edges) / max(len(graph.nodes), 1))


def connected_components(rows: Rows, graph: LocalGraph) -> None:
    components = [
        (min(c), c)
        for c in brute_force.components(graph.nodes, graph.neighbours, graph.neighbours)
    ]
    assert_same_rows(
        rows,
        [
            (node, label, len(members))
            for label, members in components
            for node in members
        ],
    )


def strong_components(rows: Rows, graph: LocalGraph) -> None:
    expected = []
    for scc in brute_force.components(graph.nodes, graph.receivers, graph.senders):
        attributes = (
            min(scc),
            len(scc),
            len(scc) > 1 and all(graph.receivers[node] <= scc for node in scc),
        )
        expected += [(node, *attributes) for node in scc]
    assert_same_rows(rows, expected)


def bow_tie_structure(rows: Rows, graph: LocalGraph) -> None:
    components = brute_force.components(graph.nodes, graph.receivers, graph.senders)
    _, pivot = min((-len(scc), min(scc)) for scc in components)
    upstream = brute_force.reachable(graph.senders, pivot)
    downstream = brute_force.reachable(graph.receivers, pivot)
    regions = {
        (True, True): "core",
        (True, False): "upstream",
        (False, True): "downstream",
        (False, False): "apart",
    }
    assert_same_rows(
        rows,
        [(node, regions[node in upstream, node in downstream]) for node in graph.nodes],
    )


def core_numbers(rows: Rows, graph: LocalGraph) -> None:
    assert_same_rows(
        rows,
        [
            (node, graph.degree(node), k)
            for node, k in brute_force.core_numbers(graph).items()
        ],
    )


def truss_links(rows: Rows, graph: LocalGraph) -> None:
    assert_same_rows(rows, brute_force.truss(graph, 3))


def watchlist_hop_distance(rows: Rows, graph: LocalGraph) -> None:
    nearest = {}
    for name, members in graph.members(graph.nodes).items():
        for member in members:
            for hops, layer in enumerate(
                brute_force.bfs_layers(graph.receivers, [member])
            ):
                for node in layer:
                    nearest[name, node] = min(
                        nearest.get((name, node), (hops, member)), (hops, member)
                    )
    assert_same_rows(rows, [(*key, *route) for key, route in nearest.items()])


def watchlist_earliest_reach(rows: Rows, graph: LocalGraph) -> None:
    watchlists = graph.members(node for edge in graph.timed for node in edge[:2])
    arrivals = {
        name: brute_force.earliest_arrivals(graph.timed, members)
        for name, members in watchlists.items()
    }
    assert_same_rows(
        rows,
        [(name, *arrival) for name in watchlists for arrival in arrivals[name].items()],
    )


def modularity_communities(rows: Rows, graph: LocalGraph) -> None:
    previous_labels = {node: node for node in graph.nodes}
    score = 0.0
    for level in range(1, max(row[0] for row in rows) + 1):
        level_rows = [row[1:] for row in rows if row[0] == level]
        labels = _index_by_node([row[:2] for row in level_rows], graph)
        sizes = Counter(labels.values())
        previous_score = score
        score = brute_force.modularity(graph, labels)
        assert score > previous_score
        for node, label, size, reported_score in level_rows:
            assert (
                label <= node
                and labels[label] == label == labels[previous_labels[node]]
            )
            assert size == sizes[label] and math.isclose(reported_score, score)
        previous_labels = labels
    sequential_score = brute_force.modularity(
        graph, brute_force.sequential_louvain(graph)
    )
    assert score > sequential_score - (0.01 if len(graph.nodes) > 1_000 else 0.03)


def approx_daily_distinct(rows: Rows, graph: LocalGraph) -> None:
    edges_by_day = defaultdict(list)
    for src, dst, time in graph.timed:
        edges_by_day[time.date()].append((src, dst))
    nodes_by_day = {
        day: {node for edge in edges for node in edge}
        for day, edges in edges_by_day.items()
    }
    assert sorted(row[0] for row in rows) == sorted(map(str, edges_by_day))
    for date_str, edge_count, *estimates in rows:
        day = datetime.fromisoformat(date_str).date()
        week_nodes = set().union(
            *[nodes_by_day.get(day - timedelta(days=offset), ()) for offset in range(7)]
        )
        assert edge_count == len(edges_by_day[day])
        assert estimates == approx(
            [len(nodes_by_day[day]), len(set(edges_by_day[day])), len(week_nodes)],
            rel=0.05,
            abs=3,
        )


def approx_degree_quantiles(rows: Rows, graph: LocalGraph) -> None:
    degrees = {
        "out_degree": Counter(src for src, _ in graph.edges),
        "in_degree": Counter(dst for _, dst in graph.edges),
        "degree": {node: graph.degree(node) for node in graph.nodes},
    }
    expected = [
        (name, quantile)
        for name in degrees
        for quantile in (0.5, 0.9, 0.99, 0.999)
        if graph.nodes
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for measure, quantile, value in rows:
        values = np.array([degrees[measure][node] for node in graph.nodes])
        assert value in values
        assert (values <= value).sum() >= (quantile - 0.0002) * len(values) - 1
        assert (values < value).sum() <= (quantile + 0.0002) * len(values) + 1


def approx_heavy_keys(rows: Rows, graph: LocalGraph) -> None:
    counts = Counter(
        key
        for a, b in graph.edges
        for key in [("src", a, ""), ("dst", "", b), ("pair", a, b)]
    )
    assert_same_rows(
        rows,
        [
            (*key, count)
            for key, count in counts.items()
            if count > 0.002 * len(graph.edges)
        ],
    )


def approx_node_reach(rows: Rows, graph: LocalGraph) -> None:
    reach = _index_by_node(rows, graph)
    assert all(
        1 <= two_hop <= three_hop and (graph.receivers[node] or three_hop == 1)
        for node, two_hop, three_hop in rows
    )
    sample = random.Random(0).sample(graph.nodes, min(500, len(graph.nodes)))
    for column, hops in enumerate((2, 3)):
        pairs = [
            (
                reach[node][column],
                len(brute_force.reachable(graph.receivers, node, hops)),
            )
            for node in sample
        ]
        assert all(
            abs(estimate - exact) <= max(3, 0.5 * exact) for estimate, exact in pairs
        )
        assert sum(
            abs(estimate - exact) <= 0.2 * exact for estimate, exact in pairs
        ) >= 0.95 * len(pairs)


def approx_betweenness(rows: Rows, graph: LocalGraph) -> None:
    estimates = _index_by_node([(row[0], row[2]) for row in rows], graph)
    exact = brute_force.betweenness(graph)
    assert all(estimates[node] == 0 for node in graph.nodes if exact[node] == 0)
    assert sum(estimates.values()) == approx(sum(exact.values()), rel=0.1)
    assert (
        np.corrcoef(
            [[estimates[node], exact[node]] for node in graph.nodes], rowvar=False
        )[0, 1]
        > 0.99
    )
    assert (
        np.median(
            [
                abs(estimates[node] / exact[node] - 1)
                for node in graph.nodes
                if exact[node]
            ]
        )
        < 0.2
    )
    for k in (50, 100):
        estimated_top, exact_top = (
            set(sorted(graph.nodes, key=values.get)[-k:])
            for values in (estimates, exact)
        )
        assert len(graph.nodes) < 1_000 or len(exact_top & estimated_top) > len(
            exact_top.intersection(graph.best_connected(k))
        )


def triangle_sample_accuracy(rows: Rows, graph: LocalGraph) -> None:
    def count_triangles(subgraph: LocalGraph) -> int:
        return sum(subgraph.support(*link) for link in subgraph.links) // 3

    expected = []
    for fraction in (0.05, 0.1, 0.25, 0.3, 0.5):
        sampled = count_triangles(
            LocalGraph(
                link
                for link in graph.links
                if brute_force.sampling_value(17, *link) < fraction
            )
        )
        estimate = sampled / fraction**3
        exact = count_triangles(graph)
        expected.append(
            (fraction, sampled, estimate, exact, (estimate - exact) / max(exact, 1))
        )
    assert_same_rows(rows, expected)


def sample_rank_fidelity(rows: Rows, graph: LocalGraph) -> None:
    def rank_nodes(subgraph: LocalGraph) -> tuple[dict, set]:
        ranks = brute_force.pagerank_steps(subgraph.edges, subgraph.nodes, 10)[-1]
        return ranks, set(
            sorted(ranks, key=lambda node: (-float(f"{ranks[node]:.8e}"), node))[:20]
        )

    numbered_edges = [
        (*pair, i + 1)
        for pair, count in Counter(graph.edges).items()
        for i in range(count)
    ]
    (full_ranks, full_top_nodes), expected = rank_nodes(graph), []
    for fraction in (0.1, 0.3, 0.6):
        sample = LocalGraph(
            edge
            for edge in numbered_edges
            if brute_force.sampling_value(11, *edge) < fraction
        )
        ranks, top_nodes = rank_nodes(sample)
        correlation = np.corrcoef(
            np.log([[ranks[node], full_ranks[node]] for node in ranks]), rowvar=False
        )[0, 1]
        expected.append(
            (
                fraction,
                len(ranks),
                len(sample.edges),
                correlation,
                len(top_nodes & full_top_nodes),
            )
        )
    assert_same_rows(rows, expected)


def spam_node_model(rows: Rows, graph: LocalGraph) -> None:
    scores = _index_by_node(rows, graph)
    test_scores = {True: [], False: []}
    splits = dict.fromkeys(graph.nodes, "unlabelled")
    for node, is_spam, reviewed_at in graph.table("node_labels"):
        if node in splits and is_spam is not None:
            splits[node] = (
                "train"
                if reviewed_at < datetime(2025, 4, 5, tzinfo=timezone.utc)
                else "test"
            )
            if splits[node] == "test":
                test_scores[is_spam].append(scores[node][1])
    assert all(split == splits[node] and 0 <= score <= 1 for node, split, score in rows)
    if min(map(len, test_scores.values())) >= 50:
        assert brute_force.area_under_roc(test_scores[True], test_scores[False]) >= 0.78


def link_prediction_model(rows: Rows, graph: LocalGraph) -> None:
    future_graph = LocalGraph(row[1:3] for row in graph.table("edge_feed"))
    nodes = set(graph.nodes)
    pairs = {
        request: (min(a, b), max(a, b))
        for request, a, b in graph.table("pair_requests")
        if a != b and a in nodes and b in nodes and b not in graph.neighbours[a]
    }
    assert_same_rows(
        [(row[0], row[2]) for row in rows],
        [(key, pair in future_graph.links) for key, pair in pairs.items()],
    )
    assert len(
        {(pairs[request], score) for request, score, _ in rows if 0 <= score <= 1}
    ) == len(set(pairs.values()))
    positives, negatives = (
        [row[1] for row in rows if row[2] is label] for label in (True, False)
    )
    if (minority_count := min(len(positives), len(negatives))) >= 50:
        assert brute_force.area_under_roc(positives, negatives) >= (
            0.75 if minority_count >= 500 else 0.68
        )


def node_role_clusters(rows: Rows, graph: LocalGraph) -> None:
    out_degrees, in_degrees = (
        Counter(edge[endpoint] for edge in graph.edges) for endpoint in (0, 1)
    )
    profiles = [
        (
            node,
            out_degrees[node],
            in_degrees[node],
            graph.degree(node),
            graph.clustering(node),
        )
        for node in graph.nodes
    ]
    assert_same_rows([row[:5] for row in rows], profiles)
    features = np.array([[*np.log1p(row[1:4]), row[4]] for row in rows])
    features, roles = (features - features.mean(0)) / features.std(0), np.array(
        [row[5] for row in rows]
    )
    assert set(roles) == set(range(6))
    distances = np.array(
        [
            ((features - features[roles == role].mean(0)) ** 2).sum(1)
            for role in range(6)
        ]
    )
    assigned_distances = distances[roles, np.arange(len(rows))]
    assert assigned_distances.sum() <= 0.45 * (features**2).sum()
    assert (assigned_distances <= distances.min(0)).mean() >= 0.95


def rank_forecast_model(rows: Rows, graph: LocalGraph) -> None:
    edges_by_day = defaultdict(list)
    history = defaultdict(list)
    for src, dst, time in graph.timed:
        edges_by_day[time.date()].append((src, dst))
    for day in sorted(edges_by_day):
        ranks = brute_force.pagerank_steps(
            edges_by_day[day], {node for edge in edges_by_day[day] for node in edge}, 5
        )[-1]
        for node, rank in ranks.items():
            history[node].append(rank * len(ranks))
    assert_same_rows(
        [row[:3] for row in rows],
        [(node, *history[node][-2:]) for node in ranks if history[node][1:]],
    )
    previous, actual, forecast = np.array([row[1:] for row in rows]).T
    assert (forecast > 0).all()
    mse = np.mean((forecast - actual) ** 2)
    assert len(rows) < 1_000 or mse < np.mean((previous - actual) ** 2)
    assert len(rows) < 10_000 or mse < actual.var()


def node_embeddings(rows: Rows, graph: LocalGraph) -> None:
    vectors = {
        node: np.array(vector) for node, vector in _index_by_node(rows, graph).items()
    }
    assert all(
        len(vector) == 32 and abs(vector @ vector - 1) < 1e-6
        for vector in vectors.values()
    )
    rng = random.Random(0)
    random_pairs = [rng.sample(graph.nodes, 2) for _ in range(20_000)]
    unlinked_scores = [
        vectors[a] @ vectors[b] for a, b in random_pairs if b not in graph.neighbours[a]
    ]
    assert (
        brute_force.area_under_roc(
            [vectors[u] @ vectors[v] for u, v in graph.links], unlinked_scores
        )
        >= 0.78
    )


def _index_by_node(rows: Rows, graph: LocalGraph) -> dict:
    """Map each row's first column to its remaining values, asserting that every node appears exactly once."""
    assert sorted(row[0] for row in rows) == graph.nodes
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
