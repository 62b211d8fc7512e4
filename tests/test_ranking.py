"""Tests for PageRank and its variants on graphs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from linkloom.errors import InputError, NotConvergedError
from linkloom.operators import rank_variants, structure, temporal
from linkloom.operators.graph import Digraph
from linkloom.operators.pagerank import pagerank, top_ranks
from tests import brute_force
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_edges_df,
    collect_rows,
    table,
)


def create_nodes_df(spark, names):
    return table(spark, names, "node string")


def create_dated_edges_df(spark, pairs_by_day):
    """Create a (src, dst, day) DataFrame from a mapping of days in March 2025 to edge strings such as 'ab bc'."""
    rows = [
        (*pair, date(2025, 3, day))
        for day, pairs in pairs_by_day.items()
        for pair in pairs.split()
    ]
    return table(spark, rows, "src string, dst string, day date")


@pytest.mark.parametrize(
    ("pairs", "iterations", "expected"),
    [
        ("ab ba", 10, {"a": 0.5, "b": 0.5}),
        ("ab", 0, {"a": 0.5, "b": 0.5}),
        ("ab", 1, {"a": 0.075, "b": 0.5}),
        ("ab", 7, {"a": 0.075, "b": 0.075 * 1.85}),
        ("ab ab ac", 1, {"a": 0.05, "b": 0.05 + 0.85 * 2 / 9, "c": 0.05 + 0.85 / 9}),
    ],
)
def test_pagerank_matches_expected_values(spark, pairs, iterations, expected):
    assert collect_as_dict(
        pagerank(Digraph(create_edges_df(spark, pairs)), iterations)
    ) == approx(expected)


def test_unlisted_nodes_are_unranked_but_count_toward_out_degree(spark):
    graph = Digraph(
        create_edges_df(spark, "ab ax xb"), node_list=create_nodes_df(spark, "abi")
    )
    assert collect_as_dict(pagerank(graph, 1)) == approx(
        {"a": 0.05, "b": 0.05 + 0.85 / 6, "i": 0.05}
    )


@pytest.mark.parametrize(
    ("iterations", "damping"), [(-1, 0.85), (1, 1.1), (1, float("nan"))]
)
def test_pagerank_rejects_invalid_parameters(spark, iterations, damping):
    with pytest.raises(InputError):
        pagerank(Digraph(create_edges_df(spark, "ab")), iterations, damping)


def test_top_ranks_treats_floating_point_noise_as_tie(spark):
    ranks = table(
        spark,
        [("c", 0.3 + 1e-13), ("b", 0.3), ("d", 0.30000001), ("a", 0.1)],
        "node string, rank double",
    )
    assert [node for node, _ in collect_rows(top_ranks(ranks, 2))] == ["d", "b"]


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        rank_variants.converged_pagerank(
            Digraph(create_edges_df(spark, "ab bc cd de eb af fg gf")), 0.99, 1e-9, 10
        )


def test_large_watchlist_weights_do_not_overflow(spark):
    watchlists = table(
        spark,
        [("l", "a", 1e308), ("l", "b", 1e308)],
        "list_name string, node_id string, weight double",
    )
    ranks = rank_variants.personalized_pagerank(
        Digraph(create_edges_df(spark, "ab ba cd")), watchlists, iterations=2
    )
    assert_same_rows(collect_rows(ranks), [("l", "a", 0.5), ("l", "b", 0.5)])


def test_rank_changes_skip_gaps_and_single_day_volatility_is_zero(spark):
    daily_ranks = temporal.compute_daily_ranks(
        create_dated_edges_df(spark, {1: "ab", 2: "bc", 3: "ba"}), iterations=1
    )
    changes = (
        temporal.with_rank_changes(daily_ranks)
        .filter("node = 'a'")
        .select("rank", "prev_rank", "abs_delta")
    )
    assert_same_rows(collect_rows(changes), [(0.075, None, 0.0), (0.5, 0.075, 0.425)])
    volatility = collect_as_dict(temporal.compute_volatility(daily_ranks))
    assert volatility["a"] == approx((0.425 / 2**0.5, 0.5, 0.075, 0.425, 2))
    assert volatility["c"] == approx((0.0, 0.5, 0.5, 0.0, 1))


@pytest.mark.parametrize("length", [1, 3, 20])
def test_rolling_ranks_match_brute_force_across_window_lengths(spark, length):
    pairs_by_day = {1: "ab ab bc", 3: "ca ad", 6: "da", 7: "eb", 20: "be ba", 21: "fg"}
    expected = []
    for end_day in pairs_by_day:
        edges = [
            pair
            for day, pairs in pairs_by_day.items()
            if 0 <= end_day - day < length
            for pair in pairs.split()
        ]
        ranks = brute_force.pagerank_steps(edges, "".join(edges), 3)[-1]
        expected += [
            (date(2025, 3, end_day), *node_rank) for node_rank in ranks.items()
        ]
    assert_same_rows(
        collect_rows(
            temporal.compute_rolling_ranks(
                create_dated_edges_df(spark, pairs_by_day), length, iterations=3
            )
        ),
        expected,
    )


def test_spike_detection_uses_three_to_seven_prior_observations(spark):
    series = {
        "spike": [1, 2, 3, 11],
        "five_times": [1, 2, 3, 10],
        "young": [1, 1, 99],
        "calmed": [900, *[1] * 7, 6],
    }
    rows = [
        (node, date(2025, 3, 2 * n + 1), float(x))
        for node, values in series.items()
        for n, x in enumerate(values)
    ]
    spikes = temporal.detect_spikes(
        table(spark, rows, "node string, day date, influence double")
    )
    assert collect_as_dict(spikes) == {
        "spike": (date(2025, 3, 7), 11, 2, 5.5),
        "calmed": (date(2025, 3, 17), 6, 1, 6),
    }


def test_leader_turnover_tracks_retained_dropped_and_returning_nodes(spark):
    rankings_by_day = {1: "abc", 2: "cab", 9: "bac"}
    rows = [
        (date(2025, 3, day), node, 1 / position)
        for day in rankings_by_day
        for position, node in enumerate(rankings_by_day[day], 1)
    ]
    turnover = temporal.compute_leader_turnover(
        table(spark, rows, "day date, node string, rank double"), 2
    ).drop("rank")
    expected = [
        ("a", None, 1),
        ("b", None, 1),
        ("c", None, 1),
        ("a", 1, 2),
        ("b", None, 2),
        ("a", 2, 3),
    ]
    assert [row[2:] for row in sorted(collect_rows(turnover))] == expected


def test_recency_weights_have_one_week_half_life(spark):
    ranks = temporal.compute_recency_weighted_ranks(
        create_dated_edges_df(spark, {1: "ab", 8: "ac", 30: "ca"}), iterations=1
    )
    assert collect_as_dict(ranks) == approx(
        {"a": 0.05 + 0.85 / 3, "b": 0.05 + 0.85 / 9, "c": 0.05 + 0.85 * 2 / 9}
    )


def test_link_retention_uses_calendar_weeks_and_ignores_direction(spark):
    retention = structure.compute_link_retention(
        create_dated_edges_df(spark, {3: "ab ab", 9: "cd", 10: "ef", 17: "ba ef"})
    )
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    assert sorted(collect_rows(retention)) == [
        (first_week, 0, 2, 1),
        (first_week, 2, 1, 0.5),
        (second_week, 0, 1, 1),
        (second_week, 1, 1, 1),
    ]


def test_backbone_keeps_dominant_edges_but_not_sole_or_equal_weight_edges(spark):
    backbone = structure.extract_backbone(
        create_edges_df(spark, "ab " * 8 + "ac ad " + "xy " * 50 + "pq pr " * 50)
    )
    assert_same_rows(collect_rows(backbone), [("a", "b", 8, 0.8, 0.2**2)])
