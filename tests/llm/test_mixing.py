"""Tests for water-filling source targets and the document repetition that meets them."""

from __future__ import annotations

from collections import defaultdict
from itertools import cycle

import pytest
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_cyclic_weights,
    water_fill,
)
from tests.brute_force import read_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_as_dict, assert_same_rows, collect_rows, table

SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def targets_by_bisection(sizes, weights, budget, epochs):
    low = 0.0
    high = float(epochs * sum(sizes.values()))
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            source: float(min(level * weights[source], epochs * size))
            for source, size in sizes.items()
        }
        low, high = (level, high) if sum(targets.values()) < budget else (low, level)
    return targets


def assert_standard_mix(mix_df, rows):
    actual = collect_rows(
        mix_df.select("doc_id", "source", "size", "source_size", "target", "taken")
    )
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = targets_by_bisection(sizes, weights, 1.5 * sum(sizes.values()), 2)
    expected = [
        (doc_id, source, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(taken in (0, size, 2 * size) for _, _, size, _, _, taken in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row[1] == source]
        assert (
            abs(sum(row[5] for row in source_rows) - target)
            <= max(row[2] for row in source_rows) / 2 + 1e-6
        )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0, [0, 0, 0]),
        (16, [10, 4, 2]),
        (50, [20, 20, 10]),
        (200, [20, 60, 120]),
        (9e9, [20, 60, 2000]),
    ],
)
def test_water_fill_matches_known_targets(spark, budget, expected):
    rows = [
        ("a", 10, 5.0),
        ("b", 30, 2.0),
        ("c", 1000, 1.0),
        ("unweighted", 50, None),
        ("empty", 0, 9.0),
    ]
    targets = water_fill(
        table(spark, rows, "source string, source_size long, weight double"), budget, 2
    )
    assert collect_as_dict(targets.select("source", "target")) == approx(
        dict(zip("abc", expected), unweighted=0, empty=0)
    )


def test_mix_handles_edge_case_documents_and_skewed_source(cramped_spark):
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "￿", "", None]
    rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 90), sources[doc_id % 9])
        for doc_id in range(600)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(1000, None, "wordless")]
    docs = create_documents_df(cramped_spark, rows, SCHEMA)
    assert_standard_mix(mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])), rows)


def test_partial_epoch_sample_depends_only_on_seed(spark):
    docs = create_documents_df(
        spark, [(doc_id, "two words", "a") for doc_id in range(20_000)], SCHEMA
    )
    weights = table(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    baseline, repartitioned, reseeded = (
        sorted(
            collect_rows(
                repeat_documents(mix_sources(df, weights, 9, 1.25, seed)).select(
                    "doc_id", "epoch"
                )
            )
        )
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert [sum(epoch == i for _, epoch in baseline) for i in (1, 2, 3)] == [
        20_000,
        5_000,
        0,
    ]


def test_cyclic_weights_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = [
        *sorted(["", "Z", "é", "\uffff", "😀", *(f"host{i}" for i in range(500))]),
        None,
    ]
    docs = create_documents_df(
        session,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources * 2)],
        SCHEMA,
    )
    assert collect_as_dict(assign_cyclic_weights(docs, [5, 2, 1])) == dict(
        zip(sources, cycle([5, 2, 1]))
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [], SCHEMA)
    assert (
        collect_rows(
            repeat_documents(mix_sources(docs, assign_cyclic_weights(docs, [1])))
        )
        == []
    )


def test_source_mix_query_meets_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [
        (doc_id, text, source)
        for doc_id, text, _, source, _ in read_rows(folder, "documents")
    ]
    assert_standard_mix(queries.source_mix(spark, folder), rows)
