"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

import random
import re

import pytest

from linkloom.llm import queries
from linkloom.llm.decontamination import find_contamination
from tests.llm.corpus import (
    assert_matches_sql,
    assert_no_python_udfs,
    create_documents_df,
    ascii_lower,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_as_dict, assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force_decontamination(rows, items, window_words):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_window = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - window_words + 1, 1)):
            items_by_window.setdefault(words[start : start + window_words], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def summary(result_df):
    return collect_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


def test_edge_cases_match_brute_force(cramped_spark):
    passage = generate_text("passage", 25)
    items = [
        (10, passage),
        (9, passage),
        (9, "Ta, ne!"),
        (3, "É"),
        (None, generate_text("nameless", 30)),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (6, generate_text("long", 30_000)[-100:]),
        (7, generate_text("repeated", 12)),
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)} {passage.title().replace(' ', ' -_ ')}.")
        for doc_id in range(8)
    ]
    rows += [
        (20 + size, " ".join(passage.split()[3 : 3 + size])) for size in (9, 10, 11)
    ] + edge_case_rows()
    result_df = find_contamination(
        create_documents_df(cramped_spark, rows),
        create_documents_df(cramped_spark, items, ITEM_SCHEMA),
    )
    assert_same_rows(summary(result_df), brute_force_decontamination(rows, items, 10))
    assert_no_python_udfs(result_df)


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=size)))
        for item_id, size in enumerate([5, 6, 7, 9, 12])
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, ITEM_SCHEMA),
        window_words=7,
        shingle_words=2,
    )
    assert_same_rows(summary(result_df), brute_force_decontamination(rows, items, 7))


@pytest.mark.parametrize(("containment", "edited"), [(1.0, []), (0.6, [(1, 7)])])
def test_spans_and_partial_containment(spark, containment, edited):
    docs_df = create_documents_df(
        spark,
        [
            (1, "x a b c d e f g y a b c d e f"),
            (2, "x a b z d e f"),
            (3, "a z c d z f"),
        ],
    )
    result_df = find_contamination(
        docs_df,
        create_documents_df(spark, [(1, "a b c d e f g")], ITEM_SCHEMA),
        6,
        2,
        containment,
    )
    spans = {
        doc_id: [(s["start"], s["end"]) for s in hits]
        for doc_id, hits in collect_as_dict(result_df["doc_id", "hit_spans"]).items()
    }
    assert spans == {1: [(1, 8), (9, 15)], 2: edited, 3: []}


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        create_documents_df(spark, rows), create_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert summary(result_df) == list(brute_force_decontamination(rows, items, 10))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries.BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )
