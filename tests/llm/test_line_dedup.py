"""Tests for line deduplication and its index of sorted runs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from linkloom.llm import queries
from linkloom.llm.line_dedup import deduplicate_lines, drop_repeated_lines, hash_lines
from linkloom.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from tests.llm.corpus import (
    assert_matches_sql,
    assert_no_python_udfs,
    create_documents_df,
    ascii_lower,
    edge_case_rows,
    generate_text,
)
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


def brute_force_line_dedup(rows, min_chars=40, min_documents=5):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    frequent = {
        key: ids
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if normalize(line) not in frequent
            or doc_id == max(frequent[normalize(line)] - {None})
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_edge_cases_match_brute_force(cramped_spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 12) for seed in range(25)]
    lines += [
        f"\t{lines[0].title()}\r",
        "😀" * 39,
        "😀" * 40,
        "É" * 40,
        "é" * 40,
        "",
        " " * 50,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=4) + lines[1:2] * (doc_id % 3)))
        for doc_id in range(40)
    ]
    rows += [*edge_case_rows(), (None, lines[1]), (-7, lines[1]), rows[5], rows[-1]]
    deduplicated_df = deduplicate_lines(
        create_documents_df(cramped_spark, rows), batches=3
    )
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped")),
        brute_force_line_dedup(rows),
    )
    assert collect_rows(deduplicated_df.select("row", "`a.b c`").distinct()) == [
        ("extra", "extra")
    ]
    assert_no_python_udfs(deduplicated_df)


def test_thresholds_are_inclusive_and_owner_document_keeps_all_lines(spark):
    frequent_line = "5" * 40
    rare_line = "4" * 40
    short_line = "s" * 39
    rows = [
        (doc_id, f"{frequent_line}\n{rare_line}\n{rare_line}\n{short_line}")
        for doc_id in range(4)
    ] + [(9, f"{frequent_line}\n{short_line}\n{frequent_line}")]
    actual = collect_as_dict(
        deduplicate_lines(create_documents_df(spark, rows), batches=1).select(
            "doc_id", "text"
        )
    )
    assert actual == {
        **dict.fromkeys(range(4), f"{rare_line}\n{rare_line}\n{short_line}"),
        9: rows[-1][1],
    }


def test_empty_table(spark):
    assert collect_rows(deduplicate_lines(create_documents_df(spark, []))) == []


@pytest.fixture(scope="module")
def grown_index(spark, tmp_path_factory):
    """Build an index from five batches, reopening it for each batch and replaying the last one."""
    path = str(tmp_path_factory.mktemp("index"))
    run_counts = []
    batches = [
        create_documents_df(spark, [(doc_id, f"banner\nown {doc_id}")])
        for doc_id in range(5)
    ]
    for batch_id in [*range(5), 4]:
        index = LineIndex(spark, path, buckets=2, fanout=2)
        index.add(hash_lines(batches[batch_id], min_chars=1), batch_id)
        run_counts.append([len(level) for level in index.levels])
    return index, batches, run_counts


def test_runs_are_compacted_level_by_level(grown_index):
    assert grown_index[2] == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1], [1, 0, 1]]


def test_first_batch_keeps_line_and_later_batches_increment_count(grown_index):
    index, batches, _ = grown_index
    assert [index.frequent(min_documents).count() for min_documents in (1, 5, 6)] == [
        6,
        1,
        0,
    ]
    deduplicated_df = drop_repeated_lines(
        batches[0].union(batches[4]), index, min_chars=1
    )
    assert collect_as_dict(deduplicated_df.select("doc_id", "text")) == {
        0: "banner\nown 0",
        4: "own 4",
    }


def test_runs_are_merge_joined_without_a_shuffle(spark, grown_index):
    newer_df, older_df = grown_index[0].runs()
    plan = get_physical_plan(
        newer_df.join(older_df.hint("merge"), LINE_HASH_COLUMNS, "anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables(pattern="linkloom_run_*")


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), queries.LINE_DEDUP_SQL, data_dir
    )
