"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkloom.plans.scratch import materialize
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows, table

BANNER = generate_text("banner", 20)
QUESTION = generate_text("question", 15)

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
# "grobnick" is a made-up insult.
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 30)} grobnick {generate_text(-doc_id, 30)}")
    for doc_id in range(100, 130)
]
BANNER_ROWS = [
    (doc_id, f"{BANNER}\n{generate_text(doc_id, 40)}") for doc_id in range(200, 205)
]
DUPLICATE_ROWS = [(300, CLEAN_ROWS[0][1]), (301, f"{CLEAN_ROWS[1][1]} again")]
CONTAMINATED_ROWS = [(400, f"{generate_text(400, 30)} {QUESTION}")]
ROWS = (
    CLEAN_ROWS
    + TOXIC_ROWS
    + BANNER_ROWS
    + DUPLICATE_ROWS
    + CONTAMINATED_ROWS
    + edge_case_rows()
)


def write_corpus(spark, folder, rows):
    docs = create_documents_df(spark, rows).withColumns(
        {
            "source": (F.col("doc_id") % 2).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id, _ in rows[:130]]
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def steps(spark, tmp_path_factory):
    """Run the pipeline and return each stage's (input, output) DataFrames, keyed by stage name."""
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    stage_dfs = {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = docs, (docs := materialize(stage(spark, docs, folder)))
    return stage_dfs


@pytest.mark.parametrize(
    ("name", "gone", "new"),
    [
        ("toxicity", TOXIC_ROWS, []),
        (
            "line_dedup",
            BANNER_ROWS[:-1],
            [(doc_id, text.partition("\n")[2]) for doc_id, text in BANNER_ROWS[:-1]],
        ),
        ("near_duplicates", [*DUPLICATE_ROWS, edge_case_rows()[-2]], []),
        ("decontamination", CONTAMINATED_ROWS, []),
    ],
)
def test_stage_changes_only_expected_rows(steps, name, gone, new):
    before, after = (Counter(collect_rows(docs)) for docs in steps[name])
    assert steps[name][0].dtypes == steps[name][1].dtypes
    assert_same_rows([row[:2] for row in (before - after).elements()], gone)
    assert_same_rows([row[:2] for row in (after - before).elements()], new)
    assert all(row[-1] == len(row[1]) for row in after if row[1] is not None)


def test_source_mix_repeats_remaining_documents(steps):
    before, after = (collect_rows(docs) for docs in steps["source_mix"])
    assert {row[:-1] for row in after} < set(before)
    assert {row[-1] for row in after} == {1, 2} and len(set(after)) == len(after) > len(
        before
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert mixed_df.columns[-1] == "epoch" and collect_rows(mixed_df) == []
