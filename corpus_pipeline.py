"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.jaccard import drop_near_duplicates
from linkloom.llm.line_dedup import deduplicate_lines
from linkloom.llm.mixing import mix_sources, repeat_documents, assign_cyclic_weights
from linkloom.llm.queries import SOURCE_WEIGHTS, read_training_labels
from linkloom.llm.tables import pack_rows, read_table, unpack_rows
from linkloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, predict_toxicity
from linkloom.plans.scratch import LoopState


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return docs.filter(predict_toxicity(model) < TOXICITY_THRESHOLD)


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove frequently repeated lines from all but one document and update `n_chars`. No documents are dropped."""
    cleaned = deduplicate_lines(_select_with_row_struct(docs))
    updates = {"text": cleaned.text} | (
        {"n_chars": F.length(cleaned.text)} if "n_chars" in docs.columns else {}
    )
    is_changed = cleaned.n_dropped > 0
    return unpack_rows(
        cleaned,
        **{
            name: F.when(is_changed, new).otherwise(cleaned.row[name])
            for name, new in updates.items()
        },
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_docs = find_contamination(
        _select_with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_docs.filter(~flagged_docs.contaminated))


def apply_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per sampled copy, numbered by `epoch`."""
    repeated = repeat_documents(
        mix_sources(
            _select_with_row_struct(docs, "source"),
            assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        )
    )
    return unpack_rows(repeated, epoch=repeated.epoch)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("source_mix", apply_source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to Parquet and read by the next."""
    corpus = LoopState(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        corpus.advance(stage(spark, corpus.rows, sf_dir))
    return corpus.rows


def _select_with_row_struct(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so that output columns cannot overwrite it."""
    return pack_rows(docs).select(
        "row", *[f"row.{name}" for name in ("doc_id", "text", *extra_columns)]
    )
