"""Train a toxicity classifier on labelled documents and score full texts."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import require_at_least, require_columns
from linkloom.llm.optimizer import Weights
from linkloom.llm.tables import LookupTable
from linkloom.llm.toxicity_model import ToxicityModel, ToxicitySettings
from linkloom.llm.words import chunks
from linkloom.plans.scratch import materialize_with_metrics, scratch_scope
from linkloom.plans.small_tables import union_by_name

TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    sample_documents: int = 3000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train on the documents that appear in `labels` (doc_id, label), as returned by `resolve_binary_labels`.

    Takes a seeded sample of full texts, capped per class at `sample_documents` ids and `sample_bytes` of text. With
    fewer than two classes, all non-blank texts get the same score, which exceeds 0.5 only if all labels are 1.
    """
    require_columns(docs, "documents", "doc_id", "text")
    require_at_least(1, sample_documents=sample_documents, sample_bytes=sample_bytes)
    with scratch_scope(docs.sparkSession):
        matched = labels.select("doc_id", "label").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        matched, metrics = materialize_with_metrics(
            matched, count=F.count("*"), toxic=F.count_if(F.col("label") == 1)
        )
        id_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
        strata = [
            matched.filter(F.col("label") == label)
            .orderBy(id_hash)
            .limit(sample_documents)
            for label in (0, 1)
        ]
        texts = LookupTable.of(union_by_name(*strata)).join(
            docs.select("doc_id", "text"), ["doc_id"]
        )
        texts = texts.filter(F.octet_length("text") <= sample_bytes).distinct()
        cumulative_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("label").orderBy(id_hash, "text")
        )
        sample = texts.withColumn("through", cumulative_bytes).filter(
            F.col("through") <= sample_bytes
        )
        return _fit_on_executor(
            sample, (metrics["toxic"] + 0.1) / (metrics["count"] + 1), settings
        )


def predict_toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Return the toxicity probability over all windows of the text, without truncation; 0 for null or blank text."""

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in chunks(texts)])
        )

    return toxicity_score(text)


def _fit_on_executor(
    sample: DataFrame, prior: float, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on an executor, which can spare the few hundred megabytes required, and collect only the weights."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [("label", "ascending"), ("through", "ascending")]
        )
        model = ToxicityModel.fit(
            table["text"].combine_chunks(), table["label"].to_numpy(), prior, settings
        )
        yield pa.record_batch(
            {"packed": [pickle.dumps((model.known, model.weights.arrays()))]}
        )

    model_rows = (
        sample.select("label", "through", "text")
        .coalesce(1)
        .mapInArrow(fit, "packed binary")
        .collect()
    )
    if not model_rows:
        return ToxicityModel.fit(
            pa.array([], pa.string()), np.zeros(0, np.int32), prior, settings
        )
    known_hashes, weight_arrays = pickle.loads(model_rows[0].packed)
    return ToxicityModel(settings, known_hashes, Weights.of(weight_arrays))
