"""A smoothed word unigram model over the whole corpus, used as the baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_columns
from linkloom.llm.corpus_counts import CorpusCountPass
from linkloom.llm.words import TokenizedTexts, hash_words
from linkloom.plans.scratch import materialize_with_metrics

# Encodes a batch of tokenized texts as one binary value per text.
Encoder = Callable[[TokenizedTexts], pa.Array]


def unigram_scores(
    docs: DataFrame, is_train: Column, encode: Encoder, smoothing: float = 0.1
) -> DataFrame:
    """Materialize (doc_id, copies, trains, pieces, n_tokens, n_known, train_tokens, base_score) per distinct row.

    A text's tokens are its words plus an end-of-sequence (EOS) token. They are counted over all rows where `is_train`
    is true, including duplicates. With N total tokens and V distinct tokens, a token with count c adds
    log10((c + smoothing) / (N + smoothing * (V + 1))) to the score, which is 0 if there are no training rows.

    `pieces` is the output of `encode`, computed in the same pass to avoid tokenizing again.
    """
    require_columns(docs, "documents", "doc_id", "text")
    df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(is_train, F.lit(False)).alias("trains"),
    )
    text_bytes = (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    )
    train_weight = F.when(F.col("trains"), F.col("copies"))
    doc_stats, metrics = materialize_with_metrics(
        _WordCounts(encode, smoothing).run(df, text_bytes),
        ends=F.sum(train_weight),
        words=F.sum(train_weight * F.col("n_words")),
        # Each of a word's c occurrences contributes 1/c, so this sum is the number of distinct words.
        distinct=F.sum(train_weight * F.col("novelty")),
    )
    n_eos, n_words, n_distinct = (
        round(metrics[name] or 0) for name in ("ends", "words", "distinct")
    )
    normalizer = n_words + n_eos + smoothing * (n_distinct + bool(n_eos) + 1)
    n_tokens = F.col("n_words") + 1
    return doc_stats.select(
        "doc_id",
        "copies",
        "trains",
        "pieces",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_eos > 0)).alias("n_known"),
        F.lit(n_words + n_eos).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(n_eos + smoothing)
            - n_tokens * math.log10(normalizer)
        ).alias("base_score"),
    )


@dataclass(frozen=True)
class _WordCounts(CorpusCountPass):
    encode: Encoder
    smoothing: float

    schema = (
        "doc_id long, copies long, trains boolean, pieces binary, "
        "n_words long, n_known long, log_counts double, novelty double"
    )

    def tally(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(block["text"])
        token_hashes, token_indices = np.unique(
            hash_words(words.vocabulary), return_inverse=True
        )
        weights = np.repeat(
            block["copies"].to_numpy() * block["trains"].to_numpy(), words.ids.lengths
        )
        return token_hashes, np.bincount(
            token_indices[words.ids.values], weights, len(token_hashes)
        )

    def finish(self, block: pa.Table, totals: np.ndarray) -> pa.Table:
        words = TokenizedTexts.of(block["text"])
        counts = totals[np.unique(hash_words(words.vocabulary), return_inverse=True)[1]]

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return words.ids.holding(word_values[words.ids.values]).reduce()

        return pa.table(
            {
                **{name: block[name] for name in ("doc_id", "copies", "trains")},
                "pieces": self.encode(words),
                "n_words": words.ids.lengths,
                "n_known": sum_per_text(counts > 0),
                "log_counts": sum_per_text(np.log10(counts + self.smoothing)),
                "novelty": sum_per_text(1 / np.maximum(counts, 1)),
            }
        )
