"""Predefined queries that run the operators on corpus tables. Each takes a SparkSession and the data directory.

Where a query can be expressed in SQL, a `..._SQL` constant next to the function gives the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.jaccard import JaccardJoin
from linkloom.llm.language_model import score_documents
from linkloom.llm.line_dedup import deduplicate_lines
from linkloom.llm.mixing import mix_sources, assign_cyclic_weights
from linkloom.llm.neighbours import nearest_neighbours
from linkloom.llm.quality import document_statistics, fit_quality
from linkloom.llm.tables import resolve_binary_labels, read_table
from linkloom.llm.text import is_held_out
from linkloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, predict_toxicity
from linkloom.plans.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped boilerplate line counts, and a SHA-256 of the remaining text."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), frequent AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(owner <> doc_id, false) AS dropped FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (phrase, size)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, at 80% Jaccard similarity on five-word shingles."""
    groups = JaccardJoin(read_table(spark, data_dir, "documents")).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an attention model and a unigram model, both trained on a 90% split."""
    held_out = is_held_out(10)
    scores = score_documents(read_table(spark, data_dir, "documents"), trains=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, queries=vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read the labels of the training split. One in five documents is held out for evaluation."""
    return resolve_binary_labels(
        read_table(spark, data_dir, "labels").filter(~is_held_out(LABEL_FOLDS)),
        label_col,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(
        docs.select("doc_id", predict_toxicity(model).alias("score")),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. The low threshold keeps borderline documents."""
    docs = read_table(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", document_statistics().alias("statistics"))
    )
    model = fit_quality(
        features.join(read_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _to_predictions(
        features.select("doc_id", model.score("statistics").alias("score")),
        QUALITY_THRESHOLD,
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(LABEL_FOLDS).alias("held_out"), "score", predicted
    )
