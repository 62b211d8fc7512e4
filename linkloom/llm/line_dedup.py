"""Remove boilerplate by deduplicating long lines shared by many documents, keeping them in only one document.

`deduplicate_lines` processes a whole corpus. For incremental processing, maintain a `LineIndex`, `add` the output of
`hash_lines` for each new batch, then call `drop_repeated_lines` on that batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least, require_columns
from linkloom.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from linkloom.llm.tables import LookupTable, pack_rows, unpack_rows
from linkloom.llm.text import (
    WHITESPACE,
    document_key,
    fingerprint,
    lower_ascii,
    null_to_empty,
)
from linkloom.plans.scratch import materialize_with_metrics, new_scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_LINES_PER_BUCKET = 2_000_000


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Remove repeated lines from `text`, adding `n_lines` (the original line count) and `n_dropped`.

    Texts are split on line feeds. A line's key is the trimmed line with A-Z lowercased. If a key has at least
    `min_chars` code points and appears under at least `min_documents` ids, its lines are kept only under the largest
    of those ids. The corpus is indexed in `batches` id ranges in descending order, so the result does not depend on
    the number of batches.

    A null or empty text counts as one empty line, and a document with all lines removed is kept with an empty text.
    Rows with the same id count as one document, and null sorts as the smallest id.
    """
    require_at_least(1, min_documents=min_documents, batches=batches)
    spark = docs.sparkSession

    def compute_lines_to_drop() -> DataFrame:
        quantiles = F.percentile_approx(
            "doc_id", [i / batches for i in range(batches)], 100
        )
        lines, metrics = materialize_with_metrics(
            hash_lines(docs, min_chars), count=F.count("*"), cuts=quantiles
        )
        n_buckets = max(
            math.ceil(metrics["count"] / _LINES_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        index = LineIndex(spark, new_scratch_path(spark, "lines"), n_buckets)
        boundaries = sorted(set((metrics["cuts"] or [])[1:]))
        line_batch_id = sum(
            (
                F.when(F.col("doc_id") >= boundary, 0).otherwise(1)
                for boundary in boundaries
            ),
            F.lit(0),
        )
        for batch_id in range(len(boundaries) + 1):
            index.add(lines.filter(line_batch_id == batch_id), batch_id)
        return _find_lines_to_drop(lines, index, min_documents)

    return _remove_lines(
        docs, LookupTable.computed(spark, compute_lines_to_drop, 4 * F.size("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove repeated lines as in `deduplicate_lines`, using the counts and owners from all batches in `index`."""
    lines_to_drop = _find_lines_to_drop(
        hash_lines(docs, min_chars), index, min_documents
    )
    return _remove_lines(docs, LookupTable.of(lines_to_drop, 4 * F.size("dropped")))


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return (document, doc_id, line_no, high, low) for each line whose key meets `min_chars`. `line_no` is zero-based."""
    require_columns(docs, "documents", "doc_id", "text")
    keyed = docs.select(document_key(), "doc_id", "text")
    lines = keyed.select(
        "document",
        "doc_id",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    key = F.btrim("line", F.lit(WHITESPACE))
    lines = lines.filter(F.length(key) >= min_chars).withColumn("key", lower_ascii(key))
    return lines.select("document", "doc_id", "line_no", *fingerprint("key"))


def _find_lines_to_drop(
    lines: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    frequent = LookupTable.of(index.frequent(min_documents)).join(
        lines, LINE_HASH_COLUMNS, spread_by=["document", "line_no"]
    )
    duplicates = frequent.filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
    return duplicates.groupBy("document").agg(F.collect_set("line_no").alias("dropped"))


def _remove_lines(docs: DataFrame, lines_to_drop: LookupTable) -> DataFrame:
    joined = lines_to_drop.join(pack_rows(docs), ["document"], "left").select(
        "row",
        F.split(null_to_empty("row.text"), "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return unpack_rows(
        joined,
        text=F.array_join(
            F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("dropped").cast("long"),
    )
