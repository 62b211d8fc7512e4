"""Sample sources to match target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source contributes full passes over its documents, plus one partial
pass that samples documents in seeded hash order until the target is met. The text is never shuffled: the partial pass
reduces to one hash cutoff per source, computed from cumulative word counts over hash-range buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_columns
from linkloom.functions.numbers import safe_divide
from linkloom.llm.tables import LookupTable, pack_rows, unpack_rows
from linkloom.llm.text import null_to_empty, word_count
from linkloom.plans.scratch import materialize, materialize_with_metrics

# Split the hash range into 2**12 buckets (bands), so that a task sorts at most 1/4096 of a source.
_BAND_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `copies` and `taken` columns to the documents. All sizes are in words.

    A budget of `budget_share` times the corpus size is allocated according to `weights` (source, weight), with each
    source capped at `max_epochs` times its own size. A source's total `taken` is within half a document of its
    `target`. The result is deterministic for a given `seed`, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight rows
    for a source are summed. If the budget exceeds the sum of the caps, every source gets its cap. Documents with no
    words are never sampled. Duplicate rows (same id and text) are all counted and get the same number of copies.
    """
    require_columns(docs, "documents", "doc_id", "text", "source")
    require_columns(weights, "weights", "source", "weight")
    if budget_share < 0 or max_epochs <= 0:
        raise InputError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    hashed_docs = pack_rows(docs).select(
        "row",
        _source_join_key("row.source"),
        word_count("row.text").alias("size"),
        F.xxhash64(F.lit(seed), "document").alias("draw"),
    )

    def build_sampling_plan() -> DataFrame:
        sizes, metrics = materialize_with_metrics(
            hashed_docs.drop("row"), words=F.sum("size")
        )
        positive_weights = (
            weights.filter(F.col("weight") > 0)
            .groupBy(_source_join_key("source"))
            .agg(F.sum("weight").alias("weight"))
        )
        sources = (
            sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(positive_weights, "origin", "left")
        )
        targets = water_fill(
            materialize(sources), budget_share * (metrics["words"] or 0), max_epochs
        )
        targets = targets.withColumn(
            "passes", F.floor(safe_divide("target", "source_size"))
        )
        return targets.join(_compute_sampling_cutoffs(sizes, targets), "origin", "left")

    docs_with_plan = LookupTable.computed(
        docs.sparkSession, build_sampling_plan, _source_name_bytes()
    ).join(hashed_docs, ["origin"], spread_by=["draw"])
    in_partial_pass = F.when(F.col("draw") <= F.col("cut_off"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("passes") + in_partial_pass).otherwise(0)
    passthrough_columns = {
        name: F.col(name) for name in ("size", "source_size", "target")
    }
    return unpack_rows(
        docs_with_plan,
        **passthrough_columns,
        copies=copies,
        taken=copies * F.col("size"),
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `epoch` column."""
    return mix.withColumn(
        "epoch", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column to (source_size, weight) by capped water-filling. A null weight gives a target of 0.

    Allocations above their cap are clamped and the remaining budget is redistributed, until none exceeds its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weighted_sources = sources.filter(F.col("weight").isNotNull())
    level = 0.0
    while math.isfinite(level):
        is_capped = F.col("weight") * level > cap
        capped_total, uncapped_weight = weighted_sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / float(uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn(
        "target", F.least(F.coalesce(F.col("weight") * level, F.lit(0.0)), cap)
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `pattern` round-robin to distinct sources in code point order, nulls last.

    Sources can have high cardinality (e.g. web hosts), so they are numbered per range partition, not in a single task.
    """
    if not pattern:
        raise InputError("the pattern needs at least one weight")
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    with_ids = materialize(sorted_sources.withColumns(id_columns))
    # One row per sort partition, which keeps both the unpartitioned window and the broadcast small.
    partition_stats = with_ids.groupBy("range").agg(
        F.count("*").alias("count"), F.max("number").alias("last")
    )
    offset = F.sum("count").over(Window.orderBy("range")) - 1 - F.col("last")
    with_offsets = with_ids.join(
        F.broadcast(partition_stats.select("range", offset.alias("shift"))), "range"
    )
    pattern_index = ((F.col("number") + F.col("shift")) % len(pattern)).cast("int")
    return with_offsets.select(
        "source",
        F.get(F.lit([float(value) for value in pattern]), pattern_index).alias(
            "weight"
        ),
    )


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("origin")


def _source_name_bytes() -> Column:
    return F.octet_length(null_to_empty("origin.source"))


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (origin, cut_off), the partial pass's maximum hash. A document is sampled if at least half of it fits."""

    def words_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - F.col("size")

    banded = sizes.withColumn("band", F.shiftright("draw", 64 - _BAND_BITS))
    bands = (
        banded.groupBy("origin", "band")
        .agg(F.sum("size").alias("size"))
        .join(targets, "origin")
    )
    bands = bands.withColumn(
        "room",
        F.col("target") - F.col("passes") * F.col("source_size") - words_before("band"),
    )
    cutoff_bands = bands.filter(
        (F.col("room") > 0) & (F.col("room") <= F.col("size"))
    ).select("origin", "band", "room")
    candidates = LookupTable.of(cutoff_bands, _source_name_bytes()).join(
        banded, ["origin", "band"]
    )
    candidates = candidates.groupBy("origin", "band", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    within_budget = words_before("draw") + F.col("size") / 2 <= F.col("room")
    candidate_cutoff = F.when(within_budget, F.col("draw")).otherwise(
        F.shiftleft("band", 64 - _BAND_BITS)
    )
    return (
        candidates.withColumn("reach", candidate_cutoff)
        .groupBy("origin")
        .agg(F.max("reach").alias("cut_off"))
    )
