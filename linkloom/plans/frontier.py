"""Frontier-based iteration: only newly changed rows send messages, and only the affected rows are shuffled.

The state has two parts. The settled state is cached, partitioned by key, and used only for lookups. The delta holds
the rows touched since the last compaction and is carried through every superstep. Once carrying its inactive rows
has cost as much as rewriting the settled state would, they are compacted into the settled state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.arcs import (
    STEPS_PER_CHECKPOINT,
    Arcs,
    Step,
    cache_eagerly,
    apply_steps,
)
from linkloom.plans.scratch import LoopState

# One superstep. Takes the delta and a lookup step that attaches each key's settled row as the struct `settled`.
Hop = Callable[[DataFrame, Step], DataFrame]


def iterate_until_converged(
    arcs: Arcs, initial_df: DataFrame, key: Sequence[str], hop: Hop, is_active: Column
) -> DataFrame:
    """Apply `hop` until no row is active, and return the latest version of every row."""
    key = list(key)
    delta = LoopState(initial_df)
    settled = LoopState(initial_df.limit(0))
    settled_df, settled_count, carry_cost = settled.rows, 0, 0

    def lookup_settled(df: DataFrame) -> DataFrame:
        lookup_df = settled_df.select(
            *key, F.struct(settled_df.drop(*key).columns).alias("settled")
        )
        affected_df = df.repartition(arcs.partitions, *key) if settled_count else df
        return lookup_df.join(affected_df.hint("shuffle_hash"), key, "right")

    try:
        while True:
            next_delta_df = apply_steps(
                delta.rows, [lambda df: hop(df, lookup_settled)] * STEPS_PER_CHECKPOINT
            )
            counts = delta.advance(
                next_delta_df,
                active=F.count_if(is_active),
                quiet=F.count_if(~is_active),
            )
            merged_df = settled.rows.join(delta.rows, key, "anti").unionByName(
                delta.rows
            )
            if not counts["active"]:
                return merged_df
            carry_cost += counts["quiet"] * STEPS_PER_CHECKPOINT
            if carry_cost > settled_count and counts["quiet"] > counts["active"]:
                settled_df.unpersist()
                settled_count, carry_cost = (
                    settled.advance(merged_df, count=F.count("*"))["count"],
                    0,
                )
                settled_df = cache_eagerly(
                    settled.rows.repartition(arcs.partitions, *key)
                )
                delta.rows = delta.rows.filter(is_active)
    finally:
        settled_df.unpersist()


def propagate_minimum(
    arcs: Arcs, seeds: DataFrame, message: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Propagate values from `seeds` (*by, id, value) until no node receives a smaller one.

    `message` computes the candidate value for an arc's receiver from the sender's `value` and the arc's columns. Null
    messages are ignored. Only nodes that have just improved send messages. Each `by` group propagates independently.
    """
    key = [*by, "id"]
    own_value = F.when(F.col("stays"), F.col("value"))

    def relax_arcs(delta_df: DataFrame, lookup_settled: Step) -> DataFrame:
        messages_df = arcs.send_and_keep(delta_df, F.col("improved")).filter(
            own_value.otherwise(message).isNotNull()
        )
        min_df = messages_df.groupBy(key).agg(
            F.min(own_value.otherwise(message)).alias("best"),
            F.min(own_value).alias("own"),
        )
        previous = F.coalesce("own", "settled.value")
        improved = previous.isNull() | (F.col("best") < previous)
        return lookup_settled(min_df).select(
            *key, F.least("best", previous).alias("value"), improved.alias("improved")
        )

    initial_df = seeds.select(*key, "value", F.lit(True).alias("improved"))
    return iterate_until_converged(
        arcs, initial_df, key, relax_arcs, F.col("improved")
    ).drop("improved")
