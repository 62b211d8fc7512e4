"""The message-passing join that every iterative operator uses to send each node's state to its neighbours."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.hot_keys import HotKeys, get_shuffle_partitions
from linkloom.plans.scratch import LoopState

Step = Callable[[DataFrame], DataFrame]

# Number of steps chained into one Spark plan between checkpoints of the loop state.
STEPS_PER_CHECKPOINT = 5

_TARGET_MESSAGES_PER_TASK = 1_000_000
_MAX_MESSAGES_PER_TASK = 20_000_000

# Each task holds its state partition in a hash table, which cannot spill.
# STATE_ROW_BYTES is the approximate per-row overhead, excluding the values.
_MAX_STATE_BYTES_PER_TASK = 64 << 20
STATE_ROW_BYTES = 64


class Arcs:
    """Arcs (src, dst, ...) between non-negative node ids, partitioned by source once and cached across iterations.

    Each iteration then shuffles only the node state. Arcs from hubs are salted across many partitions, and
    each partition is sorted by destination, so that messages to one node are combined before the shuffle.
    A lost partition is recomputed from the materialized graph. Use as a context manager to release the cache.

    The number of `partitions` is derived from `max_messages`, the maximum sent in one step, and `state_bytes`,
    the total size of the state.
    """

    def __init__(
        self, df: DataFrame, hubs: HotKeys, max_messages: int, state_bytes: int
    ) -> None:
        self._spark = df.sparkSession
        self._hubs = hubs
        self._key = ["src", "salt"] if hubs else ["src"]
        self.partitions = self._partitions_for(max_messages, state_bytes)
        df = hubs.spread(df, ["src"], df.columns) if hubs else df
        self._rows = df.repartition(self.partitions, *self._key).sortWithinPartitions(
            "dst"
        )

    def __enter__(self) -> Arcs:
        cache_eagerly(self._rows)
        return self

    def __exit__(self, *error: object) -> None:
        self._rows.unpersist()

    def send(self, state: DataFrame, every_arc: bool = False) -> DataFrame:
        """Send each state row (id, ...) along its node's outgoing arcs.

        The result has the arc and state columns, with `id` as the destination and `src` as the source.
        With `every_arc`, arcs whose source has no state row are kept with null state columns.
        """
        messages = self._join(
            state.withColumnRenamed("id", "src"), "left" if every_arc else "inner"
        )
        return messages.withColumnRenamed("dst", "id")

    def send_and_keep(self, state: DataFrame, should_send: Column) -> DataFrame:
        """Send the state rows matching `should_send`, and also retain every row at its own node, flagged `stays`.

        The state is read once. Retained rows pass through the join with a negative key, so they match no arc.
        """
        copies = state.withColumn("stays", F.explode(F.lit([True, False]))).filter(
            F.col("stays") | should_send
        )
        src = F.when(F.col("stays"), F.bitwise_not("id")).otherwise(F.col("id"))
        joined = self._join(copies.withColumn("src", src), "right").filter(
            F.col("stays") | F.col("dst").isNotNull()
        )
        return joined.withColumn("id", F.coalesce("dst", "id")).drop("src", "dst")

    def _join(self, src_state: DataFrame, how: str) -> DataFrame:
        if self._hubs:
            src_state = self._hubs.replicate(src_state, ["src"])
        if self._hubs or self.partitions != get_shuffle_partitions(self._spark):
            src_state = src_state.repartition(self.partitions, *self._key)
        return self._rows.join(src_state.hint("shuffle_hash"), self._key, how)

    def _partitions_for(self, max_messages: int, state_bytes: int) -> int:
        """Return the session's shuffle partition count, adjusted if excessive or too low for the join's hash tables."""
        max_useful = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(max_messages / _TARGET_MESSAGES_PER_TASK),
        )
        min_required = max(
            max_messages / _MAX_MESSAGES_PER_TASK,
            state_bytes / _MAX_STATE_BYTES_PER_TASK,
        )
        return max(
            min(get_shuffle_partitions(self._spark), max_useful),
            math.ceil(min_required),
        )


def cache_eagerly(df: DataFrame) -> DataFrame:
    """Persist `df` and populate the cache now, so that each chained step does not start its own job to do so."""
    df.persist().select().write.format("noop").mode("append").save()
    return df


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply steps lazily. Each must read its input only once, or the plan doubles with every step."""
    for step in steps:
        df = step(df)
    return df


def iterate(initial_state: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Run the steps, checkpointing the state every `STEPS_PER_CHECKPOINT` steps and after the last one."""
    state = LoopState(initial_state)
    for offset in range(0, len(steps), STEPS_PER_CHECKPOINT):
        state.advance(
            apply_steps(state.rows, steps[offset : offset + STEPS_PER_CHECKPOINT])
        )
    return state.rows
