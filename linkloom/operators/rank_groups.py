"""PageRank for many independent graphs, such as one per day, that each fit in a single task.

One shuffle co-locates each graph's pairs, and all iterations then run without further shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import null_to_zero
from linkloom.operators.graph import Digraph
from linkloom.plans.bundles import pack_bundles, unpack_bundles

# Per-task memory limit for a graph's pairs. Each pair takes the size of its node names plus _PAIR_BYTES.
MOST_GROUP_BYTES = 384 << 20
_PAIR_BYTES = 18

# Node names are dictionary-encoded one bucket at a time to keep the hash table small.
_NUM_BUCKETS = 16
_NODES_PER_BATCH = 100_000


def find_oversized_groups(graph: Digraph) -> list[int]:
    """Return the hashes of the `by` keys whose graphs are too large for one task."""
    group_bytes = F.sum(F.octet_length("src") + F.octet_length("dst") + _PAIR_BYTES)
    oversized_df = (
        graph.pairs.groupBy(F.xxhash64(*graph.by))
        .agg(group_bytes.alias("size"))
        .filter(F.col("size") > MOST_GROUP_BYTES)
    )
    return [key_hash for key_hash, _ in oversized_df.collect()]


def influences(
    pairs: DataFrame,
    group_cols: tuple[str, ...],
    iterations: int,
    damping: float,
    tasks: int,
) -> DataFrame:
    """Compute each endpoint's influence and its graph's node count from weighted pairs (*group_cols, node, influence, size)."""

    def rank_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        names, src_indices, dst_indices, weights = _numbered(
            pa.concat_tables(unpack_bundles(batches))
        )
        out_weights = np.bincount(src_indices, weights, len(names))
        weights /= np.where(out_weights == 0, np.inf, out_weights)[src_indices]
        influence = np.ones(len(names))
        for _ in range(iterations):
            influence = np.bincount(
                dst_indices, influence[src_indices] * weights, len(names)
            )
            influence *= damping
            influence += 1.0 - damping
        for batch in pa.table({"node": names, "influence": influence}).to_batches(
            _NODES_PER_BATCH
        ):
            *keys, size = (
                pa.repeat(value, batch.num_rows) for value in (*group_key, len(names))
            )
            yield pa.record_batch(
                [*keys, *batch.columns, size],
                [*group_cols, "node", "influence", "size"],
            )

    bucket_cols = [
        F.pmod(F.hash(endpoint), F.lit(_NUM_BUCKETS))
        .cast("tinyint")
        .alias(f"{endpoint}_lot")
        for endpoint in ("src", "dst")
    ]
    bucketed_df = pairs.select(
        *group_cols,
        "src",
        "dst",
        null_to_zero("weight").cast("double").alias("weight"),
        *bucket_cols,
    )
    schema_df = pairs.select(
        *group_cols,
        F.col("src").alias("node"),
        F.expr("0D AS influence"),
        F.expr("0L AS size"),
    )
    return (
        pack_bundles(bucketed_df, group_cols)
        .repartition(tasks, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(rank_group, schema_df.schema.toNullable())
    )


def _numbered(
    pairs: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the endpoints and return the distinct names, source indices, destination indices and weights."""
    endpoints = pa.chunked_array([*pairs["src"].chunks, *pairs["dst"].chunks])
    bucket_ids = np.concatenate(
        [pairs["src_lot"].to_numpy(), pairs["dst_lot"].to_numpy()]
    )
    indices = np.empty(len(endpoints), np.int32)
    names = []
    for bucket_id in range(_NUM_BUCKETS):
        mask = bucket_ids == bucket_id
        encoded = (
            endpoints.filter(mask)
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        indices[mask] = encoded.indices.to_numpy() + sum(map(len, names))
        names.append(encoded.dictionary)
    return (
        pa.chunked_array(names),
        *np.split(indices, 2),
        np.array(pairs["weight"].to_numpy()),
    )
