"""Approximate nearest neighbour search by inner product, using LSH prefix forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Queries are
partitioned into blocks. Each task indexes one shard and searches it for one block; results are then merged across
shards. The search budget is calibrated by measuring recall against brute force on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import require_at_least, require_columns, require_fraction
from linkloom.llm.arrays import RaggedArray
from linkloom.llm.prefix_forest import PrefixForest
from linkloom.plans.ranking import top_k_per_group
from linkloom.plans.scratch import materialize_with_metrics

_RESULT_SCHEMA = "query_id long, vec_id long, score double, cost double"
_BYTES_PER_STRING = 20
_BYTES_PER_RESULT = 64

# Candidates are gathered and scored in batches that fit in the CPU cache.
_CACHE_BYTES = 1 << 18

_log = logging.getLogger(__name__)


class _Vectors(NamedTuple):
    """The vectors of an index shard or a query block, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Vectors:
        table = table.sort_by("vec_id")
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        return cls(
            table["vec_id"].to_numpy(),
            values.astype(np.float64).reshape(table.num_rows, -1),
        )

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products. Unlike matmul, this uses a fixed summation order, so equal vectors tie exactly."""
        scores = np.empty(len(rows))
        batch_size = _CACHE_BYTES // query.nbytes + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            np.einsum(
                "ij,j->i",
                self.matrix.take(rows[batch], axis=0),
                query,
                out=scores[batch],
            )
        return scores

    def best(
        self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top `k` of the ascending `rows` by score, excluding `query_id`. Ties go to the lower index."""
        rows = rows[self.ids[rows] != query_id]
        if len(rows) <= k:
            return rows
        scores = self.scores(rows, query)
        top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return rows[top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]]


# Takes an index shard and a query block. Returns each query's neighbour row indices and a search cost per neighbour.
_Search = Callable[[_Vectors, _Vectors], tuple[RaggedArray, np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 96,
    probes: int = 200,
    task_bytes: int = 64 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours by inner product, as (query_id, rank, vec_id, score).

    Both inputs need (vec_id, embedding). Every vector is indexed, and a query never matches its own id. Scores are
    exact, in double precision, and ties go to the smaller id. The search budget is calibrated to reach the target
    `recall` on a sample of `probes` queries. Each shard's forest and each query block uses about `task_bytes`.

    Rows are dropped if the id is null, or the vector is null, all zeros or contains a null or non-finite value. Rows
    are deduplicated by id, keeping the greatest vector. Vectors of different dimensions are never compared.
    """
    require_at_least(1, k=k, trees=trees, probes=probes, task_bytes=task_bytes)
    require_fraction(recall=recall)
    vectors, n_shards = _materialize_and_count_partitions(
        vectors, trees * _BYTES_PER_STRING, task_bytes
    )
    queries, n_blocks = _materialize_and_count_partitions(
        queries, k * _BYTES_PER_RESULT, task_bytes
    )

    def search_exact(
        shard: _Vectors, block: _Vectors
    ) -> tuple[RaggedArray, np.ndarray]:
        """Search by brute force. A neighbour's cost is the prefix matches needed to find it, divided by shard size."""
        forest = PrefixForest(shard.matrix, trees, seed)
        rows = np.arange(len(shard.ids))
        neighbours = [
            shard.best(rows, query_id, query, k) for query_id, query in zip(*block)
        ]
        required_matches = [
            forest.matches_needed(query, nearest)
            for query, nearest in zip(block.matrix, neighbours)
        ]
        return RaggedArray.of(neighbours, np.int64), np.concatenate(
            required_matches
        ) / len(rows)

    sample_queries = queries.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(probes)
    matches_per_row = (
        _search_top_k(vectors, n_shards, sample_queries, 1, search_exact, k)
        .agg(F.percentile("cost", recall))
        .first()[0]
        or 0.0
    )
    _log.info(
        "a recall of %.2f takes %.4f matches per indexed row", recall, matches_per_row
    )

    def search_approximate(
        shard: _Vectors, block: _Vectors
    ) -> tuple[RaggedArray, np.ndarray]:
        forest = PrefixForest(shard.matrix, trees, seed)
        candidates = forest.candidates(
            block.matrix, matches_per_row * len(shard.ids), at_least=k + 1
        )
        neighbours = RaggedArray.of(
            [shard.best(rows, *query, k) for rows, *query in zip(candidates, *block)],
            np.int64,
        )
        return neighbours, np.full(len(neighbours.values), matches_per_row)

    return _search_top_k(
        vectors, n_shards, queries, n_blocks, search_approximate, k
    ).drop("cost")


def _materialize_and_count_partitions(
    df: DataFrame, row_overhead_bytes: int, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Materialize the valid, deduplicated rows and return them with the partition count for the target size."""
    require_columns(df, "embeddings", "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated, size=F.sum(8 * F.size("embedding") + row_overhead_bytes)
    )
    return materialized, math.ceil((metrics["size"] or 1) / partition_bytes)


def _search_top_k(
    vectors: DataFrame,
    n_shards: int,
    queries: DataFrame,
    n_blocks: int,
    search: _Search,
    k: int,
) -> DataFrame:
    """Run `search` on every (shard, block) pair and keep the top `k` results per query."""

    def partition_by_task(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        replicated = df.withColumns(
            {
                partition_col: partition_id,
                replica_col: replica_id,
                "length": F.size("embedding"),
            }
        )
        replicated = replicated.withColumn(
            "task", F.col("shard") * n_blocks + F.col("block")
        )
        return replicated.repartitionById(n_shards * n_blocks, "task")

    def search_shard(shard_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
        if not (shard_rows.num_rows and block_rows.num_rows):
            empty_ids = np.empty(0, np.int64)
            empty_floats = np.empty(0)
            return pa.table(
                {
                    "query_id": empty_ids,
                    "vec_id": empty_ids,
                    "score": empty_floats,
                    "cost": empty_floats,
                }
            )
        shard = _Vectors.of(shard_rows)
        block = _Vectors.of(block_rows)
        neighbours, cost = search(shard, block)
        scores = np.concatenate(
            [
                shard.scores(neighbours[row], query)
                for row, query in enumerate(block.matrix)
            ]
        )
        query_ids = block.ids[neighbours.owners()]
        neighbour_ids = shard.ids[neighbours.values]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": neighbour_ids,
                "score": scores,
                "cost": cost,
            }
        )

    grouped_vectors = partition_by_task(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("task", "length")
    grouped_queries = partition_by_task(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("task", "length")
    shard_results = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, _RESULT_SCHEMA
    )
    top_k = top_k_per_group(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score", "cost"
    )
