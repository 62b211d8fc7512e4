"""Compute corpus-wide token counts for each text when the vocabulary is too large to broadcast.

Texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its token counts and shuffles them
as packed arrays to buckets by token hash. Each bucket sums the counts and returns the totals in request order, so the
tokens need not be shuffled back. Even a token present in every text is sent only once per block, which keeps buckets
balanced regardless of skew.

More buckets mean fewer tokens per packed row. In the worst case, at terabyte scale, there is one row per token, as in
a plain aggregation.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import RaggedArray
from linkloom.llm.words import CHUNK_BYTES
from linkloom.plans.hot_keys import get_shuffle_partitions

_MIN_BLOCK_BYTES = 1 << 18
_MAX_BLOCKS_PER_TASK = 32


class CorpusCountPass(ABC):
    """Base class for per-block processing with corpus-wide counts. Blocks hold distinct rows with a `copies` count."""

    # A narrower key type causes a few hash collisions, and counts saturate at the maximum of their type. In both cases
    # all blocks receive the same total for a token.
    key_type: type = np.uint64
    count_type: type = np.int64

    # Output schema of `finish`.
    schema: str

    @abstractmethod
    def tally(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the block's distinct tokens in ascending order, and their partial counts."""

    @abstractmethod
    def finish(self, block: pa.Table, totals: np.ndarray) -> pa.Table:
        """Compute the block's output from the corpus-wide count of each token returned by `tally`."""

    def run(self, df: DataFrame, text_bytes: int) -> DataFrame:
        """Process all blocks and return their output. The input size `text_bytes` determines the number of blocks."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(text_bytes / CHUNK_BYTES),
            min(cores, text_bytes // _MIN_BLOCK_BYTES),
            1,
        )
        n_tasks = max(
            min(n_blocks, get_shuffle_partitions(df.sparkSession)),
            math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK),
        )

        def build_count_requests(block: pa.Table) -> pa.Table:
            tokens, counts = self.tally(block)
            buckets, lengths = np.unique(
                (tokens >> 32) * n_blocks >> 32, return_counts=True
            )
            return pa.table(
                {
                    "bucket": buckets.astype(np.int32),
                    "asker": np.full(len(buckets), block["block"][0].as_py(), np.int32),
                    "keys": RaggedArray(
                        tokens.astype(self.key_type), lengths
                    ).to_binary(),
                    "counts": RaggedArray(self._saturated(counts), lengths).to_binary(),
                }
            )

        def sum_counts(bucket: pa.Table) -> pa.Table:
            counts = RaggedArray.from_binary(bucket["counts"], self.count_type)
            _, token_indices = np.unique(
                RaggedArray.from_binary(bucket["keys"], self.key_type).values,
                return_inverse=True,
            )
            totals = self._saturated(np.bincount(token_indices, counts.values))[
                token_indices
            ]
            return bucket.select(["bucket", "asker"]).append_column(
                "totals", counts.holding(totals).to_binary()
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            totals = RaggedArray.from_binary(
                responses.sort_by("bucket")["totals"], self.count_type
            ).values
            # Row order after a shuffle is nondeterministic, so sort to make the output reproducible.
            return self.finish(
                block.sort_by([(name, "ascending") for name in block.column_names]),
                totals,
            )

        with_block = df.withColumn(
            "block", F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks)).cast("int")
        )
        distinct = (
            with_block.repartitionById(n_tasks, "block")
            .groupBy(with_block.columns)
            .agg(F.count("*").alias("copies"))
        )
        blocks = distinct.groupBy("block")
        requests = blocks.applyInArrow(
            build_count_requests, "bucket int, asker int, keys binary, counts binary"
        )
        buckets = requests.repartitionById(n_tasks, "bucket").groupBy("bucket")
        responses = buckets.applyInArrow(
            sum_counts, "bucket int, asker int, totals binary"
        ).repartitionById(n_tasks, "asker")
        return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
            finalize_block, self.schema
        )

    def _saturated(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, np.iinfo(self.count_type).max).astype(self.count_type)
