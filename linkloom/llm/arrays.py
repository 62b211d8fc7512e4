"""NumPy helpers for Spark tasks: ragged arrays, Arrow serialization and vector aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously in one array."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> RaggedArray:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            np.array([len(row) for row in rows], np.int64),
        )

    @classmethod
    def from_binary(cls, column: ArrowColumn, dtype: DTypeLike) -> RaggedArray:
        """Deserialize a binary column produced by `to_binary`."""
        lengths = (
            pc.binary_length(column).to_numpy().astype(np.int64)
            // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(column.to_pylist()), dtype), lengths)

    def to_binary(self) -> pa.Array:
        """Serialize each row to one binary value, so Spark can transfer it without per-element overhead."""
        offsets = pa.array(
            np.append(self.starts, len(self.values)) * self.values.itemsize, pa.int32()
        )
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[
            self.starts[index] : self.starts[index] + self.lengths[index]
        ]

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[concat_ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row lengths and the given values."""
        return RaggedArray(values, self.lengths)

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `operation`. Empty rows yield zero."""
        is_nonempty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.starts[is_nonempty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def windows(self, width: int, stride: int, fill: int) -> RaggedArray:
        """Split each row into sliding windows that start `stride` apart, padding the last one with `fill`."""
        window_counts = np.maximum(-((width - self.lengths) // stride), 0) + 1
        padded_lengths = (window_counts - 1) * stride + width
        row_offsets = np.cumsum(padded_lengths) - padded_lengths
        padded = np.full(padded_lengths.sum() + width, fill, self.values.dtype)
        padded[concat_ranges(row_offsets, self.lengths)] = self.values
        window_starts = (
            np.repeat(row_offsets, window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        return RaggedArray(
            np.lib.stride_tricks.sliding_window_view(padded, width)[window_starts],
            window_counts,
        )


def sum_vectors(df: DataFrame, col_name: str, size: int) -> np.ndarray:
    """Sum an array column element-wise on the executors. Return zeros if there are no rows."""
    elements = df.select(F.posexplode(col_name).alias("index", "value"))
    sums = elements.groupBy("index").agg(F.sum("value").alias("sum")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["sum"].to_numpy()
    return total


def vector_to_record_batch(col_name: str, vector: np.ndarray) -> pa.RecordBatch:
    """Wrap a task's partial sum for `sum_vectors` in a single-row record batch, as an array of doubles."""
    return pa.record_batch({col_name: pa.array([vector.astype(np.float64)])})
