"""Data structures for `Grid` tasks: sparse node vectors serialized as rows, and adjacency matrix tiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Each row stores one piece (slot range) of the vector keyed by (name, lane).
# `form` specifies the encoding of its `size` entries.
SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "lane": pa.binary(),
        "piece": pa.int32(),
        "slots": pa.binary(),
        "amounts": pa.binary(),
        "form": pa.string(),
        "size": pa.int64(),
        "total": pa.float64(),
    }
)

# Approximate size of the record batches returned to Spark.
_BATCH_BYTES = 4 << 20

# Sparse vector: slots (node indices) in ascending order, and their values.
Vector = tuple[np.ndarray, np.ndarray]
# Secondary key for vectors that share a name. Integers are encoded as ASCII decimal digits.
Lane = int | bytes
NamedVectors = Iterable[tuple[str, Lane, Vector]]


def to_sparse(dense: np.ndarray) -> Vector:
    """Convert a dense array to a sparse vector of its nonzero entries."""
    slots = np.flatnonzero(dense != 0)
    return slots, dense[slots]


def scalar_vector(value: float) -> Vector:
    """Wrap a scalar in a single-entry vector so it is reported in the row's `total` column."""
    return np.zeros(1, np.intp), np.array([value], np.float64)


def sum_by_slot(slots: np.ndarray, values: np.ndarray, length: int) -> Vector:
    """Sum values by slot. The input does not need to be sorted."""
    if 16 * len(slots) > length:
        return to_sparse(np.bincount(slots, values, length))
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    return unique_slots, np.bincount(inverse, values)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)])
        )


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd and prefix it with its uncompressed size in bytes.

    Integers are byte-shuffled first, because most byte planes are nearly constant.
    """
    values = np.ascontiguousarray(values)
    planes = (
        values
        if values.dtype.kind == "f"
        else values.view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_array(data: pa.Buffer, dtype: type | str) -> np.ndarray:
    """Decompress an array produced by `compress_array`."""
    dtype = np.dtype(dtype)
    raw = pa.decompress(
        data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd"
    )
    if dtype.kind == "f":
        return np.frombuffer(raw, dtype)
    return (
        np.stack(np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, -1), axis=1)
        .ravel()
        .view(dtype)
    )


def pack_vectors(
    vectors: NamedVectors, first_piece: int, piece_length: int
) -> pa.Table:
    """Serialize vectors to an Arrow table with one row per non-empty piece of each vector."""
    batches, remaining_bytes = [], 0
    for name, lane, (slots, values) in vectors:
        bounds = (
            np.searchsorted(
                slots, np.arange(slots[-1] // piece_length + 2) * piece_length
            )
            if len(slots)
            else ()
        )
        for piece_index, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                packed = _encode_entries(
                    slots[start:end] - piece_index * piece_length, values[start:end]
                )
                if remaining_bytes <= 0:
                    batches.append([])
                    remaining_bytes = _BATCH_BYTES
                batches[-1].append(
                    (name, _lane_key(lane), first_piece + piece_index, *packed)
                )
                remaining_bytes -= len(packed[0]) + len(packed[1])
    return pa.Table.from_batches(
        [pa.record_batch(list(zip(*rows)), SCHEMA) for rows in batches], SCHEMA
    )


class PackedVectors:
    """Serialized vector rows received by a task, for one piece or a block of `pieces`. Rows are decoded lazily."""

    def __init__(
        self,
        rows: pa.Table,
        piece_length: int,
        pieces: int = 1,
        role: str | None = None,
    ) -> None:
        self.length = piece_length * pieces
        self._slots = rows["slots"]
        self._amounts = rows["amounts"]
        self._parts = defaultdict(list)
        headers = rows.drop_columns(["slots", "amounts"]).to_pylist()
        for row_index, header in sorted(
            enumerate(headers), key=lambda entry: entry[1]["piece"]
        ):
            if header.get("role") == role:
                offset = header["piece"] % pieces * piece_length
                self._parts[header["name"], header["lane"]].append(
                    (row_index, offset, header["form"])
                )

    def lanes(self, name: str) -> list[bytes]:
        """Return the sorted non-empty lanes for the given vector name."""
        return sorted(lane for vector_name, lane in self._parts if vector_name == name)

    def entries(self, name: str, lane: Lane = 0) -> Vector:
        """Concatenate the vector's entries in piece order. Slots may repeat if a piece has multiple rows."""
        parts = [
            self._unpacked(*part)
            for part in self._parts.get((name, _lane_key(lane)), ())
        ]
        return (
            tuple(map(np.concatenate, zip(*parts)))
            if parts
            else (np.empty(0, np.intp), np.empty(0))
        )

    def summed(self, name: str, lane: Lane = 0) -> Vector:
        """Sum the vector's rows into a sparse vector."""
        return sum_by_slot(*self.entries(name, lane), self.length)

    def dense(self, name: str, lane: Lane = 0) -> np.ndarray:
        """Sum the vector's rows into a dense float64 array."""
        return np.bincount(*self.entries(name, lane), self.length).astype(
            np.float64, copy=False
        )

    def mask(self, name: str, lane: Lane = 0) -> np.ndarray:
        """Return a boolean mask of the slots where the vector has an entry."""
        present = np.zeros(self.length, bool)
        present[self.entries(name, lane)[0]] = True
        return present

    def _unpacked(self, row_index: int, offset: int, encoding: str) -> Vector:
        delta_type, stored_type, value_type = encoding
        packed_slots = self._slots[row_index].as_buffer()
        packed_values = self._amounts[row_index]
        if delta_type == "?":
            slots = np.flatnonzero(
                np.unpackbits(decompress_array(packed_slots, np.uint8)).view(bool)
            )
        else:
            slots = np.cumsum(decompress_array(packed_slots, delta_type), dtype=np.intp)
        slots += offset
        if not packed_values.is_valid:
            return slots, np.ones(len(slots))
        return slots, decompress_array(packed_values.as_buffer(), stored_type).astype(
            value_type, copy=False
        )


class Tile:
    """Arcs from one node block to another, grouped by source: out-degrees (`fanout`), `targets` and `weights`."""

    def __init__(
        self, number: int, fanout: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> None:
        self.number, self.length = number, len(fanout)
        self.fanout = fanout.astype(np.intp)
        self.targets = targets.astype(np.intp)
        self.weights = weights
        self._ends = np.cumsum(self.fanout)

    def arcs_of(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sources' outgoing arcs and, for each arc, its source's index in `sources`."""
        counts = self.fanout[sources]
        source_indices = np.repeat(np.arange(len(sources)), counts)
        arcs = (self._ends[sources] - np.cumsum(counts))[source_indices]
        arcs += np.arange(len(arcs))
        return arcs, source_indices

    def times(self, slots: np.ndarray, values: np.ndarray) -> Vector:
        """Compute the matrix-vector product: sum source values per target, applying arc weights if present."""
        if 4 * len(slots) > self.length:
            arcs = slice(None)
            flow = np.repeat(np.bincount(slots, values, self.length), self.fanout)
        else:
            arcs, source_indices = self.arcs_of(slots)
            flow = values[source_indices]
        return sum_by_slot(
            self.targets[arcs],
            flow * self.weights[arcs] if len(self.weights) else flow,
            self.length,
        )


def _lane_key(lane: Lane) -> bytes:
    return lane if isinstance(lane, bytes) else b"%d" % lane


def _encode_entries(
    slots: np.ndarray, values: np.ndarray
) -> tuple[bytes, bytes, str, int, float]:
    """Encode entries losslessly, using a bitmap for dense, unique slots and delta encoding otherwise."""
    deltas = np.diff(slots, prepend=0)
    stored = _downcast_counts(values)
    if 8 * len(slots) > slots[-1] and deltas[1:].all():
        present = np.zeros(slots[-1] + 1, bool)
        present[slots] = True
        slot_data, delta_type = np.packbits(present), "?"
    else:
        slot_data = _downcast_counts(deltas)
        delta_type = slot_data.dtype.char
    encoding = delta_type + stored.dtype.char + values.dtype.char
    return (
        compress_array(slot_data),
        compress_array(stored),
        encoding,
        len(slots),
        float(values.sum(dtype=np.float64)),
    )


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts below 2**32 to the smallest unsigned dtype that fits. Return other arrays unchanged."""
    if values.min() >= 0 and (max_value := values.max()) < 2**32:
        counts = values.astype(np.min_scalar_type(int(max_value)))
        if (counts == values).all():
            return counts
    return values
