"""Iterative graph computation as block matrix-vector multiplication.

Nodes are hash-partitioned into `side` blocks of `side` pieces each, and the arcs from one block to another form a tile.
Each step takes two shuffles: vector pieces are sent to their tiles, and the tile results are sent back to the pieces.
Both move packed arrays rather than one row per message. A high-degree node's arcs span a whole row and column of tiles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import linkloom
from linkloom.plans.arcs import STEPS_PER_CHECKPOINT, Step, cache_eagerly, apply_steps
from linkloom.plans.bundles import pack_bundles, unpack_bundles
from linkloom.plans.scratch import LoopState, eager_shuffle_cleanup
from linkloom.plans.vectors import (
    SCHEMA,
    NamedVectors,
    Tile,
    PackedVectors,
    compress_array,
    decompress_array,
    pack_vectors,
    runs,
)

# Pickle the NumPy kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(linkloom)

MIN_GRID_SIDE = 2
MIN_TILE_ARCS = 50_000
MAX_TILE_ARCS = 12_000_000
MAX_BLOCK_BYTES = 512 << 20

_VECTOR_SCHEMA = from_arrow_schema(SCHEMA)
_ARC_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64(), "weight": pa.float64()})
_NUMBER_TYPES = {"double": np.float64, "bigint": np.int64}
_ENTRIES_PER_ROW = 500_000
_NODES_PER_BATCH = 20_000

# A single row can take megabytes, so Parquet must check its buffer size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class Grid:
    """Arcs partitioned into tiles once and cached across iterations. Use as a context manager to release the cache.

    Args:
        nodes: a materialized table (*by, node, ...) containing every arc endpoint. If it has a `listed` column, nodes
            where it is false are excluded along with their arcs. If it has a `divisor` column, each arc's weight is
            divided by its sender's divisor.
        arcs: (*by, src, dst) by node name, with an optional `weight`. Lost tiles are recomputed from it.
        lanes: the number of vectors a step must be able to send at once.
        whole_weights: store weights as 64-bit integers, which a double cannot always represent exactly.
    """

    def __init__(
        self,
        nodes: DataFrame,
        arcs: DataFrame,
        node_count: int,
        arc_count: int,
        by: Sequence[str] = (),
        lanes: int = 1,
        whole_weights: bool = False,
    ) -> None:
        self._spark = nodes.sparkSession
        self._by = tuple(by)
        self._weight_type = "bigint" if whole_weights else "double"
        self._tile_arrays = {
            "fanout": np.int32,
            "targets": np.int32,
            "weights": _NUMBER_TYPES[self._weight_type],
        }
        parallelism = min(
            self._spark.sparkContext.defaultParallelism, arc_count / MIN_TILE_ARCS
        )
        min_side = max(
            math.sqrt(max(arc_count, node_count) / MAX_TILE_ARCS),
            8 * lanes * node_count / MAX_BLOCK_BYTES,
        )
        self.side = max(
            MIN_GRID_SIDE, math.floor(math.sqrt(parallelism)), math.ceil(min_side)
        )
        nodes = (
            nodes
            if "listed" in nodes.columns
            else nodes.withColumn("listed", F.lit(True))
        )
        self._nodes = nodes.where("listed")
        # Hashing endpoint names assigns arcs to tiles without a join. On a collision, rehash all nodes with a new seed.
        for self._seed in itertools.count():
            keyed_df = self._keyed(nodes).select(
                "piece", "key", "listed", *{"divisor"}.intersection(nodes.columns)
            )
            directory = self.state(
                self._by_piece(keyed_df).applyInArrow(_directory, _VECTOR_SCHEMA)
            )
            collision_count = F.count_if(F.col("name") == "clash")
            metrics = directory.advance(
                directory.rows, length=F.max("size"), clashes=collision_count
            )
            if not metrics["clashes"]:
                break
        self._directory = directory.rows
        self._length = metrics["length"] or 1
        self._tiles = self._cut(arcs)

    def __enter__(self) -> Grid:
        with ExitStack() as stack:
            stack.callback(self._tiles.unpersist)
            cache_eagerly(self._tiles)
            stack.enter_context(eager_shuffle_cleanup(self._spark))
            self._held = stack.pop_all()
        return self

    def __exit__(self, *error: object) -> None:
        self._held.close()

    @staticmethod
    def state(vectors: DataFrame) -> LoopState:
        """Create a loop state initialized with the given vectors."""
        return LoopState(vectors, _WRITE_OPTIONS)

    @staticmethod
    def marks(vectors: DataFrame, name: str) -> DataFrame:
        """Return indicator vectors named `name`, with 1 for every entry of `vectors`."""
        return vectors.withColumns(
            {"name": F.lit(name), "amounts": F.lit(None).cast("binary")}
        )

    def ones(self, name: str) -> DataFrame:
        """Return a vector with 1 for every node."""
        return self.marks(self._directory.where("name = 'key'"), name)

    def batches_for(self, lanes: int) -> int:
        """Return the number of batches needed for `lanes` independent vectors to fit in task memory."""
        return max(
            1,
            math.ceil(
                lanes / max(1, MAX_BLOCK_BYTES // (8 * self.side * self._length))
            ),
        )

    def load(
        self, df: DataFrame, name: str, *columns: str, lane: str | None = None
    ) -> DataFrame:
        """Pack rows (*by, node, ...) into vectors: column i into lane i, or a single column into each row's `lane`."""
        length = self._length

        def pack_piece(group: tuple, table: pa.Table, directory: pa.Table) -> pa.Table:
            slots = np.searchsorted(
                PackedVectors(directory, length).entries("key")[1],
                table["key"].to_numpy(),
            )
            lanes = table["lane"].combine_chunks().dictionary_encode()
            lane_codes = lanes.indices.to_numpy()
            values = [table[column].to_numpy() for column in columns]
            order = np.lexsort((slots, lane_codes))
            vectors = (
                (
                    name,
                    lanes[int(row_indices[0])].as_py() if lane else index,
                    (slots[row_indices], column[row_indices]),
                )
                for row_indices in (order[run] for run in runs(lane_codes[order]))
                for index, column in enumerate(values)
            )
            return pack_vectors(vectors, group[0].as_py(), length)

        lane_key = (
            (F.col(lane) if lane else F.lit(0))
            .cast("string")
            .cast("binary")
            .alias("lane")
        )
        pieces = self._by_piece(
            self._keyed(df).select("piece", "key", lane_key, *columns)
        )
        return pieces.cogroup(
            self._by_piece(self._directory.where("name = 'key'"))
        ).applyInArrow(pack_piece, _VECTOR_SCHEMA)

    def send(
        self,
        vectors: DataFrame,
        kernel: Callable[[Tile, PackedVectors, PackedVectors], NamedVectors],
        sender_names: Sequence[str],
        receiver_names: Sequence[str] = (),
        kept: Sequence[str] = (),
    ) -> DataFrame:
        """Apply `kernel` to each tile and the named sender and receiver vectors, producing vectors for its receivers.

        Vectors named in `kept` pass through unchanged, so that a step reads its input only once.
        """
        side = self.side
        length = self._length
        tile_dtypes = self._tile_arrays

        def process_tile(group: tuple, parts: pa.Table, incoming: pa.Table) -> pa.Table:
            tile_id = group[0].as_py()
            passthrough = (
                incoming.filter(pc.equal(incoming["role"], "kept"))
                .select(SCHEMA.names)
                .cast(SCHEMA)
            )
            if not parts.num_rows or passthrough.num_rows == incoming.num_rows:
                return passthrough
            order = np.argsort(parts["part"].to_numpy()).tolist()
            arrays = (
                np.concatenate(
                    [decompress_array(parts[name][i].as_buffer(), dtype) for i in order]
                )
                for name, dtype in tile_dtypes.items()
            )
            endpoint_vectors = (
                PackedVectors(incoming, length, side, role)
                for role in ("sender", "receiver")
            )
            output = pack_vectors(
                kernel(Tile(tile_id, *arrays), *endpoint_vectors),
                tile_id % side * side,
                length,
            )
            return pa.concat_tables([passthrough, output])

        routed = self._by_tile(
            self._routed(vectors, sender_names, receiver_names, kept)
        )
        return (
            self._tiles.groupBy("tile")
            .cogroup(routed)
            .applyInArrow(process_tile, _VECTOR_SCHEMA)
        )

    def multiply(
        self, vectors: DataFrame, name: str, kept: Sequence[str] = ()
    ) -> DataFrame:
        """Multiply each tile by the vectors named `name`, returning each receiver's partial sums as `received`."""

        def multiply_tile(
            tile: Tile, senders: PackedVectors, _: PackedVectors
        ) -> NamedVectors:
            return (
                ("received", lane, tile.times(*senders.entries(name, lane)))
                for lane in senders.lanes(name)
            )

        return self.send(vectors, multiply_tile, [name], kept=kept)

    def hold(self, vectors: DataFrame) -> DataFrame:
        """Cache materialized vectors partitioned by piece, so that `update` can read them without a shuffle."""
        return cache_eagerly(
            vectors.repartitionById(self.side**2, "piece").sortWithinPartitions("piece")
        )

    def update(
        self,
        vectors: DataFrame,
        kernel: Callable[[PackedVectors], NamedVectors],
        cached_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `kernel` to all vectors of each piece, including any in `cached_df`, as returned by `hold`."""
        length = self._length

        def update_piece(
            group: tuple, cached: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            table = pa.concat_tables(
                [part.cast(SCHEMA) for part in (cached, incoming) if part.num_rows]
            )
            return pack_vectors(
                kernel(PackedVectors(table, length)), group[0].as_py(), length
            )

        if cached_df is not None:
            return (
                cached_df.groupBy("piece")
                .cogroup(self._by_piece(vectors))
                .applyInArrow(update_piece, _VECTOR_SCHEMA)
            )
        return self._by_piece(vectors).applyInArrow(
            lambda group, table: pack_vectors(
                kernel(PackedVectors(table, length)), group[0].as_py(), length
            ),
            _VECTOR_SCHEMA,
        )

    def iterate(
        self,
        initial_df: DataFrame,
        steps: Sequence[Step],
        stride: int = STEPS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Apply the steps, checkpointing the vectors every `stride` steps and after the last one."""
        state = self.state(initial_df)
        for offset in range(0, len(steps), stride):
            state.advance(apply_steps(state.rows, steps[offset : offset + stride]))
        return state.rows

    def unload(
        self,
        vectors: DataFrame,
        extract: Callable[[PackedVectors], Iterable],
        fields: str,
        beside: Iterable[str] = (),
    ) -> DataFrame:
        """Unpack vectors into (*by, node, *beside, *fields). Per field, `extract` returns a value or array per slot."""
        length = self._length
        columns = [*self._by, "node", *beside]
        value_schema = StructType.fromDDL(fields)

        def append_fields(nodes: pa.Table, packed: pa.Table) -> pa.Table:
            extracted = extract(PackedVectors(packed, length))
            result = nodes.sort_by("key").select(columns)
            for name, padded in zip(
                value_schema.names, extracted if len(value_schema) > 1 else [extracted]
            ):
                values = padded[: nodes.num_rows]
                if values.ndim > 1:
                    values = pa.ListArray.from_arrays(
                        np.arange(0, values.size + 1, values.shape[1]), values.ravel()
                    )
                result = result.append_column(name, [values])
            return pa.Table.from_batches(
                result.to_batches(_NODES_PER_BATCH), result.schema
            )

        schema = StructType([*self._nodes.select(columns).schema, *value_schema])
        pieces = self._by_piece(
            self._keyed(self._nodes).select("piece", "key", *columns)
        )
        return pieces.cogroup(self._by_piece(vectors)).applyInArrow(
            append_fields, schema
        )

    def entries(
        self, vectors: DataFrame, name: str, value_type: str = "double"
    ) -> DataFrame:
        """Explode the vectors named `name` into one row (*by, node, lane, value) per entry, as a double or bigint."""
        length = self._length

        def unpack_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                slots, values = PackedVectors(pa.table(row), length).entries(
                    name, row["lane"][0].as_py()
                )
                key_columns = {
                    column: pa.repeat(row[column][0], len(slots))
                    for column in ("piece", "lane")
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "slot": slots,
                        "value": values.astype(_NUMBER_TYPES[value_type]),
                    }
                )

        pieces = vectors.where(F.col("name") == name).repartitionById(
            self.side**2, "piece"
        )
        entries_df = pieces.mapInArrow(
            unpack_entries, f"piece int, lane binary, slot bigint, value {value_type}"
        )
        slot = F.row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
        node_slots_df = self._keyed(self._nodes).select(
            *self._by, "node", "piece", slot.alias("slot")
        )
        return node_slots_df.join(entries_df, ["piece", "slot"]).drop("piece", "slot")

    def _cut(self, arcs: DataFrame) -> DataFrame:
        side = self.side
        length = self._length
        tile_dtypes = self._tile_arrays
        weighted = "weight" in arcs.columns

        def build_tile(
            group: tuple, bundles: pa.Table, directory: pa.Table
        ) -> pa.Table:
            tile_arcs = pa.concat_tables(
                list(unpack_bundles(bundles.to_batches()))
                or [_ARC_SCHEMA.empty_table()]
            )
            senders, receivers = (
                PackedVectors(directory, length, side, role)
                for role in ("sender", "receiver")
            )
            sources = _lookup_slots(tile_arcs["src"], senders)
            targets = _lookup_slots(tile_arcs["dst"], receivers)
            order = np.flatnonzero((sources >= 0) & (targets >= 0))
            order = order[np.argsort(sources[order])]
            sources = sources[order]
            weights = tile_arcs["weight"].to_numpy()[order] if weighted else np.empty(0)
            if senders.lanes("divisor"):
                divisors = senders.dense("divisor")[sources]
                weights = np.divide(
                    weights, divisors, out=np.zeros(len(order)), where=divisors != 0
                )
            arrays = (
                np.bincount(sources, minlength=senders.length),
                targets[order],
                weights,
            )
            num_parts = 1 + max(len(order), senders.length) // _ENTRIES_PER_ROW
            parts = {
                name: pa.array(
                    [
                        compress_array(part.astype(dtype))
                        for part in np.array_split(array, num_parts)
                    ],
                    pa.binary(),
                )
                for (name, dtype), array in zip(tile_dtypes.items(), arrays)
            }
            tile = pa.table(
                {
                    "tile": pa.repeat(group[0], num_parts),
                    "part": np.arange(num_parts),
                    **parts,
                }
            )
            return pa.Table.from_batches(tile.to_batches(1))

        weight_exprs = (
            [f"coalesce({self._weight_type}(weight), 0) AS weight"] if weighted else []
        )
        keyed_df = arcs.selectExpr(
            *[f"{self._key(endpoint)} AS {endpoint}" for endpoint in ("src", "dst")],
            *weight_exprs,
        )
        src_block, dst_block = (
            f"(pmod({endpoint}, {side**2}) div {side})" for endpoint in ("src", "dst")
        )
        keyed_df = keyed_df.selectExpr(
            f"int({src_block} * {side} + {dst_block}) AS tile", "*"
        )
        bundles_by_tile = self._by_tile(pack_bundles(keyed_df, ["tile"]))
        directory_by_tile = self._by_tile(
            self._routed(self._directory, ["key", "divisor"], ["key"], [])
        )
        schema = "tile int, part bigint, fanout binary, targets binary, weights binary"
        tiles = bundles_by_tile.cogroup(directory_by_tile).applyInArrow(
            build_tile, schema
        )
        return tiles.repartitionById(side**2, "tile").sortWithinPartitions("tile")

    def _routed(
        self,
        vectors: DataFrame,
        sender_names: Sequence[str],
        receiver_names: Sequence[str],
        kept: Sequence[str],
    ) -> DataFrame:
        """Replicate each row to every `tile` that needs it, tagged with its `role` in that tile."""
        block = f"(piece div {self.side})"
        blocks = range(self.side)
        routes = [
            *[
                (name, "sender", f"{block} * {self.side} + {other}")
                for name in sender_names
                for other in blocks
            ],
            *[
                (name, "receiver", f"{other * self.side} + {block}")
                for name in receiver_names
                for other in blocks
            ],
            *[(name, "kept", "piece") for name in kept],
        ]
        routes_sql = ", ".join(
            f"('{name}' AS wanted, '{role}' AS role, int({tile}) AS tile)"
            for name, role, tile in routes
        )
        return (
            vectors.selectExpr("*", f"inline(array({routes_sql}))")
            .where("name = wanted")
            .drop("wanted")
        )

    def _key(self, node_column: str) -> str:
        return f"xxhash64({self._seed}, {', '.join(f'`{column}`' for column in (*self._by, node_column))})"

    def _keyed(self, df: DataFrame) -> DataFrame:
        key_sql = self._key("node")
        return df.withColumns(
            {
                "key": F.expr(key_sql),
                "piece": F.expr(f"int(pmod({key_sql}, {self.side**2}))"),
            }
        )

    def _by_piece(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.side**2, "piece").groupBy("piece")

    def _by_tile(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.side**2, "tile").groupBy("tile")


def _directory(group: tuple, nodes: pa.Table) -> pa.Table:
    """Build a piece's sorted key index, which assigns each node a slot, and report any hash collisions."""
    nodes = nodes.sort_by("key")
    collisions = np.flatnonzero(np.diff(nodes["key"].to_numpy()) == 0)
    included = nodes.filter(nodes["listed"]).drop_columns(["piece", "listed"])
    vectors = [
        (name, 0, (np.arange(included.num_rows), included[name].to_numpy()))
        for name in included.column_names
    ]
    return pack_vectors(
        [*vectors, ("clash", 0, (collisions, collisions))],
        group[0].as_py(),
        nodes.num_rows,
    )


def _lookup_slots(keys: pa.ChunkedArray, directory: PackedVectors) -> np.ndarray:
    """Return each key's slot in its block, or -1 for an excluded node."""
    slots, directory_keys = directory.entries("key")
    indices = pc.index_in(
        keys, value_set=pa.array(directory_keys, pa.int64())
    ).fill_null(-1)
    return np.append(slots, -1).astype(np.int32)[indices.to_numpy()]
