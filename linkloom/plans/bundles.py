"""Pack rows destined for the same task into bundles: small Parquet files shuffled in a binary column.

A bundled pair of short ids takes about a third of the bytes of a standalone row, and Spark has almost nothing
to sort or spill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import linkloom
from linkloom.plans.vectors import runs

cloudpickle.register_pickle_by_value(linkloom)

CHUNK_BYTES = 24 << 20
ROWS_PER_BATCH = 50_000


def pack_bundles(
    df: DataFrame,
    by: Sequence[str],
    combiner: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Pack rows into (*by, bundle), serializing the other columns. An optional `combiner` pre-aggregates each chunk."""
    by = list(by)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(pa.table(batch) for batch in batches):
            chunk = combiner(chunk) if combiner else chunk
            group_ids, payload = factorize_keys(chunk.select(by)), chunk.drop_columns(
                by
            )
            # Sort each group by the first payload column so that repeated values compress well.
            order = np.argsort(
                group_ids << 32 | _sort_codes(payload.column(0)), kind="stable"
            )
            payload, group_slices = payload.take(order), list(runs(group_ids[order]))
            bundles = pa.array(
                [
                    _serialize_table(payload[group_slice])
                    for group_slice in group_slices
                ],
                pa.binary(),
            )
            group_keys = chunk.select(by).take(
                order[[group_slice.start for group_slice in group_slices]]
            )
            yield from group_keys.append_column("bundle", bundles).to_batches()

    return df.mapInArrow(
        pack_partition, df.select(by).schema.toNullable().add("bundle", "binary")
    )


def unpack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize the bundles, yielding one Arrow table per bundle."""
    for batch in batches:
        for bundle in batch["bundle"]:
            yield pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(
                use_threads=False
            )


def chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into non-empty chunks of about `CHUNK_BYTES`."""
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            chunk = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield chunk
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def factorize_keys(keys: pa.Table) -> np.ndarray:
    """Return a zero-based integer code for each row, with one code per distinct key."""
    codes = None
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        if codes is not None:
            encoded = pa.array(
                codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
    return codes


def _sort_codes(column: pa.ChunkedArray) -> np.ndarray:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = dict(
        leaf
        for field in table.schema
        for leaf in _get_column_encodings(field.name, field.type)
    )
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def _get_column_encodings(
    column_path: str, data_type: pa.DataType
) -> Iterator[tuple[str, str]]:
    if pa.types.is_list(data_type):
        yield from _get_column_encodings(
            f"{column_path}.list.element", data_type.value_type
        )
    elif pa.types.is_struct(data_type):
        for field in data_type:
            yield from _get_column_encodings(f"{column_path}.{field.name}", field.type)
    elif pa.types.is_integer(data_type):
        yield column_path, "BYTE_STREAM_SPLIT"
    elif pa.types.is_string(data_type):
        yield column_path, "DELTA_BYTE_ARRAY"
