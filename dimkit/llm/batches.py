"""Column-at-a-time work on Arrow batches inside Spark tasks.

Spark partitions, shuffles and streams the rows; these helpers hand each task
bounded slices of them as NumPy arrays, so a task's memory depends on the
slice size and the longest single text, never on the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes``, or list items, in each; rows are never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def with_columns(df: DataFrame, column: str, compute: Callable[[pa.RecordBatch], list], schema: str,
                 max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append the columns of ``schema``, computed per slice by ``compute``.

    All of ``df``'s columns pass through; one that has the name of a new
    column is replaced by it.
    """
    new = T._parse_datatype_string(schema)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]
    out = [*names, *new.names]

    def run(batches):
        for batch in slices(batches, column, max_bytes):
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *compute(batch)], out)

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes end to end, and the offset at which each row starts, plus the end.  Null rows are empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return text, at - at[0]


def texts(column: pa.Array) -> list[str]:
    """A text column as Python strings; null rows are empty."""
    return [t or "" for t in column.to_pylist()]


def packed(df: DataFrame, text: str) -> DataFrame:
    """Compress the texts of a column, each by itself, so that a shuffle moves less; :func:`unpacked` reads them."""

    def compute(batch: pa.RecordBatch) -> list:
        pack = zstandard.ZstdCompressor(level=1).compress
        return [pa.array([None if t is None else pack(t) for t in batch.column(text).cast(pa.binary()).to_pylist()], pa.binary())]

    return with_columns(df, text, compute, f"`{text}` binary")


def unpacked(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 texts of a compressed column."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if t is None else unpack(t) for t in column.to_pylist()]


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
