"""Helpers for applying Python functions to partitions and groups in bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

_ROW_BATCH_SIZE = 500
_SLICE_BYTES = 256 * 1024


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows as an iterator of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _batches(func(_batches_to_tuples(batches)), arrow_schema),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_column: str,
    func: Callable[[int, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator of its rows, without the key column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_rows = _batches_to_tuples(
            batch.drop_columns(key_column) for batch in batches
        )
        yield from _batches(func(group_key[0].as_py(), group_rows), arrow_schema)

    return df.groupBy(key_column).applyInArrow(process_group, schema)


def aggregate_array(
    df: DataFrame,
    build_array: Callable[[Rows], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute a sketch of all rows by building one fixed-size array per partition and merging them.

    The arrays are sliced along their first axis and merged on the executors, so the driver collects
    only one array's worth of bytes regardless of the number of partitions.
    """
    result = build_array(iter(()))
    dtype = result.dtype
    shape = (-1, *result.shape[1:])
    slice_length = _SLICE_BYTES // result[:1].nbytes

    def build_slices(partition_rows: Rows) -> Rows:
        array = build_array(partition_rows)
        for start in range(0, len(array), slice_length):
            yield start, compress(array[start : start + slice_length].tobytes())

    def deserialize(compressed: bytes) -> np.ndarray:
        return np.frombuffer(decompress(compressed), dtype).reshape(shape)

    def merge_slices(start: int, slices: Rows) -> Rows:
        yield start, compress(
            reduce(merge, (deserialize(part) for (part,) in slices)).tobytes()
        )

    schema = "start long, part binary"
    for start, part in map_groups(
        map_rows(df, build_slices, schema), "start", merge_slices, schema
    ).collect():
        result[start : start + slice_length] = deserialize(part)
    return result


def compress(content: bytes) -> bytes:
    return zstandard.compress(content, 1)


def decompress(compressed: bytes) -> bytes:
    return zstandard.decompress(compressed)


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _ROW_BATCH_SIZE))
            )


def _batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROW_BATCH_SIZE):
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*batch_rows), arrow_schema)
        ]
        yield pa.record_batch(columns, schema=arrow_schema)
