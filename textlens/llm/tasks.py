"""Helpers for running Python code in Spark tasks on Arrow blocks of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textlens.executors import ship_library
from textlens.llm.arrays import lengths_to_offsets
from textlens.llm.documents import unique_column_name

# Target bytes of text per block. Intermediate arrays use many times the memory of their input.
BLOCK_BYTES = 1 << 20

_step_caches: list[Callable] = []


def kept_for_step(build: Callable) -> Callable:
    """Cache the latest result of ``build`` in the Python worker until it runs a different step.

    A step is one call to ``map_partitions`` or ``with_computed_columns``. Spark reuses workers, so
    a cache that was never cleared would add to the memory usage of every later step.
    """
    _step_caches.append(lru_cache(maxsize=1)(build))
    return _step_caches[-1]


@lru_cache(maxsize=1)
def _switch_step(step: str) -> None:
    for cache in _step_caches:
        if cache.cache_info().currsize:
            cache.cache_clear()
            # An encoder and its chunk cache form a reference cycle.
            gc.collect()
    _release_unused_memory()


def _release_unused_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def _step_context(step: str) -> Iterator[None]:
    """Clear caches left by other steps on entry, and release unused Arrow memory on exit."""
    _switch_step(step)
    try:
        yield
    finally:
        _release_unused_memory()


def blocks(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Slice columns at row boundaries into blocks with about ``BLOCK_BYTES`` of ``texts`` each."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // BLOCK_BYTES
    )
    boundaries = [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield [column[start:end] for column in (texts, *other_columns)]


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield the ``blocks`` of a partition whose first column holds the texts."""
    for batch in batches:
        yield from blocks(*batch.columns)


def values_of(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, much faster than ``to_pylist``.

    Structs become tuples, and null lists become empty lists.
    """
    if pa.types.is_struct(column.type):
        return list(zip(*map(values_of, column.flatten())))
    if pa.types.is_list(column.type):
        items = values_of(column.flatten())
        offsets = lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return [items[start:end] for start, end in zip(offsets, offsets[1:])]
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a partition's rows as tuples using ``values_of``. The first column must be binary."""
    for block in iter_blocks(batches):
        yield from zip(*map(values_of, block))


def to_column_batches(rows: Iterable[tuple], rows_per_batch: int) -> Iterator[Sequence]:
    """Convert a stream of row tuples into the columnar batches that ``map_partitions`` expects."""
    rows = iter(rows)
    while batch := list(islice(rows, rows_per_batch)):
        yield list(zip(*batch))


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield plain columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    step = uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _step_context(step):
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    texts: Column,
    *other_columns: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each block of the input columns.

    Only the input columns are sent to Python. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)
    step = uuid4().hex

    def process_batch(*columns: pa.Array) -> pa.Array:
        with _step_context(step):
            results = (
                _to_record_batch(func(*block), arrow_schema)
                for block in blocks(*columns)
            )
            return pa.concat_arrays([result.to_struct_array() for result in results])

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in a later filter.
    udf = arrow_udf(process_batch, result_type).asNondeterministic()
    result_column = unique_column_name(df, "result")
    new_columns = {name: col(result_column)[name] for name in result_type.names}
    return (
        df.withColumn(result_column, udf(texts, *other_columns))
        .withColumns(new_columns)
        .drop(result_column)
    )
