"""Utilities for running NumPy code on a task's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetide.runtime import ship_package

OUTPUT_BATCH_ROWS = 50_000

# A block of output rows in columnar form: one array per column.
Block = Sequence[np.ndarray]


def expand_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    expand_fn: Callable[..., Iterable[Block]],
    schema: str,
) -> DataFrame:
    """Flat-map each row to blocks matching `schema` by calling `expand_fn` on its non-passthrough columns.

    `passthrough_cols` are copied to every output row. The buffer is flushed once it reaches `OUTPUT_BATCH_ROWS` rows,
    so memory use does not depend on a row's fan-out.
    """
    ship_package(df.sparkSession)
    block_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(block_schema).types
    input_cols = [name for name in df.columns if name not in passthrough_cols]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], blocks: list[Block]
    ) -> pa.RecordBatch:
        passthrough = batch.select(list(passthrough_cols)).take(
            np.repeat(row_indices, [len(block[0]) for block in blocks])
        )
        columns = map(
            pa.array, map(np.concatenate, zip(*blocks, strict=True)), arrow_types
        )
        return pa.RecordBatch.from_arrays(
            [*passthrough.columns, *columns], [*passthrough_cols, *block_schema.names]
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocks, buffered_rows = [], [], 0
            for row_index, values in enumerate(
                zip(*batch.select(input_cols).columns, strict=True)
            ):
                for block in expand_fn(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    blocks.append(block)
                    buffered_rows += len(block[0])
                    if buffered_rows >= OUTPUT_BATCH_ROWS:
                        yield build_batch(batch, row_indices, blocks)
                        row_indices, blocks, buffered_rows = [], [], 0
            if buffered_rows:
                yield build_batch(batch, row_indices, blocks)

    return df.mapInArrow(
        expand_partition,
        StructType([*(df.schema[name] for name in passthrough_cols), *block_schema]),
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that all rows with the same key are in the same table."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log `window_size`) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
