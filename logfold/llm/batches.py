"""Helpers for processing Arrow batches in size-bounded chunks within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int, *text_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text_cols`` total at most ``size`` bytes plus one row."""
    for batch in batches:
        row_bytes = sum(pc.binary_length(batch[name]).to_numpy() for name in text_cols)
        chunk_ids = (np.cumsum(row_bytes, dtype=np.int64) - row_bytes) // size
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def chunk_by_size[T](
    items: Iterable[T], size: int, size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive ``items`` into chunks, yielding each once its total reaches ``size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
