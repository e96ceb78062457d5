"""Generate candidate groups from locality-sensitive hashing (LSH) bucket keys.

An item is a 64-bit fingerprint of a text, so exact duplicates map to the same item. A fingerprint
collision only makes two different texts candidates for each other; matches are not verified here.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import chunk_by_size
from logfold.llm.tables import TableStore

# Reads a task's batches and yields (items, key matrix) pairs, with one row of keys per item.
KeyGenerator = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]

# Number of keys a task sorts at once, on either side of the shuffle.
_KEYS_PER_BATCH = 2**20


def find_candidate_groups(
    df: DataFrame, make_keys: KeyGenerator, n_keys: int, tables: TableStore
) -> DataFrame:
    """Return (``pivot``, ``item``) rows such that any two items sharing a key also share a pivot.

    The pivot of a bucket is its smallest item. Similar texts share many buckets, mostly with the
    same pivot, so grouping by pivot lists them once instead of dozens of times.
    ``n_keys`` is the approximate number of keys that ``make_keys`` generates for all of ``df``.

    Almost all buckets are singletons. To drop those cheaply, keys are shuffled as packed arrays,
    one per slice of the key space, and only buckets with multiple items are exploded into rows.
    """
    slices = max(math.ceil(n_keys / _KEYS_PER_BATCH), 4 * tables.partitions)
    partition_fn = functools.partial(
        _partition_keys, make_keys=make_keys, slices=slices
    )
    packed_df = df.mapInArrow(
        partition_fn, "slice long, keys array<long>, items array<long>"
    )
    shared_df = tables.step(
        packed_df.groupBy("slice").applyInArrow(
            _filter_shared_buckets, "key long, item long"
        )
    )
    pivots_df = tables.step(shared_df.groupBy("key").agg(F.min("item").alias("pivot")))
    return tables.step(
        shared_df.join(pivots_df, "key").select("pivot", "item").distinct()
    )


def _partition_keys(
    batches: Iterable[pa.RecordBatch], make_keys: KeyGenerator, slices: int
) -> Iterator[pa.RecordBatch]:
    """Partition keys and items into slices of the key space and pack each slice into arrays.

    Two items are enough to identify a shared bucket, so further items need not be co-located with
    them. These are distributed by item across negative slice IDs, which avoids skew even when a
    hot bucket holds a third of all items.
    """
    for chunk in chunk_by_size(
        make_keys(batches), _KEYS_PER_BATCH, lambda pair: pair[1].size
    ):
        items, key_matrix = map(np.concatenate, zip(*chunk))
        items, first_indices = np.unique(items, return_index=True)
        keys = key_matrix[first_indices].ravel()
        order = np.argsort(keys)
        keys = keys[order]
        items = items[order // key_matrix.shape[1]]

        slice_ids = (((keys >> 32) * slices) >> 32).astype(np.int64)
        overflow_indices = np.flatnonzero(keys[2:] == keys[:-2]) + 2
        slice_ids[overflow_indices] = -1 - items[overflow_indices] % slices
        order = np.argsort(slice_ids, kind="stable")
        offsets = _run_bounds(slice_ids[order])
        yield pa.record_batch(
            {
                "slice": slice_ids[order[offsets[:-1]]],
                "keys": pa.ListArray.from_arrays(offsets, keys[order].view(np.int64)),
                "items": pa.ListArray.from_arrays(offsets, items[order]),
            }
        )


def _filter_shared_buckets(packed: pa.Table) -> pa.Table:
    """Return one slice's (``key``, ``item``) rows for buckets with multiple distinct items."""
    keys, items = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("keys", "items")
    )
    if packed["slice"][0].as_py() >= 0:
        order = np.argsort(keys)
        keys, items = keys[order], items[order]
        offsets = _run_bounds(keys)
        is_shared = np.minimum.reduceat(items, offsets[:-1]) < np.maximum.reduceat(
            items, offsets[:-1]
        )
        keep_mask = np.repeat(is_shared, np.diff(offsets))
        keys, items = keys[keep_mask], items[keep_mask]
    return pa.table({"key": keys, "item": items})


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], change_indices, [len(values)]]).astype(np.int32)
