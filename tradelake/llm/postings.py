"""First pass over an inverted index: find the items that share keys with any other item.

Nearly all posting lists of a MinHash index hold one item. Finding the rest requires shuffling every posting,
so postings are shuffled as packed arrays instead of rows. Only the matching items need their full sets afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import get_shuffle_partition_count
from tradelake.llm import arrays
from tradelake.llm.documents import materialize_and_release_shuffles

POSTINGS_PER_TASK = 2_000_000


def find_items_sharing_keys(
    df: DataFrame,
    key_fn: Callable[[pa.RecordBatch], np.ndarray],
    postings: int,
    at_least: int,
) -> DataFrame:
    """Return every `item` that shares `at_least` of its keys with other items, possibly with a few false positives.

    `item` is a 64-bit content hash, so exact duplicates count as the same item. `key_fn` returns a row of uniformly
    distributed keys for each row of a batch, and `postings` is the total number of keys.
    """
    num_buckets = max(
        get_shuffle_partition_count(df.sparkSession),
        math.ceil(postings / POSTINGS_PER_TASK),
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, first_indices = np.unique(
                batch["item"].to_numpy(), return_index=True
            )
            keys = key_fn(batch.take(first_indices))
            yield _partition_postings(
                keys.ravel(), np.repeat(items, keys.shape[1]), num_buckets
            )

    packed_postings = df.mapInArrow(
        build_postings, "bucket int, keys array<long>, items array<long>"
    )
    shared_postings = packed_postings.repartitionById(num_buckets, "bucket").mapInArrow(
        lambda batches: _find_shared_postings(batches, num_buckets),
        "bucket int, items array<long>",
    )
    counts = shared_postings.repartitionById(num_buckets, "bucket").mapInArrow(
        _count_shared_keys, "item long, shared long"
    )
    return materialize_and_release_shuffles(counts.filter(F.col("shared") >= at_least))


def _partition_postings(
    keys: np.ndarray, items: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition postings by key, salting hot keys to avoid skew.

    A key's primary bucket gets at most two postings per batch, enough to detect that the key is shared. The rest
    go to a bucket salted per batch, along with a copy of the second so that they are detected as shared there too.
    """
    order = np.argsort(keys)
    keys, items, positions = keys[order], items[order], np.arange(len(keys))
    rank_in_key = positions - np.maximum.accumulate(
        positions * arrays.run_start_mask(keys)
    )
    primary = np.flatnonzero(rank_in_key < 2)
    salted = np.flatnonzero((rank_in_key >= 2) | (np.roll(rank_in_key, -1) == 2))
    indices = np.concatenate([primary, salted])
    bucket_ids = (
        np.concatenate([keys[primary], keys[salted] ^ items.sum()]) % num_buckets
    )
    return _pack_by_bucket(bucket_ids, keys=keys[indices], items=items[indices])


def _find_shared_postings(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the item of each posting whose key is shared with another item, packed by the item's bucket."""
    keys, items = _unpack_columns(batches, "keys", "items")
    order = np.argsort(keys)
    items = items[order]
    starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    is_shared = np.minimum.reduceat(items, starts) != np.maximum.reduceat(items, starts)
    matched_items = items[np.repeat(is_shared, np.diff(starts, append=len(items)))]
    yield _pack_by_bucket(matched_items % num_buckets, items=matched_items)


def _count_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        list(np.unique(*_unpack_columns(batches, "items"), return_counts=True)),
        ["item", "shared"],
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into a list."""
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(arrays.run_start_mask(bucket_ids[order]))
    list_columns = {
        name: arrays.to_list_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_columns}
    )


def _unpack_columns(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    packed_batches = list(batches)
    return [
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(arrays.flat(batch[name])[0] for batch in packed_batches),
            ]
        )
        for name in names
    ]
