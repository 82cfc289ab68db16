"""NumPy and Arrow helpers for the work inside one task.

Many lists are held as one flat array and `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row weighs besides its text, so that runs of empty texts are cut into pieces too.
_ROW_OVERHEAD_BYTES = 64


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes sum to less than `limit` plus the size of their last item."""
    number = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(number, prepend=-1)).tolist(), len(sizes)])


def text_chunk_ranges(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    return chunk_ranges(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the bytes of their `text`. A task's memory then depends only on its longest text."""
    for batch in batches:
        for start, end in text_chunk_ranges(batch["text"], max_bytes):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of lists of numbers. A null list is empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros or cut to `width`."""
    values, offsets = flat(lists)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        expand_ranges(offsets[:-1], lengths)
    ]
    return matrix


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_and_concat(
    lists: pa.ListArray, picks: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each list of `picks`, the `lists` that it picks, joined into one."""
    picked = lists.take(picks)
    return to_list_array(picked.values, picked.offsets.to_numpy()[offsets])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of one or more texts that are not null."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and offsets of texts that are not null."""
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in strings])


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=starts[1:])
    return starts


def positions_in_runs(ordered: np.ndarray) -> np.ndarray:
    """How many equal values come directly before each one."""
    at = np.arange(len(ordered))
    return at - np.maximum.accumulate(at * run_start_mask(ordered))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the finalizer of SplitMix64, with its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def make_hash_multipliers(count: int, family: int = 0) -> np.ndarray:
    """Fixed, random-looking multipliers. Each `family` has its own."""
    return splitmix64_hash(np.arange(count) + (family << 32)) | np.uint64(1)
