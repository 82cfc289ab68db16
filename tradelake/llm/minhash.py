"""Compute shingles and MinHash signatures for a batch of texts. Each shingle is stored as its 64-bit hash."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradelake.llm import arrays

# Small enough for a chunk of shingles to stay in the CPU cache while all permutations are applied.
_SHINGLE_CHUNK_SIZE = 2**16


class Shingles(NamedTuple):
    hashes: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> Shingles:
        """Sort and deduplicate each text's shingles."""
        sorted_hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_hashes[start:end].sort()
        is_first = arrays.run_start_mask(sorted_hashes)
        is_first[self.offsets[self.offsets < len(sorted_hashes)]] = True
        return Shingles(
            sorted_hashes[is_first], arrays.lengths_to_offsets(is_first)[self.offsets]
        )

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return hashed n-grams of `width` words, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    return _hash_windows(
        hashes[words.indices.to_numpy()[is_nonempty]],
        arrays.lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        width,
    )


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return hashed n-grams of `width` code points."""
    code_points, offsets = arrays.to_code_points(texts)
    return _hash_windows(code_points + np.uint32(1), offsets, width)


def compute_signatures(
    shingles: Shingles, num_permutations: int, dtype: type = np.uint64
) -> np.ndarray:
    """Return each text's minimum shingle hash under each permutation, or zeros if it has no shingles.

    The minimum of many values has few significant bits, so 32 bits are enough only when several minima form one key.
    """
    lengths = np.diff(shingles.offsets)
    nonempty_rows = np.flatnonzero(lengths)
    starts = shingles.offsets[nonempty_rows]
    multipliers = arrays.make_hash_multipliers(num_permutations, family=1).astype(dtype)
    min_hashes = np.empty((num_permutations, len(nonempty_rows)), dtype)
    for chunk_start, chunk_end in arrays.chunk_ranges(
        lengths[nonempty_rows], _SHINGLE_CHUNK_SIZE
    ):
        hashes = shingles.hashes[
            starts[chunk_start] : shingles.offsets[nonempty_rows[chunk_end - 1] + 1]
        ]
        # Multiplying by an odd factor permutes the odd numbers.
        values = arrays.splitmix64_hash(hashes).astype(dtype) | dtype(1)
        permuted = np.empty_like(values)
        text_offsets = starts[chunk_start:chunk_end] - starts[chunk_start]
        for row, multiplier in zip(min_hashes[:, chunk_start:chunk_end], multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), text_offsets, out=row
            )
    signatures = np.zeros((len(lengths), num_permutations), dtype)
    signatures[nonempty_rows] = min_hashes.T
    return signatures


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Return one LSH key per band of `rows` coordinates, derived from the band's index and values."""
    multipliers = arrays.make_hash_multipliers(signatures.shape[1], family=2)
    bands = (signatures * multipliers).reshape(
        len(signatures), len(multipliers) // rows, rows
    )
    return arrays.splitmix64_hash(bands.sum(axis=2)).view(np.int64)


def _hash_windows(symbols: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Hash every sliding window of `width` non-zero symbols. A shorter text is zero-padded to fill one window."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(symbols, np.repeat(offsets[1:], pad_lengths), 0).astype(
        np.uint64
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift, multiplier in enumerate(arrays.make_hash_multipliers(width)):
        hashes += padded[shift : shift + len(hashes)] * multiplier
    is_within_text = np.ones(len(padded), bool)
    is_within_text[
        np.cumsum(lengths + pad_lengths)[lengths > 0, None] - np.arange(1, width)
    ] = False
    return Shingles(
        hashes[is_within_text[: len(hashes)]],
        arrays.lengths_to_offsets(np.maximum(lengths + pad_lengths - width + 1, 0)),
    )
