"""Vectorized hashing of word n-grams into buckets, without materializing the n-grams as strings."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradelake.llm import arrays

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII characters to 0.
_LOWERCASE_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    "u1",
)
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 2**32 - 1) for byte in range(256)], np.uint32
)
# Features up to this many bytes are hashed in one vectorized pass; longer ones are hashed individually.
_SHORT_RANGE_BYTES = 48


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher for space-joined n-grams of 1 to `max_words` words, bucketed by CRC-32 modulo `buckets`.

    A word is a sequence of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket of each feature, the text index of each feature, and the word count of each text."""
        data, text_offsets = arrays.to_utf8_bytes(texts)
        lowercased = _LOWERCASE_TABLE[data]
        in_word = np.concatenate([[False], lowercased > 0, [False]])
        is_boundary = in_word[:-1] != in_word[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        n_words = np.diff(np.searchsorted(starts, text_offsets))
        word_text_indices = np.repeat(np.arange(len(texts)), n_words)
        hashes = [_crc32(lowercased, starts, ends)]
        text_indices = [word_text_indices]
        if self.max_words > 1:
            joined = np.insert(
                lowercased[in_word[1:-1]], np.cumsum(ends - starts), ord(" ")
            )
            word_offsets = arrays.lengths_to_offsets(ends - starts + 1)
            for n in range(2, self.max_words + 1):
                ngram_starts = np.flatnonzero(
                    word_text_indices[n - 1 :] == word_text_indices[: 1 - n]
                )
                hashes.append(
                    _crc32(
                        joined,
                        word_offsets[ngram_starts],
                        word_offsets[ngram_starts + n] - 1,
                    )
                )
                text_indices.append(word_text_indices[ngram_starts])
        return (
            np.concatenate(hashes) % self.buckets,
            np.concatenate(text_indices),
            n_words,
        )


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each byte range. Ranges are sorted by length so the unfinished ones form a suffix."""
    lengths = np.minimum(ends - starts, _SHORT_RANGE_BYTES + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    *finished_counts, n_short = np.searchsorted(
        lengths[order], np.arange(_SHORT_RANGE_BYTES + 1, dtype=np.uint8), "right"
    )
    short_starts = starts[order[:n_short]]
    state = np.full(n_short, 2**32 - 1, np.uint32)
    for position, n_finished in enumerate(finished_counts):
        active = state[n_finished:]
        active[:] = _CRC_TABLE.take(
            active.astype(np.uint8) ^ data[position:].take(short_starts[n_finished:])
        ) ^ (active >> 8)
    checksums = np.empty(len(starts), np.uint32)
    checksums[order[:n_short]] = ~state
    checksums[order[n_short:]] = [
        zlib.crc32(data[starts[i] : ends[i]]) for i in order[n_short:]
    ]
    return checksums
