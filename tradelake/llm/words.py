"""Batch word tokenization with offsets and hashes, for taggers that map tokens back to positions in the text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from tradelake.llm import arrays

# The base of the rolling hash. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """Case-insensitive word tokens, defined as runs of Unicode letters, digits and marks.

    `starts` and `ends` are code point positions within each word's text; `offsets` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_offsets = arrays.to_code_points(texts)
        folded = _fold_case(code_points)
        is_word_char = np.concatenate([[False], folded > 0, [False]])
        is_boundary = is_word_char[:-1] != is_word_char[1:]
        is_boundary[text_offsets] = True
        self._first = np.flatnonzero(is_boundary & is_word_char[1:])
        word_ends = np.flatnonzero(is_boundary & is_word_char[:-1])
        self.offsets = np.searchsorted(self._first, text_offsets)
        self.text_numbers = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.starts, self.ends = (
            self._first - text_offsets[self.text_numbers],
            word_ends - text_offsets[self.text_numbers],
        )
        self.lengths = word_ends - self._first

        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(
            folded * np.full(len(folded), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(folded), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()[self._first]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a hash of each word, or of its first `prefix_length` code points."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return arrays.splitmix64_hash(
            (self._sums[self._first + lengths] - self._sums[self._first])
            * self._unshift
        )


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase each code point, mapping non-word characters to 0."""
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    lookup_table = np.zeros(len(is_present), np.uint64)
    for code_point in np.flatnonzero(is_present).tolist():
        if unicodedata.category(chr(code_point))[0] in "LNM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[code_points]
