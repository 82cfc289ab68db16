"""Minimal perfect hashing of 128-bit digests using a cascade of bit arrays (Limasset et al., SEA 2017)."""

from __future__ import annotations

import numpy as np

from tradelake.llm import arrays

# Each level places about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 64
_ONE = np.uint64(1)


class PerfectHash:
    """Map `n` distinct keys, each a row of two integers, to slots 0 to `n - 1`. `keys` stores them in slot order.

    A key that hashes to a cell without colliding sets that cell's bit, and its slot is the number of set bits before
    it. Colliding keys are rehashed in the next, smaller level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = keys
        while len(pending):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            num_cells = 64 * (len(pending) // 32 + 1)
            cells = _hash_to_cell(pending, len(self._levels), num_cells)
            is_singleton = np.bincount(cells, minlength=num_cells) == 1
            words = np.packbits(is_singleton, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(keys)
                    - len(pending)
                    + arrays.lengths_to_offsets(np.bitwise_count(words)),
                )
            )
            pending = pending[~is_singleton[cells]]
        self.keys = np.empty_like(keys)
        self.keys[self._unverified(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, checking the stored key to rule out collisions. Raise `KeyError` if one is missing."""
        slots = self._unverified(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a key is not in the table")
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _hash_to_cell(keys[pending], level, 64 * len(words)), 64
            )
            mask = _ONE << bit_index.astype(np.uint64)
            is_set = words[word_index] & mask != 0
            slots[pending[is_set]] = (
                rank_offsets[word_index]
                + np.bitwise_count(words[word_index] & (mask - _ONE))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_cell(keys: np.ndarray, level: int, num_cells: int) -> np.ndarray:
    hashes = arrays.splitmix64_hash(
        keys[:, 0].astype(np.uint64) ^ arrays.splitmix64_hash(keys[:, 1] ^ level)
    )
    return (hashes % np.uint64(num_cells)).astype(np.int64)
