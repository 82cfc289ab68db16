"""Vector-approximation file (VA-file) pages and their two-phase search (Weber, Schek and Blott, VLDB 1998).

Each vector is quantized to a grid cell using a few bits per component. The cell's corners bound the vector's inner
product with any query, and the upper bound on the score replaces the paper's lower bound on the distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradelake.llm import arrays

PAGE_COLUMNS = "ids array<long>, copy_no array<int>, lows array<long>, highs array<long>, cells binary, vectors binary"

_MAX_SCORE = 2**63 - 1
_MIN_SCORE = -(2**63)
_MAX_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class VectorPage:
    """A page of integer `vectors` sorted by `ids`, with their quantized `cells` (one per dimension).

    `lows` and `highs` hold the minimum and maximum value per cell and dimension. `copy_no` is the number of
    identical vectors in the page that have a lower id.
    """

    ids: np.ndarray
    copy_no: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> VectorPage:
        """Build a page by quantizing `vectors` on a page-local grid.

        No global grid has to be fitted or broadcast, and an outlier only reduces the precision of its own page.
        """
        cells, (lows, highs) = np.empty(vectors.shape, np.uint8), np.zeros(
            (2, 2**bits, vectors.shape[1]), np.int64
        )
        for dimension, column in enumerate(vectors.T):
            values, inverse, counts = np.unique(
                column, return_inverse=True, return_counts=True
            )
            # Cell density proportional to the square root of the frequency minimizes the mean cell width per vector.
            weights = np.sqrt(counts)
            value_cells = (
                (weights.cumsum() - weights / 2) / weights.sum() * 2**bits
            ).astype(np.uint8)
            cell_starts = np.flatnonzero(arrays.run_start_mask(value_cells))
            lows[value_cells[cell_starts], dimension] = values[cell_starts]
            highs[value_cells[cell_starts], dimension] = np.maximum.reduceat(
                values, cell_starts
            )
            cells[:, dimension] = value_cells[inverse]
        group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(group_ids, kind="stable")
        copy_no = np.empty(len(ids), np.int32)
        copy_no[order] = arrays.positions_in_runs(group_ids[order])
        min_dtype = np.min_scalar_type(min(int(vectors.min()), ~int(vectors.max()), -1))
        return cls(
            ids, copy_no, lows, highs, cells, vectors.astype(f"<i{min_dtype.itemsize}")
        )

    def to_row(self, bits: int) -> pa.Table:
        """Serialize the page to a single-row table with the `PAGE_COLUMNS` schema."""
        list_columns = {
            name: [getattr(self, name).ravel()]
            for name in ("ids", "copy_no", "lows", "highs")
        }
        cells = np.packbits(np.unpackbits(self.cells[..., None], axis=-1)[..., -bits:])
        return pa.table(
            list_columns
            | {"cells": [cells.tobytes()], "vectors": [self.vectors.tobytes()]}
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar, bits: int) -> VectorPage:
        ids, copy_no, lows, highs = (
            row[name].values.to_numpy() for name in ("ids", "copy_no", "lows", "highs")
        )
        shape = (len(ids), len(lows) >> bits)
        vector_buffer = row["vectors"].as_buffer()
        size = shape[0] * shape[1]
        cell_bits = np.unpackbits(
            np.frombuffer(row["cells"].as_buffer(), np.uint8), count=size * bits
        )
        cells = cell_bits.reshape(*shape, bits) @ (
            1 << np.arange(bits, dtype=np.uint8)[::-1]
        )
        vectors = np.frombuffer(
            vector_buffer, f"<i{len(vector_buffer) // size}"
        ).reshape(shape)
        return cls(
            ids,
            copy_no,
            lows.reshape(-1, shape[1]),
            highs.reshape(-1, shape[1]),
            cells,
            vectors,
        )


class TopKAccumulator:
    """Tracks the running top `k` vectors for each query in a block. `reads` counts the exact vector reads."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.reads = 0
        self.scores = np.full((len(queries), k), _MIN_SCORE)
        self.ids = np.zeros_like(self.scores)
        self._heaviest = np.abs(queries.astype(float)).sum(axis=1).max(initial=0)

    def scan(self, page: VectorPage) -> None:
        """Update the top k from a page: prune by cell bounds, then score the candidates that can still qualify."""
        # A vector with k + 1 lower-id duplicates cannot make the top k, even if one is excluded as a self-match.
        rows = np.flatnonzero(page.copy_no <= self.k)
        corners = np.hstack(
            [
                np.take_along_axis(edges, page.cells[rows], 0)
                for edges in (page.highs, page.lows)
            ]
        )
        max_abs_score = self._heaviest * max(
            float(page.highs.max()), -float(page.lows.min())
        )
        corners = corners.T.astype(np.float32 if max_abs_score < 2**24 else np.float64)
        batch_size = max(_MAX_BATCH_VALUES // len(rows), 1)
        for start in range(0, len(self.queries), batch_size):
            batch = self.queries[start : start + batch_size].astype(corners.dtype)
            bounds = _score_upper_bounds(batch, corners, max_abs_score)
            cutoffs = self.scores[start : start + batch_size, -1]
            if len(rows) > self.k and (cutoffs == _MIN_SCORE).any():
                cutoffs = -np.partition(
                    _score_upper_bounds(-batch, corners, max_abs_score), self.k, axis=1
                )[:, self.k]
            query_idx, col_idx = np.divmod(
                np.flatnonzero(bounds >= cutoffs.astype(bounds.dtype)[:, None]),
                len(rows),
            )
            self._refine(
                page,
                query_idx + start,
                rows[col_idx],
                bounds[query_idx, col_idx],
                max_abs_score,
            )

    def hits(self) -> pa.RecordBatch:
        is_hit = self.scores != _MIN_SCORE
        query_ids = np.repeat(self.query_ids, is_hit.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_hit],
                "score": self.scores[is_hit],
            }
        )

    def _refine(
        self,
        page: VectorPage,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        bounds: np.ndarray,
        max_abs_score: float,
    ) -> None:
        """Score each query's candidates in descending order of upper bound until none can beat its k-th result."""
        ids = page.ids[row_idx]
        order = np.lexsort((-bounds, query_idx))
        batch_size = self.k
        pending = order[ids[order] != self.query_ids[query_idx[order]]]
        while True:
            kth_score = self.scores[query_idx[pending], -1]
            kth_id = self.ids[query_idx[pending], -1]
            pending = pending[
                (bounds[pending] > kth_score)
                | (bounds[pending] == kth_score) & (ids[pending] < kth_id)
            ]
            if not len(pending):
                return
            in_batch = arrays.positions_in_runs(query_idx[pending]) < batch_size
            batch = pending[in_batch]
            pending = pending[~in_batch]
            batch_size = 2 * batch_size
            chunks = np.array_split(
                batch, len(batch) * self.queries.shape[1] // _MAX_BATCH_VALUES + 1
            )
            scores = [
                _inner_products(
                    self.queries[query_idx[chunk]],
                    page.vectors[row_idx[chunk]],
                    max_abs_score,
                )
                for chunk in chunks
            ]
            self._merge(query_idx[batch], ids[batch], np.concatenate(scores))

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        (updated, row_idx), col_idx = np.unique(
            query_idx, return_inverse=True
        ), self.k + arrays.positions_in_runs(query_idx)
        pad_width = ((0, 0), (0, col_idx.max() + 1 - self.k))
        all_scores = np.pad(self.scores[updated], pad_width, constant_values=_MIN_SCORE)
        all_ids = np.pad(self.ids[updated], pad_width)
        all_scores[row_idx, col_idx], all_ids[row_idx, col_idx] = scores, ids
        top_k = np.lexsort((all_ids, ~all_scores))[:, : self.k]
        self.scores[updated], self.ids[updated] = (
            np.take_along_axis(arr, top_k, 1) for arr in (all_scores, all_ids)
        )
        self.reads += len(ids)


def _score_upper_bounds(
    queries: np.ndarray, corners: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Return an upper bound on the score for each query and cell. `max_abs_score` must bound every partial sum."""
    bounds = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) @ corners
    if max_abs_score < 2**53:
        return bounds
    # Only at this magnitude can the sums have rounding error, or scores saturate and tie at the int64 limits.
    return np.maximum(bounds + max_abs_score * len(corners) * 2.0**-50, -(2.0**62))


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    if max_abs_score < 2**62:
        return np.einsum("ij,ij->i", queries, vectors, dtype=np.int64)
    return (
        (queries.astype(object) * vectors.astype(object))
        .sum(axis=1)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )
