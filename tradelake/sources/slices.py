"""Transfer documents to Python workers a few megabytes at a time, regardless of the session configuration.

Spark caps an Arrow batch at 10,000 rows or 64 MB, and a worker still holds one batch while it reads the next.
With one document per row, only the byte limit takes effect. Documents are therefore split into rows of small slices,
so that the row limit applies instead. The same task then reassembles them, or streams them without ever holding a
full document in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 512
PIECE_BYTES = 2**18

_SLICES_LEFT = "slices_left"


def split_into_slices(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per byte slice of `column`. Pass the result directly to `mapInArrow`."""

    def build_slices(value: Column) -> Column:
        last_index = F.floor(F.length(value) / SLICE_BYTES).cast("int")

        def build_slice(index: Column) -> Column:
            slice_bytes = F.substring(value, index * SLICE_BYTES + 1, SLICE_BYTES)
            return F.struct(
                slice_bytes.alias(column), (last_index - index).alias(_SLICES_LEFT)
            )

        return F.transform(F.sequence(F.lit(0), last_index), build_slice)

    # Binding the value as a lambda argument copies it out of its row once, rather than once per slice.
    slices = F.transform(F.array(F.col(column).cast("binary")), build_slices)[0]
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(column).columns),
        F.inline_outer(slices),
    )


def reassemble_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Reassemble the rows split by `split_into_slices`, in order. Each is emitted with the batch of its last slice."""
    pending_slices = []
    for batch in batches:
        end_indices = np.flatnonzero(batch[_SLICES_LEFT].fill_null(0).to_numpy() == 0)
        if not len(end_indices):
            pending_slices.append(batch[column])
            continue
        offsets = pa.array(
            np.append(0, end_indices + 1 + sum(map(len, pending_slices))), pa.int32()
        )
        values = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([*pending_slices, batch[column]])
        )
        pending_slices = [batch[column][end_indices[-1] + 1 :]]
        values = pc.binary_join(values, pa.scalar(b"", batch[column].type))
        yield batch.drop_columns([column, _SLICES_LEFT]).take(
            end_indices
        ).append_column(column, values)


def stream_sliced_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    """Yield the rows split by `split_into_slices`, in order, as (row without `column`, byte stream of that column).

    Batches are consumed lazily as the stream is read. Any unread bytes are skipped when advancing to the next row.
    """
    for _, fragments in groupby(_iter_row_fragments(batches, column), itemgetter(0)):
        _, row, first_fragment = next(fragments)
        yield row, chain.from_iterable(
            map(
                iter_byte_pieces, chain([first_fragment], map(itemgetter(2), fragments))
            )
        )


def iter_byte_pieces(value: pa.BinaryScalar) -> Iterator[bytes]:
    """Iterate over the bytes of `value`, copying at most `PIECE_BYTES` at a time. A null value yields nothing."""
    content = memoryview(value.as_buffer() if value.is_valid else b"")
    return (
        content[start : start + PIECE_BYTES].tobytes()
        for start in range(0, len(content), PIECE_BYTES)
    )


def _iter_row_fragments(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch, pa.BinaryScalar]]:
    """Yield one fragment per batch and original row: the row index, its other columns and its concatenated slices."""
    completed_rows = 0
    for batch in batches:
        is_last = batch[_SLICES_LEFT].fill_null(0).to_numpy() == 0
        start_indices = np.flatnonzero(np.append(True, is_last)[:-1])
        slices = pa.ListArray.from_arrays(
            pa.array(np.append(start_indices, len(batch)), pa.int32()), batch[column]
        )
        rows = batch.drop_columns([column, _SLICES_LEFT]).take(start_indices)
        for index, value in enumerate(
            pc.binary_join(slices, pa.scalar(b"", batch[column].type))
        ):
            yield completed_rows + index, rows.slice(index, 1), value
        completed_rows += np.count_nonzero(is_last)
