"""Extract records from the responses of the three JSON sources.

A single pass over a body validates its syntax and extracts the raw text of each record. Values are parsed afterwards
in the JVM, one record at a time, so a bad record cannot affect the others. The body is streamed, so memory usage
scales with the largest record rather than the largest body.
"""

from __future__ import annotations

import codecs
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tradelake.execution import get_shuffle_partition_count, with_columns_no_pushdown
from tradelake.functions.payloads import nan_to_null, parse_record
from tradelake.sources import boundaries
from tradelake.sources.slices import (
    iter_byte_pieces,
    split_into_slices,
    stream_sliced_rows,
)
from tradelake.vocabulary import EXPORT, IMPORT

# Response outcomes. An unparseable body is never classified as empty.
HAS_ITEMS = "has_items"
EMPTY = "empty"
UNREADABLE = "unreadable"

# Records from bodies larger than this many bytes are repartitioned across all tasks.
LARGE_BODY_THRESHOLD = 2**23

# Chunks and batches are flushed by estimated size: text length plus Python's overhead per record and per chunk.
_CHUNK_SIZE = 2**18
_BATCH_SIZE = 2**20
_RECORD_OVERHEAD = 2**7
_CHUNK_OVERHEAD = 2**11
# Above this size, buffered records spill to the executor's disk until the body has been fully read.
_MAX_BUFFERED_BYTES = 2**20
# The deepest record array is nested under a flow, 'data' and 'list'.
_MAX_DEPTH = 3

_MEMBERS_TYPE = pa.map_(pa.string(), pa.string())
_CHUNK_TYPE = pa.struct(
    {
        "readable": pa.bool_(),
        "parts": pa.list_(pa.string()),
        "part": pa.string(),
        "before": pa.int32(),
        "items": pa.list_(
            pa.struct(
                {
                    "item_no": pa.int32(),
                    "record_json": pa.string(),
                    "members": _MEMBERS_TYPE,
                }
            )
        ),
    }
)
_SUMMARY_TYPE = pa.struct({"top_keys": pa.list_(pa.string()), "items": pa.int64()})


class ParsedResponse:
    """A response body parsed into its top-level keys (`top_keys`) and its record arrays (`parts`).

    `parts` holds the result of applying `keep` to the array of quotes, or to the array of each flow or sheet.
    The body is passed as an iterable of byte strings. `top_keys` is None if it is not valid UTF-8 or not a single JSON
    object. Only crop workbooks may contain bare NaN. With `records_only`, the text of non-record items is omitted and
    unrelated keys are skipped.
    """

    def __init__(
        self,
        body: Iterable[bytes],
        source: str,
        keep: boundaries.ItemCollector = boundaries.spans,
        records_only: bool = False,
    ) -> None:
        text = codecs.iterdecode(body, "utf-8")
        path_filter = partial(_may_contain_records, source) if records_only else None
        try:
            outline = boundaries.outline(
                text,
                _MAX_DEPTH,
                allow_nan=source == "crop",
                keep=keep,
                wanted=path_filter,
            )
        except pa.ArrowException:
            # Some Arrow errors are also ValueErrors, but a failed transfer does not mean the body is malformed.
            raise
        except ValueError:
            self.top_keys, self.parts = None, {}
        else:
            self.top_keys = sorted(outline)
            parts = _parts(outline, source)
            self.parts = {
                name: part if isinstance(part, Sequence) else ()
                for name, part in parts.items()
            }


def inspect_responses(documents_df: DataFrame, source: Column | str) -> DataFrame:
    """Add each body's `outcome` and, for readable bodies, its `top_keys` and its count of `items` of any type."""

    def summarize(bodies: pa.Array, sources: pa.Array) -> pa.Array:
        responses = (
            ParsedResponse(iter_byte_pieces(body), name)
            for body, name in zip(bodies, sources.to_pylist())
        )
        summaries = (
            (response.top_keys, sum(map(len, response.parts.values())) // 3)
            for response in responses
        )
        return pa.array(
            [
                None if keys is None else (keys, item_count)
                for keys, item_count in summaries
            ],
            _SUMMARY_TYPE,
        )

    summary = F.arrow_udf(summarize, from_arrow_type(_SUMMARY_TYPE))(
        F.col("body").cast("binary"), F.lit(source)
    )
    outcome = (
        F.when(F.col("items") > 0, HAS_ITEMS)
        .when(F.col("items") == 0, EMPTY)
        .otherwise(UNREADABLE)
    )
    inspected_df = with_columns_no_pushdown(documents_df, {"summary": summary}).select(
        *documents_df.columns, "summary.*"
    )
    return inspected_df.withColumn("outcome", outcome)


def extract_record_chunks(documents_df: DataFrame, source: str) -> DataFrame:
    """Split each document into chunks of records, keeping its lineage columns.

    A chunk holds `items` from a single `part`; `before` is the number of preceding records in the document.
    Every quote counts as a record, but for the other sources only objects do. A document without records yields one
    chunk without items, which still reports `readable` and `parts`. Only chunks from large bodies are shuffled. This
    requires a second scan, which is much cheaper than shuffling all bodies.
    """
    bodies_df = documents_df.select(
        "doc_id", "period", "fetched_at", "file_name", "body"
    )
    schema = StructType(
        [*bodies_df.drop("body").schema.toNullable(), *from_arrow_type(_CHUNK_TYPE)]
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunks in _iter_chunk_batches(
            stream_sliced_rows(batches, "body"), source
        ):
            lineage = [
                column.combine_chunks()
                for column in pa.Table.from_batches(rows).columns
            ]
            yield pa.record_batch(
                [*lineage, *pa.array(chunks, _CHUNK_TYPE).flatten()], schema.names
            )

    # Unlike a cast to binary, octet_length measures a body without copying it.
    is_large = F.octet_length("body") > LARGE_BODY_THRESHOLD
    dfs_by_size = bodies_df.where(~is_large.eqNullSafe(True)), bodies_df.where(is_large)
    small_df, large_df = (
        split_into_slices(df, "body").mapInArrow(extract_chunks, schema)
        for df in dfs_by_size
    )
    return small_df.union(
        large_df.repartition(
            get_shuffle_partition_count(documents_df.sparkSession), "doc_id", "before"
        )
    )


def explode_records(chunks_df: DataFrame, source: str) -> DataFrame:
    """Explode chunks into one row per `record`, with its full text in `record_json`.

    A chunk without items yields one row of nulls. `item_no` is the record's position in its array and `record_no` its
    position among the document's records, both 1-based.
    """
    df = chunks_df.select("*", F.posexplode_outer("items").alias("index", "item"))
    text = F.col("item.record_json")
    members = F.col("item.members")
    if source == "crop":
        text = nan_to_null(text)
        members = F.transform_values(members, lambda _, value: nan_to_null(value))
    position_columns = {
        "item_no": F.col("item.item_no"),
        "record_no": F.col("before") + F.col("index") + 1,
    }
    df = df.withColumns(
        position_columns | {"record_json": text, "members": members}
    ).drop("before", "items", "index", "item")
    return df.withColumn(
        "record", parse_record(F.col("record_json"), F.col("members"))
    ).drop("members")


def parse_stored_record(record_json: Column) -> Column:
    """Parse a record from its stored JSON, regardless of value size. Return null if the JSON is not an object."""

    def split_members(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and boundaries.split_object_if_needed(text)
                for text in texts.to_pylist()
            ],
            _MEMBERS_TYPE,
        )

    return parse_record(
        record_json,
        F.arrow_udf(split_members, from_arrow_type(_MEMBERS_TYPE))(record_json),
    )


def _parts(document: dict, source: str) -> dict:
    def get_field(value: object, key: str) -> object:
        return value.get(key) if isinstance(value, dict) else None

    if source == "trade":
        # The customs API has returned records under both 'data' and 'data.list'.
        flows = {
            flow: get_field(document.get(flow), "data") for flow in (EXPORT, IMPORT)
        }
        return {
            flow: data.get("list") if isinstance(data, dict) else data
            for flow, data in flows.items()
        }
    if source == "crop":
        return document["sheets"] if isinstance(document.get("sheets"), dict) else {}
    return {"value": document.get("value")}


def _may_contain_records(source: str, path: boundaries.Path, first: str) -> bool:
    """Check whether the value at `path`, starting with `first`, is a record, one of the `_parts`, or their ancestor."""
    match source, *path:
        case (
            ("trade", flow) | ("trade", flow, "data") | ("trade", flow, "data", "list")
        ):
            return flow in (EXPORT, IMPORT)
        case (
            ("trade", _, "data", None)
            | ("trade", _, "data", "list", None)
            | ("crop", "sheets", _, None)
        ):
            return first == "{"
        case (
            ("crop", "sheets")
            | ("crop", "sheets", str())
            | ("fx", "value")
            | ("fx", "value", None)
        ):
            return True
    return False


def _chunk_records(
    items: Iterator[boundaries.ArrayItem],
) -> Iterator[tuple[list[tuple], int]]:
    """Yield an array's records in chunks, with each chunk's size. A record is (item number, text, needs splitting)."""
    records, size = [], 0
    for item_no, (_, text, is_plain) in enumerate(items, 1):
        if text:
            records.append((item_no, text, text[0] == "{" and not is_plain))
            size += len(text) + _RECORD_OVERHEAD
        if size >= _CHUNK_SIZE:
            yield records, size
            records, size = [], 0
    if records:
        yield records, size


def _iter_response_chunks(
    body: Iterable[bytes], source: str
) -> Iterator[tuple[tuple, int]]:
    """Yield the chunks of one response, each with the size of its records.

    Records are buffered until the body has been fully read, since only then is it known whether the body is complete,
    which of its arrays apply and in what order they are numbered.
    """
    with SpooledTemporaryFile(_MAX_BUFFERED_BYTES) as spool_file:

        def spool_chunks(items: Iterator[boundaries.ArrayItem]) -> list[int]:
            offsets = []
            for chunk in _chunk_records(items):
                offsets.append(spool_file.tell())
                pickle.dump(chunk, spool_file)
            return offsets

        response = ParsedResponse(body, source, spool_chunks, records_only=True)
        part_names, record_count = list(response.parts), 0
        for part, offsets in response.parts.items():
            for offset in offsets:
                spool_file.seek(offset)
                records, size = pickle.load(spool_file)
                items = [
                    (item_no, text, boundaries.members(text) if needs_split else None)
                    for item_no, text, needs_split in records
                ]
                yield (True, part_names, part, record_count, items), size
                record_count += len(items)
    if not record_count:
        yield (response.top_keys is not None, part_names, None, 0, None), 0


def _iter_chunk_batches(
    documents: Iterable[tuple[pa.RecordBatch, Iterable[bytes]]], source: str
) -> Iterator[tuple[list[pa.RecordBatch], list[tuple]]]:
    """Yield size-bounded batches of chunks, along with the source row of each chunk."""
    rows, chunks, batch_size = [], [], 0
    for row, body in documents:
        for chunk, chunk_size in _iter_response_chunks(body, source):
            if batch_size >= _BATCH_SIZE:
                yield rows, chunks
                rows, chunks, batch_size = [], [], 0
            rows.append(row)
            chunks.append(chunk)
            batch_size += chunk_size + _CHUNK_OVERHEAD
    if rows:
        yield rows, chunks
