"""Byte-level BPE that encodes each distinct word in the corpus once.

1. Texts are split into pre-tokens ("words"). Each block of documents is dictionary-encoded, storing a word index
   for every position.
2. The blocks' words are hash-partitioned, so all requests for a word reach the same task, which encodes it once.
3. The token ids are joined back to the blocks and reassembled in position order.

Words are deduplicated within each block, so frequent words do not become hot keys. Positions are stored bucketed
by block and never shuffled; words and ids are shuffled as compressed payloads.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import create_scratch_dir, get_shuffle_partition_count
from tradelake.llm import arrays
from tradelake.llm.documents import select_id_and_text

# GPT-2 pre-tokenizer: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 * 2**20
# Target number of distinct words per bucket (about 150 MB when cached). The bucket count scales to meet it.
MEMO_WORDS = 1_000_000
# The distinct word count is estimated from a sample of word hashes, with about this many samples per bucket.
_MARKS_PER_BUCKET = 256

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_BLOCK_SCHEMA = (
    "doc_ids array<long>, offsets array<long>, slots binary, requests array<struct<bucket: int, words: binary>>, "
    "marks array<long>"
)
_REQUESTS_TYPE = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())]))


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ranks. A token's rank is also its id, and lower ranks merge first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and token `ids`, without special tokens.

    Returns one row per input row, including duplicates and rows with a null id. A null or empty text yields no ids,
    and empty input yields no rows. Other columns are ignored regardless of their names.
    """
    return map_encoded(
        docs,
        vocabulary,
        lambda block: block,
        "doc_id long, ids array<int>",
        block_bytes,
    )


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize `docs` as in `encode` and apply `func` to each encoded block in the task that assembles it.

    A separate Python step after `encode` would need a second worker and pass the ids to it through the JVM.
    """
    spark = docs.sparkSession
    n_buckets = get_shuffle_partition_count(spark)
    pattern = vocabulary.pattern
    words_per_sample = MEMO_WORDS // _MARKS_PER_BUCKET + 1
    broadcast_ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, block_bytes):
            yield _split(chunk, regex.compile(pattern), n_buckets, words_per_sample)

    blocks = (
        select_id_and_text(docs)
        .mapInArrow(pretokenize, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = _write_bucketed_blocks(blocks, n_buckets)
    approx_distinct_words = (
        blocks.select(F.explode("marks")).distinct().count() * words_per_sample
    )
    requests = blocks.select("block", F.inline("requests"))
    split_factor = approx_distinct_words // (n_buckets * MEMO_WORDS) + 1
    if split_factor > 1:
        requests = requests.mapInArrow(
            lambda batches: _rebucket_requests(batches, n_buckets * split_factor),
            requests.schema,
        )
    responses = requests.repartitionById(n_buckets * split_factor, "bucket").mapInArrow(
        lambda batches: _encode_requests(batches, broadcast_ranks.value),
        "block long, bucket int, lengths binary, ids binary",
    )
    positions = blocks.drop("requests", "marks").groupBy("block")
    cogrouped = positions.cogroup(
        responses.repartition(n_buckets, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: pa.table(
            func(_reassemble_block(block, block_responses))
        ),
        schema,
    )


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array yields empty bytes, and an unknown id raises an error."""
    return F.arrow_udf(make_decoder(spark, vocabulary), "binary")(ids)


def make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    """Return an in-task version of `decode`: a map-side join with a broadcast table of token bytes indexed by id."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    token_table = spark.sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
    )

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        token_ids, offsets = arrays.flat(id_lists)
        tokens = token_table.value.take(token_ids)
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        data, byte_offsets = arrays.to_utf8_bytes(tokens)
        return pa.array(
            map(bytes, np.split(data, byte_offsets[offsets[1:-1]])), pa.binary()
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = np.diff(arrays.flat(id_lists)[1])
        return pa.concat_arrays(
            [
                decode_chunk(id_lists[start:end])
                for start, end in arrays.chunk_ranges(lengths, 2**20)
            ]
        )

    return decode_batch


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids by repeatedly merging its lowest-ranked adjacent pair, leftmost first on ties.

    Candidate pairs are kept in a heap, so even a document-length word takes O(n log n) time.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of tokens indexed by start byte: each token's end (0 once merged away) and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start > 0 and (pair := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[pair], prev_starts[start], end))
        if end < size and (pair := word[start : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _split(
    docs: pa.RecordBatch, pattern: regex.Pattern, n_buckets: int, words_per_sample: int
) -> pa.RecordBatch:
    """Pre-tokenize `docs` into one block: its distinct words sorted by hash, and the word index at each position."""
    doc_words = pa.array(
        map(pattern.findall, docs["text"].to_pylist()), pa.list_(pa.string())
    )
    dict_encoded = doc_words.flatten().dictionary_encode()
    words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = _hash_words(words)
    order = np.argsort(hashes)
    return pa.record_batch(
        {
            "doc_ids": arrays.to_list_array(docs["doc_id"], np.array([0, len(docs)])),
            "offsets": pa.array([doc_words.offsets.to_numpy().astype(np.int64)]),
            "slots": [
                _compress_ints(np.argsort(order)[dict_encoded.indices.to_numpy()])
            ],
            "requests": pa.array(
                [_build_requests(words[order], hashes[order], n_buckets)],
                _REQUESTS_TYPE,
            ),
            "marks": pa.array([hashes[hashes % words_per_sample == 0].view(np.int64)]),
        }
    )


def _hash_words(words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _build_requests(
    words: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> list[tuple[int, bytes]]:
    """Group hash-sorted words into one compressed request per bucket.

    Buckets are contiguous hash ranges, so splitting them further preserves the word order.
    """
    bucket_ids, starts = np.unique((hashes >> 32) * n_buckets >> 32, return_index=True)
    payloads = (
        zstandard.compress(_SEPARATOR.join(bucket_words))
        for bucket_words in np.split(words, starts[1:])
    )
    return list(zip(bucket_ids.tolist(), payloads))


def _rebucket_requests(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split requests across a larger number of buckets."""
    for batch in batches:
        for block, request in zip(batch["block"], batch["words"]):
            words = np.array(
                zstandard.decompress(request.as_py()).split(_SEPARATOR), object
            )
            rebucketed = pa.array(
                _build_requests(words, _hash_words(words), n_buckets),
                _REQUESTS_TYPE.value_type,
            )
            yield pa.record_batch(
                [pa.repeat(block, len(rebucketed)), *rebucketed.flatten()],
                batch.schema.names,
            )


def _write_bucketed_blocks(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Write `blocks` to the scratch directory as a bucketed table and read it back.

    The table is dropped from the catalog, but its files remain.
    """
    spark = blocks.sparkSession
    table_name = f"bpe_blocks_{uuid.uuid4().hex}"
    # Rows are megabytes each, and by default Parquet buffers 100 rows before its first size check.
    options = {
        "parquet.page.size.row.check.min": "1",
        "compression": "zstd",
        "path": create_scratch_dir(spark, "bpe"),
    }
    blocks.write.format("parquet").options(**options).bucketBy(
        n_buckets, "block"
    ).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _encode_requests(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each request's words in order, caching the token ids of the bucket's words for the whole task."""
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        lengths, ids = [], []
        for request in batch["words"]:
            words = zstandard.decompress(request.as_py()).split(_SEPARATOR)
            for word in set(words).difference(cache):
                cache[word] = np.array(merge_word(word, ranks), "<i4").tobytes()
            encoded_words = [cache[word] for word in words]
            lengths.append(
                _compress_ints(np.fromiter(map(len, encoded_words), np.int64) // 4)
            )
            ids.append(_compress_ints(np.frombuffer(b"".join(encoded_words), "<i4")))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _reassemble_block(block: pa.Table, responses: pa.Table) -> pa.RecordBatch:
    responses = responses.sort_by("bucket")
    block = block.to_batches()[0]
    ids_by_word = arrays.to_list_array(
        _decompress_ints(responses["ids"]),
        arrays.lengths_to_offsets(_decompress_ints(responses["lengths"])),
    )
    ids = arrays.gather_and_concat(
        ids_by_word,
        _decompress_ints(block["slots"]),
        block["offsets"].flatten().to_numpy(),
    )
    return pa.record_batch({"doc_id": block["doc_ids"].flatten(), "ids": ids})


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i4").tobytes())


def _decompress_ints(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.decompress, payloads.to_pylist())), "<i4"
    )
