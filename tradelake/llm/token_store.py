"""Store token ids as ORC files sorted by document id.

ORC stores the ids with integer run-length encoding in stripes that Spark reads in parallel. Its row index and a
Bloom filter on `doc_id` let a reader skip the files, stripes and row groups that cannot contain a requested document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tradelake.execution import get_shuffle_partition_count
from tradelake.llm import arrays
from tradelake.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    with_exclusive_prefix_sum,
)

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000

_CHUNK_BYTES = 4 * 2**20
_CACHE_BYTES = 48 * 2**20
_RUN_WORDS = 64
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Whether a UTF-8 character starting with this byte is guaranteed not to be whitespace.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each full text with a `tokenizers` file, append `end_id`, and write the ids to the new directory `path`.

    Output is sorted by `doc_id`, both within each file and across files in name order. The tokenizer adds no special
    tokens, so a null or empty text yields only `end_id`. Rows are deduplicated by id, and rows with a null id are
    dropped. Empty input writes a directory with no rows, and other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
            ids, offsets = arrays.flat(encoder.value.encode(chunk["text"]))
            terminated_ids = arrays.to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "ids": terminated_ids,
                }
            )

    # Shuffle and sort before encoding, because the texts are smaller than their token ids.
    texts = select_id_and_text(deduplicate_by_id(docs)).repartitionByRange(
        get_shuffle_partition_count(spark), "doc_id"
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    texts.sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA).write.options(
        **orc_options
    ).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `n_tokens` and `ids` from a token store. Filters on `doc_id` are pushed down to the indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def with_start_offsets(documents: DataFrame) -> DataFrame:
    """Add `start`, the sum of `n_tokens` over all documents with a lower `doc_id`."""
    return with_exclusive_prefix_sum(
        documents, "start", F.col("n_tokens"), F.col("doc_id")
    )


class _Encoder:
    """A tokenizer with a bounded word cache, which persists across tasks when the encoder is broadcast.

    `tokenizers` spends most of its time on offsets that are not needed here, so it is called only on cache misses.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_words = _is_word_splittable(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_words:
            return self._ask(texts)
        data, offsets = arrays.to_utf8_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        word_ids = self._recall(words.dictionary)
        return arrays.gather_and_concat(
            word_ids, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary encodes each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding cache misses and caching them if there is room."""
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        ids = self._ids
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(ids) + np.arange(len(uncached_words))
            ids = pa.concat_arrays([ids, self._learn(uncached_words)])
            if self._words.nbytes + ids.nbytes < _CACHE_BYTES:
                self._words, self._ids = (
                    pa.concat_arrays([self._words, uncached_words]),
                    ids,
                )
        return ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words in concatenated runs, then split the ids back into words by token byte length."""
        data, offsets = arrays.to_utf8_bytes(words)
        continues_run = (
            _word_start_mask(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (np.arange(len(words)) % _RUN_WORDS > 0)
        )
        ids = self._ask(
            _to_string_array(data, np.append(offsets[:-1][~continues_run], len(data)))
        ).flatten()
        return arrays.to_list_array(
            ids,
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            texts[start:end].to_pylist()
            for start, end in arrays.text_chunk_ranges(texts, 2**14)
        )
        encoded_chunks = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            [encoding.ids for chunk in encoded_chunks for encoding in chunk],
            pa.list_(pa.int32()),
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace, with one extra entry for the end of the data."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
    return is_word_start


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_word_splittable(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose ids are unaffected by splitting text into words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            set(token["content"]) & set(" .,") or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
