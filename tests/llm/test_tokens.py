"""Tests for byte-level BPE against tiktoken, and for ORC token files against the tokenizers library."""

import hashlib
import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import make_df, rows
from tests.llm.brute_force import load_tiktoken_encoding, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dict,
    documents,
    read_input_as_dict,
    random_text,
    with_duplicate_and_null_ids,
)
from tradelake.llm import bpe, queries, token_store

ENCODING = load_tiktoken_encoding()
VOCABULARY = queries.load_byte_vocabulary()
TOKENIZER_FILE = get_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices("  \n\t\u00a0\u2003as'1é.", k=60))
    for seed in range(200)
]
TEXTS = [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, random_text(1, 60_000), "ab" * 20_000]


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@for_all(
    strategies.text("abehnst", min_size=1)
    | strategies.text(strategies.characters(categories=["Ll"]), min_size=1)
)
def test_merge_word_matches_tiktoken(word):
    assert bpe.merge_word(word.encode(), VOCABULARY.ranks) == ENCODING.encode_ordinary(
        word
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_round_trip_across_many_blocks(spark, name):
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(name))
    encoding = load_tiktoken_encoding(name)
    encoded_df = bpe.encode(documents(spark, TEXTS), vocabulary, block_bytes=500)
    decoded_df = encoded_df.withColumn(
        "bytes", bpe.decode(spark, F.col("ids"), vocabulary)
    )
    texts = [text or "" for text in TEXTS]
    assert rows(decoded_df) == [
        (doc_id, encoding.encode_ordinary(text), text.encode())
        for doc_id, text in enumerate(texts)
    ]


def test_each_distinct_word_is_merged_once_when_task_cache_overflows(
    spark, monkeypatch
):
    merge_count = spark.sparkContext.accumulator(0)
    original_merge_word = bpe.merge_word
    task_words = []

    def counting_merge_word(word, ranks):
        merge_count.add(1)
        task_words.append(word)
        assert len(task_words) <= 60
        return original_merge_word(word, ranks)

    monkeypatch.setattr(bpe, "MEMO_WORDS", 30)
    monkeypatch.setattr(bpe, "merge_word", counting_merge_word)
    texts = [random_text(seed % 5, 200) for seed in range(20)]
    encoded_df = bpe.encode(documents(spark, texts), VOCABULARY, block_bytes=500)
    assert rows(encoded_df) == list(enumerate(map(ENCODING.encode_ordinary, texts)))
    assert merge_count.value == len(
        {(i > 0, word) for text in texts for i, word in enumerate(text.split())}
    )


def test_encodes_every_row_including_duplicate_and_null_ids(spark):
    assert rows(
        bpe.encode(with_duplicate_and_null_ids(documents(spark, ["!"])), VOCABULARY)
    ) == [(None, [0]), (0, [0]), (0, [0])]
    assert rows(bpe.encode(documents(spark, [None]), VOCABULARY)) == [(0, [])]
    assert rows(bpe.encode(documents(spark, []), VOCABULARY)) == []


def test_encode_does_not_shuffle_positions_or_leak_catalog_tables(spark, capsys):
    bpe.encode(documents(spark, ["some words"]), VOCABULARY).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert not spark.catalog.listTables(pattern="bpe_*")


def test_decode_handles_null_or_empty_arrays_and_rejects_unknown_ids(spark):
    ids_df = make_df(spark, "ids array<int>", (None,), ([],), ([60_000],))
    decoded_col = bpe.decode(spark, F.col("ids"), VOCABULARY)
    assert rows(ids_df.limit(2).select(decoded_col)) == [(b"",), (b"",)]
    with pytest.raises(Exception, match="60000"):
        ids_df.select(decoded_col).collect()


def test_bpe_round_trip_query_matches_tiktoken(spark, folder):
    texts = {
        doc_id: text or ""
        for doc_id, text in read_input_as_dict(
            folder, "documents", "doc_id", "text"
        ).items()
    }
    encoded = (
        (doc_id, text, ENCODING.encode_ordinary(text))
        for doc_id, text in sorted(texts.items())
    )
    assert rows(queries.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_store_token_ids_for_edge_case_rows(spark, tmp_path, name):
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    token_store.write_tokens(
        with_duplicate_and_null_ids(documents(spark, TEXTS)),
        path,
        get_tokenizer_path(name),
        end_id=2,
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in TEXTS
    ]
    stored_df = token_store.with_start_offsets(token_store.read_tokens(spark, path))
    assert collect_as_dict(stored_df, "ids") == dict(enumerate(expected))
    assert collect_as_dict(stored_df, "start") == dict(
        enumerate(accumulate(map(len, expected[:-1]), initial=0))
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_token_files_handle_empty_input_and_null_text(spark, tmp_path, texts):
    token_store.write_tokens(
        documents(spark, texts), str(tmp_path / "tokens"), TOKENIZER_FILE, end_id=2
    )
    stored_df = token_store.with_start_offsets(
        token_store.read_tokens(spark, str(tmp_path / "tokens"))
    )
    assert rows(stored_df) == [(0, 1, [2], 0)] * len(texts)


def test_token_files_are_sorted_striped_and_pruned_by_bloom_filters(spark, tmp_path):
    docs = (
        spark.range(0, 80_000, 2)
        .selectExpr("id AS doc_id", "md5(string(id)) AS text")
        .orderBy("text")
    )
    token_store.write_tokens(
        docs, str(tmp_path / "tokens"), TOKENIZER_FILE, end_id=2, stripe_bytes=2**16
    )
    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(0, 80_000, 2))
    assert all(
        file.nstripes > 1 and file.row_index_stride == token_store.ROWS_PER_INDEX_ENTRY
        for file in files
    )

    def count_scanned_rows(doc_id):
        lookup_df = token_store.read_tokens(spark, str(tmp_path / "tokens")).filter(
            F.col("doc_id") == doc_id
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(40_500) <= 2 * token_store.ROWS_PER_INDEX_ENTRY
    assert count_scanned_rows(40_501) == 0


def test_write_tokens_ignores_tokenizer_truncation(spark, tmp_path):
    truncation = {
        "direction": "Right",
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    tokenizer_config = json.loads(TOKENIZER_FILE.read_text("utf-8")) | {
        "truncation": truncation
    }
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    token_store.write_tokens(
        documents(spark, ["a,b"]),
        str(tmp_path / "tokens"),
        tmp_path / "short.json",
        end_id=2,
    )
    assert collect_as_dict(
        token_store.read_tokens(spark, str(tmp_path / "tokens")), "n_tokens"
    ) == {0: 4}


def test_stored_tokens_query_matches_tokenizers_library(spark, folder):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_input_as_dict(folder, "documents", "doc_id", "text").items()
    ):
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert rows(queries.stored_tokens(spark, folder)) == expected
