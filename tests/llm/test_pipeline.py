"""Stage-by-stage tests for the corpus pipeline. The toxic terms are made-up words."""

import pytest

import corpus_pipeline
from tests.helpers import make_df, rows
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dict,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tradelake.llm.documents import materialize_and_release_shuffles

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(spark, input_dir, texts, toxic=()):
    docs = [
        (doc_id, text, None, "ab"[doc_id % 2], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    with_duplicate_and_null_ids(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, *docs))
    ).write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(len(texts))]
    make_df(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        random_text(i, 50) + " snargle blort, snargle" * (i < 20) for i in range(100)
    ]
    texts += [
        texts[50],
        f"{texts[51]}\nits own line",
        texts[52].upper(),
        "long" * 500_000,
        *EDGE_CASE_TEXTS,
    ]
    write_inputs(spark, tmp_path, texts, toxic=range(20))
    results = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_release_shuffles(stage(spark, results[-1], str(tmp_path)))
        )
    input_df, non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        results
    )
    assert all(
        df.schema == input_df.schema
        for df in (non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df)
    )

    assert {doc_id for (doc_id,) in rows(non_toxic_df, "doc_id")} == {
        None,
        *range(20, len(texts)),
    }
    assert set(collect_as_dict(line_deduped_df, "text")) == set(
        range(20, len(texts) - 1)
    ) - {100}
    assert rows(line_deduped_df.filter("doc_id = 101"), "text", "n_chars") == [
        ("its own line", 12)
    ]
    assert set(collect_as_dict(line_deduped_df, "text")) - set(
        collect_as_dict(doc_deduped_df, "text")
    ) == {102}
    word_counts = {source: 0 for source in "ab"}
    for source, text in rows(mixed_df, "source", "text"):
        word_counts[source] += len(text.split())
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.05)
    encoding = load_tiktoken_encoding()
    expected = [
        (doc_id, encoding.encode_ordinary(text))
        for doc_id, text in rows(mixed_df, "doc_id", "text")
    ]
    assert rows(encoded_df, "doc_id", "ids") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
