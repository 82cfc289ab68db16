"""Tests that responses are streamed, never fully loaded into memory. All pages, including malformed ones, are synthetic."""

import json
import random
import tracemalloc
from itertools import batched, chain, repeat

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    crosswalk,
    doc,
    documents,
    make_df,
    make_fx_page,
    landed,
    record,
    rows,
    make_soy_report,
    table,
    values,
)
from tests.test_responses import (
    JSON_TOKENS,
    JSON_VALUES,
    parses_as_object,
    make_export_body,
)
from tradelake.plans import queries as plans
from tradelake.silver import queries as silver
from tradelake.silver import trade
from tradelake.sources import boundaries, slices
from tradelake.sources.inputs import DOCUMENT_TABLES, union_with_tag
from tradelake.sources.responses import ParsedResponse
from tradelake.streaming import queries as streaming
from tradelake.streaming.ingest import LakeIngest

LONG_TOKENS = [
    "-Infinity",
    '"\\ud83d\\ude00"',
    "1" * 40 + ".5E+10",
    '"' + "x" * 40,
    " " * 40,
]


@pytest.fixture
def python_peak(spark, monkeypatch, tmp_path_factory):
    """Return a function that reports the peak Python plus Arrow memory, in bytes, of any `mapInArrow` task so far."""
    df_class = type(spark.range(0))
    peaks_dir = tmp_path_factory.mktemp("peaks")
    original_map_in_arrow = df_class.mapInArrow

    def profiled_map_in_arrow(df, func, *args):
        def profiled_func(batches):
            tracemalloc.start()
            try:
                for batch in func(batches):
                    (
                        peaks_dir
                        / str(
                            tracemalloc.get_traced_memory()[1]
                            + pa.total_allocated_bytes()
                        )
                    ).touch()
                    yield batch
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, profiled_func, *args)

    monkeypatch.setattr(df_class, "mapInArrow", profiled_map_in_arrow)
    return lambda: max(int(peak_file.name) for peak_file in peaks_dir.iterdir())


def try_outline(text, depth=3, keep=list):
    try:
        return boundaries.outline(text, depth, keep=keep)
    except ValueError:
        return None


@settings(max_examples=1000, deadline=None)
@given(
    JSON_VALUES,
    st.lists(st.sampled_from(JSON_TOKENS + LONG_TOKENS), max_size=2),
    st.integers(0, 60),
    st.integers(1, 30),
)
def test_chunked_parse_matches_full_text_parse(
    value, inserted_tokens, offset, chunk_size
):
    original_json = json.dumps({"a": [value, value], "b": value})
    text = original_json[:offset] + "".join(inserted_tokens) + original_json[offset:]
    for depth in (1, 3):
        assert try_outline(
            map("".join, batched(text, chunk_size)), depth
        ) == try_outline(text, depth)


def test_chunk_boundary_can_split_value_or_multibyte_character():
    items = [
        '"ç😀\\ud83d\\ude00\\\\' + "x" * 30 + '"',
        f"-{'1' * 30}.5E+10",
        '{"a": [1.5, false], "a": NaN}',
        "null",
    ]
    body = (
        '{"sheets"  :  {"Feijão": [' + f"{' ' * 20},{' ' * 20}".join(items) + "]}}  "
    ).encode()
    for offset in range(len(body) + 1):
        parsed_items = ParsedResponse(
            [body[:offset], body[offset:]], "crop", list
        ).parts["Feijão"]
        assert [item[1:] for item in parsed_items] == list(
            zip(items, [True, True, False, True])
        )
    assert ParsedResponse([body, "ç".encode()[:1]], "crop").top_keys is None


@pytest.mark.parametrize(
    ("head", "middle", "tail", "expected"),
    [
        ('{"a": [', '"%s", ', "1]}", {"a": [10_001]}),
        ('{"a": {', '"b": "%s", ', '"c": 1}}', {"a": None}),
        ('{"a": [{"b" 1}, ', '"%s", ', "1]}", None),
        ('{"a": [1, ', "%s", "2]}", {"a": [2]}),
    ],
    ids=["records", "unopened object", "broken early", "white space"],
)
def test_parser_releases_consumed_text(head, middle, tail, expected):
    chunks = chain([head], repeat(middle % (" " * 1000), 10_000), [tail])
    tracemalloc.start()
    try:
        assert try_outline(chunks, 1, lambda items: [sum(1 for _ in items)]) == expected
        assert tracemalloc.get_traced_memory()[1] < 2**20
    finally:
        tracemalloc.stop()


def test_arrow_error_is_not_treated_as_corrupt_body():
    def failing_chunks():
        yield b'{"value": ['
        raise pa.ArrowInvalid

    with pytest.raises(pa.ArrowInvalid):
        ParsedResponse(failing_chunks(), "fx")


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_sliced_values_round_trip_even_after_partial_reads(spark, batch_rows):
    lengths = [
        0,
        1,
        slices.SLICE_BYTES,
        slices.SLICE_BYTES + 1,
        slices.PIECE_BYTES + 1,
        0,
    ]
    contents = [
        None,
        *map(random.Random(0).randbytes, lengths),
        b"twice",
        b"twice",
        None,
    ]
    files_df = make_df(
        spark, "id int, content binary", *((1, content) for content in contents)
    )
    batches = (
        slices.split_into_slices(files_df, "content")
        .toArrow()
        .combine_chunks()
        .to_batches(batch_rows)
    )
    reassembled = [
        (row.to_pylist(), b"".join(chunks))
        for row, chunks in slices.stream_sliced_rows(batches, "content")
    ]
    assert reassembled == [([{"id": 1}], content or b"") for content in contents]
    first_bytes = [
        next(chunks, b"")[:1]
        for _, chunks in slices.stream_sliced_rows(batches, "content")
    ]
    assert first_bytes == [(content or b"")[:1] for content in contents]


def test_end_of_large_page_determines_valid_records_and_row_numbers(spark):
    def make_flow_json(name, first_fob):
        items = [record(metricFOB=first_fob + i, note="ç" * 500) for i in range(3000)]
        return f'"{name}": {json.dumps({"data": items}, ensure_ascii=False)}'

    page = f"{{{make_flow_json('export', -5000)}, {make_flow_json('import', 3001)}, {make_flow_json('export', 1)}}}"
    bodies = [
        page[:-1],
        page,
        "<" + page,
        page + "x",
        make_export_body(json.dumps(record(metricFOB=1))),
    ]
    checked_df = trade.check(
        documents(
            spark, *(doc(doc_id, body) for doc_id, body in enumerate(bodies))
        ).coalesce(1)
    )
    counts_df = checked_df.groupBy("doc_id").agg(
        F.count("row_no"), F.count_if(F.col("row_no") == F.col("fob_usd"))
    )
    assert rows(counts_df) == [
        (0, 0, 0),
        (1, 6000, 6000),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 1),
    ]


@pytest.mark.parametrize(
    ("query", "records"),
    [
        (plans.historical_backfill, "sum(trade_facts)"),
        (plans.merge_trade_months, "sum(row_count)"),
        (silver.validate_trade_records, "count(DISTINCT row_no)"),
        (streaming.stream_lake_ingest, "sum(trade_count)"),
    ],
)
def test_job_peak_memory_is_below_page_size(
    spark, tmp_path, python_peak, query, records
):
    page = make_export_body(*[json.dumps(record(note="x" * 900))] * 64_000)
    raw_docs = landed(
        spark,
        port=[make_soy_report(1)],
        fx=[doc(1, make_fx_page(1))],
        trade=[doc(1, page)],
    )
    tables = {
        name: raw_docs.documents[source] for source, name in DOCUMENT_TABLES.items()
    }
    tables |= dict(
        port_grid=raw_docs.port_grid,
        crosswalk=crosswalk(spark),
        trade_rows=table(spark, "trade_rows", {}),
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert values(query(spark, str(tmp_path)), F.expr(records)) == [64_000]
    assert python_peak() < 48 * 2**20 < len(page)


def test_merge_memory_is_bounded_with_many_small_records(spark, tmp_path, python_peak):
    raw_docs = landed(spark, trade=[doc(1, make_export_body(json.dumps(record())))])
    empty_records_df = documents(
        spark, doc(2, make_export_body(*["{}"] * 300_000))
    ).withColumn("period", F.add_months("period", 1))
    tables = {
        name: raw_docs.documents[source] for source, name in DOCUMENT_TABLES.items()
    }
    tables |= dict(
        port_grid=raw_docs.port_grid, trade_rows=table(spark, "trade_rows", {})
    )
    for name, df in (
        tables | {"trade_docs": tables["trade_docs"].union(empty_records_df)}
    ).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert values(
        plans.merge_trade_months(spark, str(tmp_path)).filter("origin = 'landed'"),
        "row_count",
    ) == [1]
    # Most of this limit is headroom for the modules that a new worker imports.
    assert python_peak() < 40 * 2**20


def test_validation_does_not_buffer_large_non_record_values(
    spark, tmp_path, python_peak
):
    valid_record = json.dumps(record())
    large_payload = ", ".join([json.dumps(record(note="x" * 2000))] * 12_000)
    pages = [
        make_export_body(valid_record, f"[{large_payload}]", valid_record),
        make_export_body(valid_record, f'"{"x" * len(large_payload)}"', valid_record),
        f'{{"earlier": [{{"list": [{large_payload}]}}], {make_export_body(valid_record, valid_record)[1:]}',
    ]
    docs_df = documents(
        spark, *(doc(doc_id, page) for doc_id, page in enumerate(pages))
    )
    docs_df.write.parquet(f"{tmp_path}/trade_docs.parquet")
    checked_df = silver.validate_trade_records(spark, str(tmp_path))
    assert rows(checked_df, "doc_id", "row_no", "error_field") == [
        (doc_id, row_no, None) for doc_id in range(3) for row_no in (1, 2)
    ]
    assert python_peak() < 48 * 2**20


@settings(max_examples=1500, deadline=None)
@given(
    JSON_VALUES,
    st.lists(st.sampled_from(JSON_TOKENS + LONG_TOKENS), max_size=2),
    st.integers(0, 60),
    st.integers(1, 80),
)
def test_skipped_value_validation_matches_full_parse(
    value, inserted_tokens, offset, chunk_size
):
    original_json = json.dumps({"a": [value, value], "b": value})
    text = original_json[:offset] + "".join(inserted_tokens) + original_json[offset:]
    chunks = map("".join, batched(text, chunk_size))
    expected = parses_as_object(lambda body: json.loads(body, parse_constant=int), text)
    assert (
        parses_as_object(
            lambda body: boundaries.outline(body, 3, wanted=lambda *_: False), chunks
        )
        == expected
    )


@pytest.mark.parametrize(
    ("source", "layout", "texts"),
    [
        ("fx", '{"other": ITEMS, "value": ITEMS}', ['"a"', '{"b": 1}', "[{}]"]),
        (
            "trade",
            '{"export": {"data": {"list": ITEMS}}, "other": 1, "import": {"data": ITEMS}}',
            ["", '{"b": 1}', ""],
        ),
        (
            "crop",
            '{"sheets": {"Soja": ITEMS, "": ITEMS}, "other": ITEMS}',
            ["", '{"b": 1}', ""],
        ),
    ],
)
def test_skipped_items_preserve_array_positions(source, layout, texts):
    body = [layout.replace("ITEMS", '["a", {"b": 1}, [{}]]').encode()]
    response = ParsedResponse(
        body, source, lambda items: [text for _, text, _ in items], records_only=True
    )
    assert response.parts == dict.fromkeys(ParsedResponse(body, source).parts, texts)
    assert "other" not in response.top_keys


def test_micro_batch_does_not_rescan_trade_pages_per_source(spark, lake):
    raw_docs = landed(
        spark,
        [make_soy_report(1)],
        [doc(1, make_fx_page(1))],
        [doc(1, make_export_body(json.dumps(record())))],
    )
    read_count = spark.sparkContext.accumulator(0)
    trade_docs_df = raw_docs.documents["trade"]

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    tagged_df = union_with_tag(
        raw_docs.documents
        | {"trade": trade_docs_df.mapInArrow(count_reads, trade_docs_df.schema)}
    )
    # Block predicate pushdown, as a real micro-batch does.
    micro_batch_df = tagged_df.mapInArrow(lambda batches: batches, tagged_df.schema)
    LakeIngest(lake, lambda: raw_docs.port_grid, crosswalk(spark)).ingest(
        micro_batch_df, 0
    )
    assert [lake.silver(source).read().count() for source in ("fx", "trade")] == [1, 1]
    # One scan each for the batch receipt, splitting off the other sources, the small bodies and the large bodies.
    assert read_count.value == 4
