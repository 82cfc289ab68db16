"""Tests that documents reach Python workers intact and in size-bounded Arrow batches. All test data is synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    JAN,
    crosswalk,
    doc,
    make_df,
    landed,
    rows,
    table,
    make_trade_page,
)
from tradelake.plans import queries as plans
from tradelake.silver import queries as silver
from tradelake.sources import files, responses
from tradelake.sources.inputs import DOCUMENT_TABLES
from tradelake.sources.slices import SLICE_BYTES, reassemble_rows, split_into_slices
from tradelake.streaming import queries as streaming


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return a function that measures the largest Arrow batch, in bytes, that a step would pass to Python."""
    dataframe_cls = type(spark.range(0))

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def measure(step):
        map_in_arrow = dataframe_cls.mapInArrow
        input_dfs = []
        with monkeypatch.context() as patch:
            patch.setattr(
                dataframe_cls,
                "mapInArrow",
                lambda df, *args: input_dfs.append(df) or map_in_arrow(df, *args),
            )
            step()
        return max(
            size
            for df in input_dfs
            for (size,) in df.mapInArrow(get_batch_sizes, "bytes long").collect()
        )

    return measure


@pytest.mark.parametrize(
    ("batch_rows", "large_types"), [(1, False), (3, True), (10_000, False)]
)
def test_split_and_reassemble_round_trip(spark, batch_rows, large_types):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    lengths = [0, 1, SLICE_BYTES - 1, SLICE_BYTES, SLICE_BYTES + 1, 9 * SLICE_BYTES, 0]
    contents = [None, *map(rng.randbytes, lengths), None, b"twice", b"twice"]
    input_df = (
        make_df(session, "id int, content binary", *enumerate(contents))
        .toDF("file.id", "content")
        .coalesce(2)
    )
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    result_df = split_into_slices(input_df, "content").withColumnRenamed(
        "file.id", "id"
    )
    result_df = result_df.mapInArrow(
        lambda batches: reassemble_rows(batches, "content"), "id int, content binary"
    )
    assert rows(result_df) == list(enumerate(contents))


def test_decode_files_limits_arrow_batch_size(spark, largest_batch):
    downloads = spark.range(0, 400, numPartitions=1).withColumn(
        "content", F.lit(b"x" * 100_000)
    )
    assert largest_batch(lambda: files.decode_files(downloads, len, "int")) < 8 * 2**20
    assert rows(files.decode_files(downloads, len, "int")) == [
        (row_id, 100_000) for row_id in range(400)
    ]


def test_extract_record_chunks_limits_arrow_batch_size(spark, largest_batch):
    lineage = (
        "id AS doc_id",
        f"DATE '{JAN}' AS period",
        f"TIMESTAMP_NTZ '{JAN}' AS fetched_at",
        "'page' AS file_name",
    )
    pages = (
        spark.range(0, 4000, numPartitions=1)
        .selectExpr(*lineage)
        .withColumn("body", F.lit("{}" + " " * 10_000))
    )
    assert (
        largest_batch(lambda: responses.extract_record_chunks(pages, "trade"))
        < 8 * 2**20
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.historical_backfill,
        plans.merge_trade_months,
        silver.validate_trade_records,
        streaming.stream_lake_ingest,
    ],
)
def test_jobs_limit_arrow_batch_size_for_large_pages(
    spark, tmp_path, largest_batch, query
):
    inputs = landed(
        spark, trade=[doc(1, json.dumps(make_trade_page(1)) + " " * 12_000_000)]
    )
    tables = {
        name: inputs.documents[source] for source, name in DOCUMENT_TABLES.items()
    }
    tables |= dict(
        port_grid=inputs.port_grid,
        crosswalk=crosswalk(spark),
        trade_rows=table(spark, "trade_rows", {}),
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert largest_batch(lambda: query(spark, str(tmp_path))) < 8 * 2**20
