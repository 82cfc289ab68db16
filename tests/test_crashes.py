"""Test read consistency and recovery after a job crashes between two writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FEB,
    JAN,
    LATE,
    LATER,
    MAR,
    get_data_file_mtimes,
    doc,
    expect_crash_at,
    make_df,
    landed,
    rows,
    make_soy_report,
    make_trade_page,
    values,
)
from tradelake.plans import publish
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import PORT, TRADE
from tradelake.sources import tables
from tradelake.sources.lake import JobRun

SCHEMA = "period date, key int"


def is_clearing_marker(spark, name, text):
    return not text.strip()


@pytest.fixture
def stored(spark, lake):
    table = lake.table("keys", SCHEMA)
    table.replace_partitions(make_df(spark, SCHEMA, (JAN, 1), (FEB, 2)))
    return table


def test_append_is_invisible_until_committed(spark, stored):
    new_df = make_df(spark, SCHEMA, (JAN, 3), (MAR, 4))
    mtimes_before = get_data_file_mtimes(stored.path)
    with expect_crash_at(tables, "write_note", is_clearing_marker):
        stored.extend(new_df)
    # Corrupt one of the new files to simulate a partial copy.
    min(get_data_file_mtimes(stored.path).keys() - mtimes_before.keys()).write_bytes(
        b"PAR1"
    )
    mtimes_after_crash = get_data_file_mtimes(stored.path)
    assert (
        rows(stored.read()) == [(JAN, 1), (FEB, 2)]
        and get_data_file_mtimes(stored.path) == mtimes_after_crash
    )
    stored.extend(new_df)
    assert rows(stored.read()) == rows(spark.read.parquet(stored.path), "period", "key")
    assert rows(stored.read()) == [(JAN, 1), (JAN, 3), (FEB, 2), (MAR, 4)]


def test_overwrite_is_atomic_despite_partially_written_partition(spark, stored):
    with expect_crash_at(tables.ParquetTable, "_replace"):
        stored.replace_partitions(
            make_df(spark, SCHEMA, (JAN, 5), (JAN, 6), (MAR, 7)), covering=[JAN, FEB]
        )
    make_df(spark, "key int", (5,)).write.mode("overwrite").parquet(
        f"{stored.path}/period={JAN}"
    )
    assert rows(stored.read()) == [(JAN, 5), (JAN, 6), (MAR, 7)] and values(
        stored.read([JAN]), "key"
    ) == [5, 6]
    stored.recover()
    assert rows(spark.read.parquet(stored.path), "period", "key") == [
        (JAN, 5),
        (JAN, 6),
        (MAR, 7),
    ]


@pytest.fixture
def large_months(spark):
    """Return two large multi-file partitions that are moved into place, and a small one that is copied."""
    period = f"CASE WHEN id = 0 THEN DATE '{FEB}' WHEN id % 2 = 0 THEN DATE '{JAN}' ELSE DATE '{MAR}' END"
    return spark.range(0, 200_000, numPartitions=2).selectExpr(
        f"{period} AS period", "hash(id) AS key"
    )


def digest(df):
    return rows(df.groupBy("period").agg(F.count("*"), F.sum("key")))


def test_large_partitions_are_written_only_once(
    spark, stored, large_months, monkeypatch
):
    original_replace = tables.ParquetTable._replace
    copied_row_counts = []

    def spy_replace(table, df, clustered):
        copied_row_counts.append(df.count())
        original_replace(table, df, clustered)

    monkeypatch.setattr(tables.ParquetTable, "_replace", spy_replace)
    for _ in range(2):
        stored.replace_partitions(large_months, clustered=True)
    assert copied_row_counts == [1, 1]
    assert (
        digest(stored.read())
        == digest(spark.read.parquet(stored.path))
        == digest(large_months)
    )


@pytest.mark.parametrize(
    "moment",
    [
        (tables.ParquetTable, "_empty", lambda table, month: month == str(MAR)),
        (tables, "write_note", is_clearing_marker),
        (tables, "move_file", lambda spark, name, new_name: "part-00001" in name),
        (
            tables,
            "write_note",
            lambda spark, name, text: name.endswith("moving") and not text.strip(),
        ),
    ],
    ids=[
        "while emptying",
        "before the first move",
        "between two moves",
        "after the last move",
    ],
)
def test_large_partition_overwrite_is_atomic_at_every_crash_point(
    spark, stored, large_months, moment
):
    with expect_crash_at(*moment):
        stored.replace_partitions(large_months, clustered=True)
    expected = digest(large_months)
    assert digest(stored.read()) == expected
    stored.recover()
    assert digest(stored.read()) == digest(spark.read.parquet(stored.path)) == expected


def test_overwrite_with_truncated_journal_marker_is_discarded(spark, stored):
    with expect_crash_at(tables, "write_note"):
        stored.replace_partitions(make_df(spark, SCHEMA, (JAN, 5), (FEB, 6)))
    Path(stored.path, "_journal/pending").write_text(str(JAN))
    stored.recover()
    assert rows(stored.read()) == [(JAN, 1), (FEB, 2)]


def test_rows_outside_covered_months_still_overwrite_their_partitions(spark, stored):
    stored.replace_partitions(make_df(spark, SCHEMA, (JAN, 5)), covering=[MAR])
    assert rows(stored.read()) == [(JAN, 5), (FEB, 2)]


def test_new_partitions_skip_staging_and_small_files_can_be_compacted(spark, stored):
    stored.upsert(make_df(spark, SCHEMA, (MAR, 3)), ["period", "key"])
    stored.extend(make_df(spark, SCHEMA, (MAR, 4)))
    assert (
        len(get_data_file_mtimes(stored.path)) == 4
        and not Path(stored.path, "_journal/rows").exists()
    )
    stored.compact([MAR])
    assert len(get_data_file_mtimes(stored.path)) == 3 and values(
        stored.read(), "key"
    ) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "moment",
    [(tables.ParquetTable, "_replace"), (publish, "log_verdicts")],
    ids=["in silver", "after"],
)
@pytest.mark.parametrize("feed", [PORT, TRADE], ids=lambda feed: feed.name)
def test_stale_version_is_rejected_after_publish_crash(spark, lake, feed, moment):
    def publish_version(doc_id, **overrides):
        raw_docs = landed(
            spark,
            port=[make_soy_report(doc_id, **overrides)],
            trade=[doc(doc_id, make_trade_page(1), **overrides)],
        )
        publish.publish(validate_source(raw_docs, feed), lake, JobRun())

    publish_version(1)
    with expect_crash_at(*moment):
        publish_version(3, fetched_at=LATER)
    publish_version(2, fetched_at=LATE)
    assert rows(lake.silver(feed.name).read(), "doc_id", "fetched_at") == [(3, LATER)]
    verdicts_df = lake.read_report("verdicts", "batch_id bigint, published boolean")
    assert rows(verdicts_df, "batch_id", "published") == [(1, True), (2, False)]
