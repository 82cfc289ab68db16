"""Tests for the helpers shared by the corpus operators."""

from threading import Event

import pytest
from pyspark.sql import DataFrameWriter

from tradelake.execution import run_concurrently
from tradelake.llm import documents
from tradelake.llm.documents import materialize_and_release_shuffles


def test_concurrent_writes_enable_shuffle_cleanup_and_restore_session_conf(
    spark, monkeypatch
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    conf_during_writes = []
    original_conf = session.conf.get(documents._SHUFFLE_CLEANUP_CONF_KEY)
    first_writing = Event()
    second_writing = Event()
    first_done = Event()

    def overlapping_write(writer, *args, **kwargs):
        started, awaited = (
            (second_writing, first_done)
            if first_writing.is_set()
            else (first_writing, second_writing)
        )
        started.set()
        assert awaited.wait(60)
        conf_during_writes.append(session.conf.get(documents._SHUFFLE_CLEANUP_CONF_KEY))
        original_write(writer, *args, **kwargs)

    def run_first_write():
        materialize_and_release_shuffles(session.range(1))
        first_done.set()

    def run_second_write():
        assert first_writing.wait(60)
        materialize_and_release_shuffles(session.range(2))

    monkeypatch.setattr(DataFrameWriter, "parquet", overlapping_write)
    run_concurrently(session, [run_first_write, run_second_write])
    assert (
        conf_during_writes,
        session.conf.get(documents._SHUFFLE_CLEANUP_CONF_KEY),
    ) == (["true", "true"], original_conf)


@pytest.mark.parametrize("own", ["true", "false"])
def test_failed_write_restores_session_conf(spark, monkeypatch, own):
    def raise_disk_full(*args, **kwargs):
        raise OSError("no space left")

    session = spark.newSession()
    session.conf.set(documents._SHUFFLE_CLEANUP_CONF_KEY, own)
    monkeypatch.setattr(DataFrameWriter, "parquet", raise_disk_full)
    with pytest.raises(OSError, match="no space"):
        materialize_and_release_shuffles(session.range(1))
    assert session.conf.get(documents._SHUFFLE_CLEANUP_CONF_KEY) == own
