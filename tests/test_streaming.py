"""Tests for streaming job output after each incremental run. Every run restarts from the checkpoint."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import (
    EARLY,
    FEB,
    JAN,
    LATE,
    LATER,
    MAR,
    crosswalk,
    get_data_file_mtimes,
    doc,
    make_df,
    make_fx_page,
    landed,
    rows,
    make_soy_report,
    table,
    make_trade_page,
)
from tradelake.plans.build import with_lake_totals
from tradelake.sources.inputs import DOCUMENT_TABLES, InputDatasets
from tradelake.streaming import ingest
from tradelake.streaming.ports import MonthReadiness, PortReportVersions
from tradelake.streaming.replay import replay
from tradelake.streaming.sinks import LiveTable, for_each_batch
from tradelake.streaming.trade import BreakerAlerts, LaneRegistry, TradeSummary


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the named input tables and runs a job on all available data."""
    inputs = InputDatasets(spark, str(tmp_path / "inbox"))

    def run(job, **rows_by_table):
        for name, new_rows in rows_by_table.items():
            table(spark, name, *new_rows).write.parquet(inputs.path(name), "append")
        job.writer(*map(inputs.stream, rows_by_table)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return run


def crash_after(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise ConnectionError

    return wrapper


def test_late_page_retracts_published_fetch_after_crash_recovery(
    spark, lake, deliver, monkeypatch
):
    report = make_soy_report(1)
    job = ingest.LakeIngest(
        lake, lambda: landed(spark, port=[report]).port_grid, crosswalk(spark)
    )
    empty_inputs = dict.fromkeys(DOCUMENT_TABLES.values(), ())

    def get_january_totals():
        return rows(
            with_lake_totals(make_df(spark, "period date", (JAN,)), lake),
            "trade_count",
            "quarantined",
            "gold_rows",
        )

    deliver(
        job,
        **empty_inputs
        | dict(
            port_reports=[report[0]],
            fx_docs=[doc(1, make_fx_page(1))],
            trade_docs=[doc(1, make_trade_page(19, bad=1))],
        ),
    )
    assert get_january_totals() == [(19, 1, 20)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ConnectionError"
    ):
        patch.setattr(ingest, "keep_evidence", crash_after(ingest.keep_evidence))
        deliver(
            job, **empty_inputs | dict(trade_docs=[doc(2, make_trade_page(0, bad=1))])
        )
    deliver(job, **empty_inputs)
    assert get_january_totals() == [(0, 2, 0)]


def test_current_report_version_is_selected_by_fetch_time_not_arrival_order(
    spark, lake, deliver
):
    rejected = make_soy_report(1, "1", "9", fetched_at=LATER)
    newer = make_soy_report(2, "20", fetched_at=LATE)
    older = make_soy_report(3)
    job = PortReportVersions(
        lake, lambda: landed(spark, port=[rejected, newer, older]).port_grid
    )
    for (report, _), expected in [
        (rejected, (1, 1, None, None, False)),
        (newer, (2, 1, 2, 20.0, True)),
        (older, (3, 1, 2, 20.0, True)),
    ]:
        deliver(job, port_reports=[report])
        assert rows(job.table.read()) == [(1, JAN, *expected)]


def test_breaker_alert_clears_when_reject_rate_drops(lake, deliver):
    job = BreakerAlerts(lake)
    deliver(job, trade_docs=[doc(1, make_trade_page(1, bad=1)), doc(2, {}, FEB)])
    assert rows(job.table.read(), "period", "reject_pct", "alert") == [
        (JAN, 50.0, True),
        (FEB, None, False),
    ]
    deliver(job, trade_docs=[doc(3, make_trade_page(18)), doc(4, None, FEB)])
    assert rows(job.table.read(), "period", "reject_pct", "alert") == [
        (JAN, 5.0, False),
        (FEB, None, True),
    ]


def test_trade_summary_does_not_double_count_retried_batch(
    spark, lake, deliver, monkeypatch
):
    job = TradeSummary(lake, table(spark, "fx_quotes", {}))
    deliver(
        job,
        trade_rows=[dict(loaded_at=datetime(2025, 3, 31, 23, 59)), dict(period=MAR)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ConnectionError"
    ):
        patch.setattr(LiveTable, "upsert", crash_after(LiveTable.upsert))
        deliver(job, trade_rows=[dict(loaded_at=datetime(2025, 4, 1))])
    deliver(job, trade_rows=[])
    assert rows(job.table.read()) == [
        (JAN, "export", 2, 1, 2.0, 10.0),
        (MAR, "export", 1, 1, 1.0, None),
    ]


def test_months_are_reported_as_waiting_until_customs_data_arrives(
    spark, lake, deliver
):
    job = MonthReadiness(lake, table(spark, "fx_quotes", {}))
    deliver(
        job,
        port_moves=[dict(loaded_at=LATER), dict(period=FEB)],
        trade_rows=[dict(period=MAR)],
    )
    assert rows(job.table.read(), "period", "status") == [
        (JAN, "waiting_trade"),
        (FEB, "waiting_trade"),
    ]
    deliver(
        job,
        port_moves=[dict(loaded_at=EARLY)],
        trade_rows=[dict(loaded_at=LATE), dict(period=FEB)],
    )
    assert rows(job.table.read()) == [
        (1, JAN, EARLY, LATE, "ready", LATE),
        (1, FEB, EARLY, EARLY, "waiting_fx", None),
    ]


def test_lane_registry_keeps_one_row_per_lane_with_out_of_order_loads(lake, deliver):
    job = LaneRegistry(lake)
    earlier_load_time = datetime(2020, 1, 1)
    deliver(job, trade_rows=[dict(concm="1"), {}])
    mtimes_before = get_data_file_mtimes(lake.path("live"))
    deliver(job, trade_rows=[dict(concm="1", period=FEB, loaded_at=LATE)])
    assert get_data_file_mtimes(lake.path("live")) == mtimes_before
    deliver(
        job,
        trade_rows=[
            dict(concm="1", period=month, loaded_at=earlier_load_time)
            for month in (MAR, FEB)
        ],
    )
    assert rows(job.table.read()) == [
        ("export", "Chile", "1", earlier_load_time, FEB, JAN, True)
    ]


def test_replay_delivers_each_row_exactly_once_across_micro_batches(
    spark, lake, folder
):
    inputs, batches = InputDatasets(spark, folder), {}

    def build_writer(quotes):
        return for_each_batch(
            quotes,
            lake,
            "recorder",
            lambda batch_df, batch_id: batches.update({batch_id: rows(batch_df)}),
        )

    replay(inputs, ["fx_quotes"], build_writer)
    assert list(batches) == [0, 1, 2] and all(batches.values())
    assert sorted(row for batch in batches.values() for row in batch) == rows(
        inputs.table("fx_quotes")
    )


def test_micro_batch_rewrites_only_affected_tables(spark, lake, deliver):
    first_report = make_soy_report(1)
    late_report = make_soy_report(2, port_id=2)
    job = ingest.LakeIngest(
        lake,
        lambda: landed(spark, port=[first_report, late_report]).port_grid,
        crosswalk(spark),
    )
    empty_inputs = dict.fromkeys(DOCUMENT_TABLES.values(), ())
    initial_inputs = dict(
        port_reports=[first_report[0]],
        fx_docs=[doc(1, make_fx_page(1))],
        trade_docs=[doc(1, make_trade_page(2))],
    )
    deliver(job, **empty_inputs | initial_inputs)

    def get_trade_mtimes():
        return get_data_file_mtimes(lake.path("silver/trade")) | get_data_file_mtimes(
            lake.path("gold/fact_trade")
        )

    mtimes_before = get_trade_mtimes()
    rejected_doc = doc(2, make_trade_page(1, bad=1), fetched_at=LATE)
    deliver(
        job,
        **empty_inputs | dict(port_reports=[late_report[0]], trade_docs=[rejected_doc]),
    )
    assert rows(lake.fact("fact_port").read(), "port_id") == [(1,), (2,)]
    assert len(mtimes_before) == 2 and get_trade_mtimes() == mtimes_before


def test_lane_registry_does_not_use_state_store(lake, deliver):
    job = LaneRegistry(lake)
    deliver(job, trade_rows=[dict(concm="1", period=FEB)])
    deliver(
        job, trade_rows=[dict(concm="1", period=MAR, loaded_at=datetime(2024, 1, 1))]
    )
    assert rows(job.table.read(), "announced_period", "first_period", "backdated") == [
        (MAR, FEB, True)
    ]
    assert not Path(lake.path("checkpoints/lane_register/state")).exists()
