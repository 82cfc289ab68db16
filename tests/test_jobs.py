"""Tests for the jobs that write to the lake: which partitions they rewrite and how they recover from failures."""

import json
from datetime import date
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    APR,
    FEB,
    JAN,
    LATE,
    MAR,
    crosswalk,
    get_data_file_mtimes,
    doc,
    documents,
    make_fx_page,
    landed,
    record,
    rows,
    silver,
    make_soy_report,
    make_state_row,
    table,
    make_trade_page,
    values,
)
from tradelake.execution import stage
from tradelake.gold import facts
from tradelake.gold.calendar import calendar
from tradelake.gold.crosswalk import apply_suggestions
from tradelake.plans import backfill, corrections, dashboard, remapping
from tradelake.plans.build import build_facts, with_fact_totals, with_lake_totals
from tradelake.plans.monthly import run_month
from tradelake.plans.publish import publish
from tradelake.plans.queries import revise_crosswalk
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import FX, PORT, TRADE
from tradelake.sources import bronze, files
from tradelake.sources.inputs import InputDatasets, RawDocuments
from tradelake.sources.lake import JobRun

BOTH_MONTHS = [dict(period=JAN), dict(period=FEB)]


@pytest.fixture(scope="module")
def quarter(spark):
    """Raw documents: January is complete, February has no crop survey, March has only invalid FX quotes and a corrupt survey."""
    months = list(enumerate([JAN, FEB, MAR]))
    return landed(
        spark,
        port=[make_soy_report(doc_id, period=month) for doc_id, month in months],
        fx=[
            doc(doc_id, make_fx_page(1, bad=month == MAR), month)
            for doc_id, month in months
        ],
        trade=[
            doc(doc_id, make_trade_page(19, bad=1), month) for doc_id, month in months
        ],
        crop=[
            doc(
                0,
                {
                    "sheets": {
                        "Soja": [make_state_row("MT", 3), make_state_row("GO", 1)]
                    }
                },
            ),
            doc(2, None, MAR),
        ],
    )


def test_newer_report_replaces_only_its_own_port(spark, lake):
    for reports in (
        [
            make_soy_report(1, port_id=1),
            make_soy_report(2, port_id=2),
            make_soy_report(3, port_id=3),
        ],
        [
            make_soy_report(4, "7", port_id=1, fetched_at=LATE),
            make_soy_report(5, "1", "100", port_id=2, fetched_at=LATE),
        ],
    ):
        publish(validate_source(landed(spark, port=reports), PORT), lake, JobRun())
    assert rows(lake.silver("port").read(), "port_id", "doc_id", "tonnes") == [
        (1, 4, 7.0),
        (2, 2, 100.0),
        (3, 3, 100.0),
    ]
    verdicts_df = lake.read_report(
        "verdicts", "source string, batch_id bigint, verdict string"
    )
    assert rows(
        verdicts_df.filter("verdict != 'passed'"), "source", "batch_id", "verdict"
    ) == [("port", 5, "not_covered")]


def test_rebuild_overwrites_only_rebuilt_partitions_in_all_facts(spark, lake):
    status_df = build_facts(
        silver(spark, *[BOTH_MONTHS] * 4), crosswalk(spark), lake, JobRun()
    )
    jan_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.path("gold")).items()
        if str(JAN) in str(path)
    }
    # January now has no FX quotes, so it is not rebuilt; February now has no crop survey.
    build_facts(
        silver(spark, BOTH_MONTHS * 2, [dict(period=FEB)], BOTH_MONTHS, []),
        crosswalk(spark),
        lake,
        JobRun(),
    )
    assert rows(
        with_fact_totals(status_df, lake), "period", "port_facts", "origin_facts"
    ) == [(JAN, 1, 1), (FEB, 2, 0)]
    assert (
        len(jan_mtimes) == 3
        and get_data_file_mtimes(lake.path("gold")).items() > jan_mtimes.items()
    )


def test_monthly_run_writes_only_its_partition_and_skips_missing_survey(
    spark, lake, quarter
):
    result = run_month(quarter, crosswalk(spark), lake, date(2025, 4, 15))
    assert (result.period, result.status_code) == (FEB, 200)
    assert [(stage.status, stage.row_count) for stage in result.stages] == [
        ("ok", 1),
        ("ok", 1),
        ("ok", 19),
        ("skipped", 0),
        ("ok", 20),
    ]
    assert {
        partition_dir.name for partition_dir in Path(lake.root).rglob("period=*")
    } == {f"period={FEB}"}
    for feed in (PORT, TRADE):
        assert rows(
            validate_source(lake.read_bronze(), feed).in_force(), "period", "batch_id"
        ) == [(FEB, 1)]


def test_monthly_run_fails_fast_and_keeps_quarantined_rows(spark, lake, quarter):
    result = run_month(quarter, crosswalk(spark), lake, date(2025, 4, 16))
    assert (result.period, result.status_code) == (MAR, 500)
    assert [stage.status for stage in result.stages] == [
        "ok",
        "failed",
        "not_run",
        "not_run",
        "not_run",
    ]
    assert values(lake.read_quarantine(), "source") == ["fx"]
    assert not any(
        lake_table.exists()
        for lake_table in (
            lake.bronze("trade"),
            lake.silver("trade"),
            lake.fact("fact_port"),
        )
    )


def test_crashed_backfill_resumes_without_reprocessing_or_duplicates(
    spark, lake, quarter, monkeypatch
):
    def make_job():
        return backfill.Backfill(
            quarter,
            crosswalk(spark),
            lake,
            date(2020, 1, 1),
            APR,
            floor=JAN,
            months_per_step=2,
        )

    def crash_on_second_step(*args):
        if lake.fact("fact_port").exists():
            raise ConnectionError
        return build_facts(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "build_facts", crash_on_second_step)
        make_job().run()
    assert make_job().pending() == [MAR, APR]
    first_step_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.root).items()
        if str(MAR) not in str(path)
    }

    totals_df = with_lake_totals(
        make_job().run().select("period", "finished_in", "failed_stages"), lake
    )
    assert rows(
        totals_df,
        "period",
        "finished_in",
        "failed_stages",
        "silver_rows",
        "gold_rows",
        "quarantined",
    ) == [
        (JAN, 1, [], 23, 22, 1),
        (FEB, 1, [], 21, 20, 1),
        (MAR, 2, ["crop_silver", "fx_silver", "gold"], 20, 0, 2),
        (APR, 2, ["fx_bronze", "gold", "port_bronze", "trade_bronze"], 0, 0, 0),
    ]
    final_mtimes = get_data_file_mtimes(lake.root)
    assert final_mtimes.items() > first_step_mtimes.items()
    assert (
        make_job().run().count() == 4
        and get_data_file_mtimes(lake.root) == final_mtimes
    )


def test_backfill_with_reversed_range_is_noop(spark, lake, quarter):
    assert backfill.Backfill(quarter, crosswalk(spark), lake, MAR, JAN).run().isEmpty()
    assert not Path(lake.root).exists()


def test_merge_overwrites_both_trade_flows_in_partition(spark, lake):
    history = corrections.History(lake, TRADE)
    history.seed(
        table(spark, "trade_rows", *BOTH_MONTHS, dict(period=FEB, flow="import"))
    )
    jan_mtimes = get_data_file_mtimes(f"{history.table.path}/period={JAN}")
    history.merge(table(spark, "trade_rows", dict(period=FEB, fob_usd=9.0)))
    assert rows(history.table.read(), "period", "origin", "fob_usd") == [
        (JAN, "history", 1.0),
        (FEB, "landed", 9.0),
    ]
    assert get_data_file_mtimes(f"{history.table.path}/period={JAN}") == jan_mtimes


def test_restate_upserts_only_corrected_partitions(spark, lake):
    three_months = [*BOTH_MONTHS, dict(period=MAR)]
    history = silver(
        spark,
        port=three_months,
        fx=BOTH_MONTHS,
        trade=[*three_months, dict(period=APR)],
    )
    lake.fact("fact_trade").replace_partitions(facts.build_trade_fact(history))
    jan_mtimes = get_data_file_mtimes(lake.path(f"gold/fact_trade/period={JAN}"))
    corrected_df = table(
        spark, "fx_quotes", *(dict(period=month, sell=6.0) for month in (FEB, MAR, APR))
    )
    assert rows(
        corrections.restate(lake, history, corrected_df),
        "period",
        "restated",
        "old_fob_brl",
        "new_fob_brl",
    ) == [
        (JAN, False, 5.0, 5.0),
        (FEB, True, 5.0, 6.0),
        (MAR, True, None, 6.0),
    ]
    assert (
        get_data_file_mtimes(lake.path(f"gold/fact_trade/period={JAN}")) == jan_mtimes
    )


def test_refresh_overwrites_previous_extracts(spark, lake):
    for months in (BOTH_MONTHS, [dict(period=FEB)] * 2):
        silver_tables = silver(spark, *[months] * 4)
        extracts = dashboard.refresh_extracts(
            facts.build_all_facts(silver_tables, crosswalk(spark)),
            calendar(silver_tables.trade, JAN, FEB),
            lake,
        )
    assert rows(dashboard.build_overview(extracts)) == [
        (JAN, "2025-01", None, None, 0, 0, None, None),
        (FEB, "2025-02", 2.0, None, 1, 0, 2.0, 2.0),
    ]


def test_large_page_is_landed_scanned_and_published_without_truncation(spark, lake):
    record_json = json.dumps(record(note="x" * 50_000))
    body_col = F.concat(
        F.lit('{"import": {"data": ['),
        F.array_join(F.array_repeat("body", 3000), ","),
        F.lit("]}}"),
    )
    large_df = stage(documents(spark, doc(1, record_json))).withColumn("body", body_col)
    bronze.land_responses(large_df, "trade", lake)
    publish(validate_source(lake.read_bronze(), TRADE), lake, JobRun())
    assert lake.silver("trade").read().count() == 3000

    files.write_json_files(
        large_df.withColumn("source", F.lit("trade")), lake.path("export")
    )
    scanned_df = files.read_json_files(spark, lake.path("export")).filter(
        "size_bytes > 150000000"
    )
    assert rows(scanned_df, "readable", "top_keys") == [(True, ["import"])]
    truncated_docs = RawDocuments(
        {"trade": large_df.withColumn("body", F.left("body", F.lit(149_000_000)))}
    )
    assert values(validate_source(truncated_docs, TRADE).batches, "verdict") == [
        "unreadable"
    ]


def test_fetch_with_corrupt_page_stays_blocked_in_bronze(spark, lake):
    # The truncated page is synthetic test data.
    for second_page, verdict in (
        ('{"export": {"data": [', "unreadable"),
        (make_trade_page(1), "passed"),
    ):
        bronze.land_responses(
            documents(spark, doc(1, make_trade_page(2)), doc(2, second_page)),
            "trade",
            lake,
        )
        assert values(
            validate_source(lake.read_bronze(), TRADE).batches, "verdict"
        ) == [verdict]


def test_older_version_does_not_overwrite_newer(spark, lake):
    newer_docs = landed(
        spark,
        port=[make_soy_report(1, "7", fetched_at=LATE)],
        trade=[doc(1, make_trade_page(3), fetched_at=LATE)],
    )
    older_docs = landed(
        spark,
        port=[make_soy_report(2, "8"), make_soy_report(3, "9", port_id=2)],
        trade=[doc(2, make_trade_page(1))],
    )
    for raw_docs, feed in product((newer_docs, older_docs), (PORT, TRADE)):
        publish(validate_source(raw_docs, feed), lake, JobRun())
    assert rows(lake.silver("port").read(), "port_id", "tonnes") == [(1, 7.0), (2, 9.0)]
    assert values(lake.silver("trade").read(), "doc_id") == [1, 1, 1]


def test_open_ended_backfill_resumes_after_new_months_land(spark, lake, quarter):
    backfill.Backfill(quarter.in_months([JAN]), crosswalk(spark), lake).run()
    report_df = backfill.Backfill(
        quarter, crosswalk(spark), lake, months_per_step=1
    ).run()
    assert rows(report_df, "period", "finished_in", "port_facts") == [
        (JAN, 1, 1),
        (FEB, 2, 1),
        (MAR, 2, 0),
    ]
    assert values(lake.quarantine("trade").read(), "period") == [JAN, FEB, MAR]


def test_month_filter_prunes_grid_partitions(spark, quarter):
    partitioned_docs = quarter.with_grid_by_month()
    # Corrupt the other partitions so that reading them fails the test.
    for file in partitioned_docs.port_grid.inputFiles():
        if f"period={FEB}" not in file:
            Path(urlsplit(file).path).write_bytes(b"no Parquet")
    assert rows(
        validate_source(partitioned_docs.in_months([FEB]), PORT).published_rows(),
        "period",
        "tonnes",
    ) == [(FEB, 100.0)]


def test_fx_correction_rewrites_only_affected_port_and_trade_partitions(spark, lake):
    history = silver(spark, BOTH_MONTHS, BOTH_MONTHS, BOTH_MONTHS, BOTH_MONTHS)
    corrections.seed_silver(history, lake)
    build_facts(history, crosswalk(spark), lake, JobRun())
    mtimes_before = get_data_file_mtimes(lake.path("gold"))
    corrected_docs = landed(
        spark,
        fx=[doc(1, make_fx_page(1, sell=6.0)), doc(2, make_fx_page(1, bad=1), FEB)],
    )
    corrections.load_corrections(corrected_docs, [FX], crosswalk(spark), lake, JobRun())
    rewritten_partitions = {
        file.parts[-3:-1]
        for file, _ in get_data_file_mtimes(lake.path("gold")).items()
        - mtimes_before.items()
    }
    assert rewritten_partitions == {
        ("fact_port", f"period={JAN}"),
        ("fact_trade", f"period={JAN}"),
    }

    corrections.restate(
        lake, history, table(spark, "fx_quotes", dict(period=FEB, sell=7.0))
    )
    for name in ("fact_port", "fact_trade"):
        assert rows(lake.fact(name).read(), "period", "fx_sell") == [
            (JAN, 6.0),
            (FEB, 7.0),
        ]


def test_crosswalk_revision_reallocates_only_affected_commodities(spark, lake):
    soy, maize = "Soja em Grãos", "Milho"
    port_moves = [
        dict(commodity=name) for name in ("Soja", "Farelo", "Óleo", "Milho")
    ] + [dict(period=FEB)]
    history = silver(
        spark,
        port_moves,
        BOTH_MONTHS,
        BOTH_MONTHS,
        [*BOTH_MONTHS, dict(crop=maize, state="GO")],
    )
    old_crosswalk_df = crosswalk(spark, ("Soja", soy), ("Farelo", maize), ("Óleo", soy))
    new_crosswalk_df = crosswalk(
        spark, ("Soja", soy), ("Farelo", soy), ("Milho", maize)
    )
    versions = lake.crosswalks()
    versions.add(old_crosswalk_df)
    build_facts(history, old_crosswalk_df, lake, JobRun())
    feb_mtimes = get_data_file_mtimes(lake.path(f"gold/fact_origin/period={FEB}"))

    assert rows(
        remapping.apply_crosswalk_revision(lake, history, new_crosswalk_df, JobRun()),
        "commodity",
        "state",
        "old_rows",
        "new_tonnes",
    ) == [
        ("Farelo", "GO", 1, None),
        ("Farelo", "MT", 0, 1.0),
        ("Milho", "GO", 0, 1.0),
        ("Óleo", "MT", 1, None),
    ]
    assert (
        rows(
            remapping.apply_crosswalk_revision(
                lake, history, new_crosswalk_df, JobRun()
            )
        )
        == []
    )
    assert rows(lake.fact("fact_origin").read()) == rows(
        facts.build_origin_fact(history, new_crosswalk_df)
    )
    assert (
        get_data_file_mtimes(lake.path(f"gold/fact_origin/period={FEB}")) == feb_mtimes
    )
    assert (versions.latest(), rows(versions.read(1)), rows(versions.read())) == (
        2,
        rows(old_crosswalk_df),
        rows(new_crosswalk_df),
    )


def test_applying_all_suggestions_matches_full_origin_fact_rebuild(spark, folder):
    inputs = InputDatasets(spark, folder)
    history = inputs.history()
    old_crosswalk_df = inputs.table("crosswalk")
    changes_df = revise_crosswalk(spark, folder)
    affected = set(values(changes_df, "commodity"))
    unaffected = []
    for version, crosswalk_df in (
        ("old", old_crosswalk_df),
        ("new", apply_suggestions(history.port, old_crosswalk_df)),
    ):
        counts = rows(
            facts.build_origin_fact(history, crosswalk_df)
            .groupBy("period", "commodity", "state")
            .count()
        )
        reported = rows(
            changes_df.filter(f"{version}_rows > 0"),
            "period",
            "commodity",
            "state",
            f"{version}_rows",
        )
        assert reported == [row for row in counts if row[1] in affected]
        unaffected.append([row for row in counts if row[1] not in affected])
    assert affected and unaffected[0] == unaffected[1]
