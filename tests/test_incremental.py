"""Tests that micro-batches and imports process only new data. Files are corrupted only to verify they are not read."""

import json
import os
from itertools import count

import pytest
from pyarrow import fs

from tests.helpers import (
    FEB,
    JAN,
    LATE,
    MAR,
    crosswalk,
    get_data_file_mtimes,
    doc,
    expect_crash_at,
    make_fx_page,
    landed,
    rows,
    make_soy_report,
    make_state_row,
    make_trade_page,
    values,
)
from tradelake import cli
from tradelake.plans import extract
from tradelake.plans.audit import audit_facts
from tradelake.plans.extract import DownloadImport
from tradelake.silver.breakers import BreakerThresholds
from tradelake.sources import downloads
from tradelake.sources.discovery import discover_new_files
from tradelake.sources.inputs import InputDatasets, union_with_tag
from tradelake.sources.lake import Lake
from tradelake.sources.tables import ParquetTable
from tradelake.streaming.grids import read_grid_for_reports
from tradelake.streaming.ingest import LakeIngest

REPORTS = [
    make_soy_report(1),
    make_soy_report(2, "40", port_id=2),
    make_soy_report(3, "8", fetched_at=LATE),
]


@pytest.fixture
def ingest(spark, lake):
    """Load all January sources as batch 0 and return a function that ingests a micro-batch with a given ID."""
    job = LakeIngest(
        lake, lambda: landed(spark, port=REPORTS).port_grid, crosswalk(spark)
    )

    def ingest_batch(batch_id, **docs_by_source):
        job.ingest(union_with_tag(landed(spark, **docs_by_source).documents), batch_id)

    survey = doc(
        1, {"sheets": {"Soja": [make_state_row("MT", 3), make_state_row("GO", 1)]}}
    )
    ingest_batch(
        0,
        port=REPORTS[:1],
        fx=[doc(1, make_fx_page(1))],
        trade=[doc(5, make_trade_page(19))],
        crop=[survey],
    )
    return ingest_batch


def published_files(lake):
    return get_data_file_mtimes(lake.path("silver")) | get_data_file_mtimes(
        lake.path("gold")
    )


def assert_facts_current(lake, origin, port, trade):
    assert rows(audit_facts(lake), "fact", "stored_rows", "status") == [
        ("origin", origin, "current"),
        ("port", port, "current"),
        ("trade", trade, "current"),
    ]


def test_new_page_and_port_are_append_only_and_replay_is_idempotent(lake, ingest):
    mtimes_before = published_files(lake)
    docs_by_source = dict(trade=[doc(4, make_trade_page(2, bad=1))], port=REPORTS[1:2])
    ingest(1, **docs_by_source)
    assert published_files(lake).items() > mtimes_before.items()
    assert_facts_current(lake, origin=4, port=2, trade=21)
    mtimes_before_replay = get_data_file_mtimes(lake.root)
    ingest(1, **docs_by_source)
    assert get_data_file_mtimes(lake.root) == mtimes_before_replay
    with pytest.raises(RuntimeError, match="another checkpoint"):
        ingest(1, trade=[doc(9, make_trade_page(1))])


def test_partition_is_rewritten_only_when_version_or_fx_rate_changes(lake, ingest):
    trade_mtimes = get_data_file_mtimes(lake.path("silver/trade"))
    ingest(
        1,
        trade=[doc(6, make_trade_page(2))],
        fx=[doc(2, make_fx_page(1, sell=6.0), fetched_at=LATE)],
        port=REPORTS[1:],
    )
    assert (
        get_data_file_mtimes(lake.path("silver/trade")).items() > trade_mtimes.items()
    )
    assert rows(lake.fact("fact_port").read(), "port_id", "tonnes", "fx_sell") == [
        (1, 8.0, 6.0),
        (2, 40.0, 6.0),
    ]
    assert_facts_current(lake, origin=4, port=2, trade=21)


def test_retry_after_crash_between_silver_and_fact_writes_no_duplicates(lake, ingest):
    docs_by_source = dict(trade=[doc(6, make_trade_page(2, bad=1))], port=REPORTS[1:2])
    with expect_crash_at(
        ParquetTable, "extend", lambda table, new_df: table.path.endswith("fact_trade")
    ):
        ingest(1, **docs_by_source)
    ingest(1, **docs_by_source)
    assert_facts_current(lake, origin=4, port=2, trade=21)
    assert lake.read_quarantine().count() == 1


def test_page_is_not_appended_to_another_fetch_after_thresholds_change(spark, lake):
    pages = [
        doc(1, make_trade_page(5)),
        doc(2, make_trade_page(3, bad=1), JAN, LATE),
        doc(3, make_trade_page(1), JAN, LATE),
    ]
    for batch_id, (page, thresholds) in enumerate(
        zip(
            pages,
            [
                BreakerThresholds(),
                BreakerThresholds(),
                BreakerThresholds(max_reject_pct=50),
            ],
        )
    ):
        LakeIngest(lake, None, limits=thresholds).ingest(
            union_with_tag(landed(spark, trade=[page]).documents), batch_id
        )
    assert values(lake.silver("trade").read(), "doc_id") == [2, 2, 2, 3]


def test_unpartitioned_grid_file_is_read_only_for_its_own_reports(
    spark, lake, tmp_path
):
    inputs = InputDatasets(spark, str(tmp_path))

    def read_grid_doc_ids(report):
        reports_df = landed(spark, port=[report]).documents["port"]
        return values(
            read_grid_for_reports(
                reports_df, [JAN], inputs.table("port_grid"), lake, "job"
            ),
            "doc_id",
        )

    def append_grid(report):
        landed(spark, port=[report]).port_grid.repartition(2).write.parquet(
            inputs.path("port_grid"), "append"
        )

    append_grid(REPORTS[0])
    first_report_files = get_data_file_mtimes(inputs.path("port_grid"))
    append_grid(REPORTS[1])
    assert read_grid_doc_ids(REPORTS[0]) == [1] * 3
    for file in first_report_files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_grid(REPORTS[2])
    assert (read_grid_doc_ids(REPORTS[1]), read_grid_doc_ids(REPORTS[2])) == (
        [2] * 3,
        [3] * 3,
    )


@pytest.fixture
def download(tmp_path):
    """Return a function that writes a trade page to the download folder, with increasing mtimes by default."""
    timestamps = count(1_700_000_000)

    def write_page(name, modified=None):
        path = tmp_path / "downloads" / "trade" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(make_trade_page(1)))
        os.utime(path, (modified or next(timestamps),) * 2)
        return str(tmp_path / "downloads")

    return write_page


def test_discovery_returns_only_newer_files_unless_one_is_backdated(spark, download):
    def discover(positions):
        result = discover_new_files(downloads.list_documents(spark, folder), positions)
        return [
            path.removeprefix("trade/")[0] for path in values(result.unseen, "path")
        ], result

    for name in ("a_2025_jan.json", "b_2025_jan.json", "c_2025_fev.json", "notes.json"):
        folder = download(name)
    names, first_scan = discover([])
    assert names == ["a", "b", "c"] and discover(first_scan.positions)[1].months == {}
    download("d_2025_jan.json")
    names, second_scan = discover(first_scan.positions)
    assert (names, second_scan.months) == (["d"], {"trade": [JAN]})
    download("e_2025_fev.json", modified=1000)
    assert discover(second_scan.positions)[0] == ["c", "e"]


def test_import_reads_only_partition_of_new_file(lake, download):
    job = DownloadImport(lake)
    trade_docs = lake.landed("trade_docs")
    download("a_2025_jan.json")
    job.run(download("b_2025_fev.json"))
    for file in get_data_file_mtimes(f"{trade_docs.path}/period={JAN}"):
        file.write_bytes(b"no Parquet")
    job.run(download("c_2025_fev.json"))
    job.run(download("d_2025_fev.json", modified=1000))
    assert rows(trade_docs.read([FEB]), "imported_in", "file_name") == [
        (import_id, f"trade/{name}_2025_fev.json")
        for import_id, name in enumerate("bcd", 1)
    ]


def test_import_crash_before_checkpoint_does_not_duplicate_files(lake, download):
    job = DownloadImport(lake)
    with expect_crash_at(
        Lake, "report", lambda _, name, *args: name == extract.IMPORTS_TABLE
    ):
        job.run(download("a_2025_mar.json"))
    job.run(download("b_2025_mar.json"))
    assert rows(job.inventory(), "period", "attempts") == [(MAR, 1)] * 2


def test_ingest_accepts_import_with_missing_sources(lake, download):
    assert (
        cli.main(
            ["decode", "--downloads", download("a_2025_jan.json"), "--lake", lake.root]
        )
        == 0
    )
    lake.crosswalks().add(crosswalk(lake.spark))
    assert (
        cli.main(["ingest", "--inputs", lake.path("landed"), "--lake", lake.root]) == 0
    )
    assert values(lake.silver("trade").read(), "period") == [JAN]


@pytest.fixture
def half_imported(lake, download, monkeypatch):
    """Import January, crash after one of the two pages of February's fetch, and return the download folder."""
    job = DownloadImport(lake)
    original_append = ParquetTable.append
    job.run(download("a_2025_jan.json"))
    for page in "bc":
        folder = download(f"{page}_2025_fev.json", modified=1_800_000_000)
    with monkeypatch.context() as patch, expect_crash_at(
        Lake, "report", lambda _, name, *args: name == extract.IMPORTS_TABLE
    ):
        patch.setattr(
            ParquetTable,
            "append",
            lambda table, new_df: original_append(
                table, new_df.filter("file_name < 'trade/c'")
            ),
        )
        job.run(folder)
    return folder


def read_pages_by_month(lake):
    """Return the count of landed trade pages per month, asserting that both read paths agree."""
    raw_doc_sets = (
        InputDatasets(lake.spark, lake.path("landed")).landed(),
        DownloadImport(lake).landed(),
    )
    input_counts, import_counts = (
        rows(raw_docs.documents["trade"].groupBy("period").count())
        for raw_docs in raw_doc_sets
    )
    assert input_counts == import_counts
    return dict(input_counts)


def test_pages_of_interrupted_import_are_hidden_until_it_completes(lake, half_imported):
    assert lake.landed("trade_docs").read([FEB]).count() == 1
    assert read_pages_by_month(lake) == {JAN: 1}
    mtimes_before = get_data_file_mtimes(lake.path("landed"))
    DownloadImport(lake).run(half_imported)
    assert read_pages_by_month(lake) == {JAN: 1, FEB: 2}
    assert get_data_file_mtimes(lake.path("landed")).items() > mtimes_before.items()


def test_import_of_another_folder_completes_interrupted_import_first(
    lake, half_imported, tmp_path
):
    page_path = tmp_path / "more downloads" / "trade" / "d_2025_mar.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(json.dumps(make_trade_page(1)))
    DownloadImport(lake).run(str(tmp_path / "more downloads"))
    assert read_pages_by_month(lake) == {JAN: 1, FEB: 2, MAR: 1}
    assert values(lake.landed("trade_docs").read(), "imported_in") == [1, 2, 2, 3]


def test_flat_folder_listing_is_paginated(spark, tmp_path):
    for i in range(2 * downloads.LISTING_PAGE_SIZE + 1):
        (tmp_path / f"_{i}").touch()
    pages = downloads.iter_listing_pages(fs.LocalFileSystem(), str(tmp_path))
    assert list(map(len, pages)) == [
        downloads.LISTING_PAGE_SIZE,
        downloads.LISTING_PAGE_SIZE,
        1,
    ]
    assert values(downloads.list_files(spark, str(tmp_path)), "path") == sorted(
        os.listdir(tmp_path)
    )
