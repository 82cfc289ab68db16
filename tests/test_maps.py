"""Tests that revisions to the manually maintained crosswalk and port mapping take effect and persist."""

import os
from datetime import date

import pytest

from tests.documents import pdf, draw_ruled_table, draw_text
from tests.helpers import (
    FEB,
    HEADER,
    JAN,
    TITLE,
    crosswalk,
    get_data_file_mtimes,
    doc,
    expect_crash_at,
    make_df,
    make_fx_page,
    landed,
    rows,
    silver,
    make_soy_report,
    make_state_row,
    make_trade_page,
    values,
)
from tradelake import schemas
from tradelake.plans import corrections, refiling, remapping
from tradelake.plans.backfill import Backfill
from tradelake.plans.build import build_facts
from tradelake.plans.extract import DownloadImport
from tradelake.plans.monthly import run_month
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import SOURCE_CONFIGS, PORT
from tradelake.sources import maps, port_reports
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.lake import JobRun
from tradelake.streaming.ingest import LakeIngest

JOBS = {
    "monthly": lambda raw, crosswalk_df, lake: run_month(
        raw, crosswalk_df, lake, date(2025, 2, 20)
    ),
    "backfill": lambda raw, crosswalk_df, lake: Backfill(raw, crosswalk_df, lake).run(),
    "ingest": lambda raw, crosswalk_df, lake: LakeIngest(
        lake, lambda: raw.port_grid, crosswalk_df
    ).ingest(union_with_tag(raw.documents), 0),
    "correct": lambda raw, crosswalk_df, lake: corrections.load_corrections(
        raw, SOURCE_CONFIGS, crosswalk_df, lake, JobRun()
    ),
    "build": lambda raw, crosswalk_df, lake: build_facts(
        silver(
            lake.spark, [dict(tonnes=100.0)], crop=[{}, dict(crop="Milho", state="PR")]
        ),
        crosswalk_df,
        lake,
        JobRun(),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_do_not_revert_crosswalk_revision(spark, lake, job):
    old_crosswalk_df = crosswalk(spark)
    history = silver(spark, crop=[{}, dict(crop="Milho", state="GO")])
    build_facts(history, old_crosswalk_df, lake, JobRun())
    remapping.apply_crosswalk_revision(
        lake, history, crosswalk(spark, ("Soja", "Milho"), ("Arroz", "Arroz")), JobRun()
    )
    survey = doc(
        1,
        {
            "sheets": {
                "Soja": [make_state_row("MT", 1)],
                "Milho": [make_state_row("PR", 1)],
            }
        },
    )
    JOBS[job](
        landed(
            spark,
            [make_soy_report(1)],
            [doc(1, make_fx_page(1))],
            [doc(1, make_trade_page(1))],
            [survey],
        ),
        old_crosswalk_df,
        lake,
    )
    assert rows(lake.fact("fact_origin").read(), "state", "est_tonnes") == [
        ("PR", 100.0)
    ]
    assert values(lake.read_report("crosswalk_orphans", "crop string"), "crop") == [
        "Arroz"
    ]


def test_mapping_version_is_active_only_after_commit(spark, lake):
    versions = lake.crosswalks()
    initial_df = crosswalk(spark)
    empty_df = make_df(spark, schemas.CROSSWALK)
    with pytest.raises(maps.MissingMappingError):
        versions.in_force()
    assert rows(versions.in_force(initial_df)) == rows(initial_df)
    with expect_crash_at(maps, "write_note"):
        versions.add(initial_df.union(initial_df))
    assert rows(versions.in_force(empty_df)) == rows(initial_df) and versions.differs(
        initial_df.union(initial_df)
    )
    versions.add(empty_df)
    assert (
        versions.latest(),
        rows(versions.in_force(initial_df)),
        rows(versions.read(1)),
    ) == (2, [], rows(initial_df))


def make_port_sites(spark, **ports):
    return make_df(spark, schemas.PORT_SITES, *ports.items())


@pytest.fixture
def download(tmp_path):
    """Return a function that writes a synthetic report (20 valid rows, 1 invalid) to the download folder."""

    def write_report(folder, month, tonnes, mtime):
        data_rows = [["", "Soja", "-", str(tonnes)]] * 20 + [["", "Sal", "-", "n/d"]]
        table = draw_ruled_table(
            [HEADER, *data_rows, ["TOTAL GERAL", "", "", str(20 * tonnes)]]
        )
        path = tmp_path / "downloads" / folder / f"r_2025_{month}_id_{tonnes}.pdf"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(pdf(draw_text(20, 820, TITLE) + table))
        os.utime(path, (mtime, mtime))
        return str(tmp_path / "downloads")

    return write_report


@pytest.fixture
def misfiled(spark, lake, download):
    """Load the lake with folders 'north' and 'south' both mapped to port 1 and 'east' unmapped; return the import job."""
    for report_args in [
        ("north", "jan", 1, 100),
        ("south", "jan", 2, 200),
        ("east", "jan", 3, 300),
    ]:
        download(*report_args)
    job = DownloadImport(lake)
    months = [dict(period=JAN), dict(period=FEB)]
    job.run(download("north", "fev", 4, 400), make_port_sites(spark, north=1, south=1))
    corrections.seed_silver(silver(spark, [], months, months, months), lake)
    corrections.load_corrections(job.landed(), [PORT], crosswalk(spark), lake, JobRun())
    return job


def held(lake):
    return rows(
        refiling.summarize_port_months(lake),
        "period",
        "port_id",
        "reports",
        "origin_facts",
        "tonnes",
    )


def test_port_mapping_revision_reassigns_reports_without_decoding(
    spark, lake, misfiled, monkeypatch
):
    assert held(lake) == [
        (JAN, None, 1, 0, None),
        (JAN, 1, 2, 20, 40.0),
        (FEB, 1, 1, 20, 80.0),
    ]
    feb_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(lake.root).items()
        if str(FEB) in str(file)
    }
    monkeypatch.delattr(port_reports, "decode_reports")
    corrected_df = make_port_sites(spark, north=1, south=2, east=3)
    assert refiling.revise_port_sites(lake, corrected_df, JobRun()) == [JAN]
    assert held(lake) == [
        *((JAN, port, 1, 20, 20.0 * port) for port in (1, 2, 3)),
        (FEB, 1, 1, 20, 80.0),
    ]
    assert lake.read_quarantine().count() == 4

    mtimes = get_data_file_mtimes(lake.root)
    assert (
        refiling.revise_port_sites(lake, corrected_df.union(corrected_df), JobRun())
        == []
    )
    assert (
        get_data_file_mtimes(lake.root) == mtimes
        and mtimes.items() > feb_mtimes.items()
    )
    with pytest.raises(ValueError, match="more than one port"):
        refiling.revise_port_sites(
            lake, corrected_df.union(make_port_sites(spark, east=4)), JobRun()
        )


def test_interrupted_revision_leaves_no_stale_rows_and_imports_use_latest_mapping(
    spark, lake, misfiled, download
):
    with expect_crash_at(refiling, "refresh_facts"):
        refiling.revise_port_sites(
            lake, make_port_sites(spark, north=1, south=1, east=9), JobRun()
        )
    refiling.revise_port_sites(lake, make_port_sites(spark, south=2), JobRun())
    misfiled.run(download("south", "fev", 5, 500))
    assert held(lake) == [
        (JAN, None, 2, 0, None),
        (JAN, 2, 1, 20, 40.0),
        (FEB, None, 1, 0, None),
        (FEB, 2, 1, 0, None),
    ]


def test_import_with_corrected_mapping_assigns_earlier_reports_and_breaks_ties_by_path(
    spark, lake, download
):
    job = DownloadImport(lake)
    for tonnes in range(1, 7):
        folder = download("east", "jan", tonnes, 100)
    for port_sites_df in (make_port_sites(spark), make_port_sites(spark, east=3)):
        job.run(folder, port_sites_df)
    assert set(
        rows(validate_source(job.landed(), PORT).published_rows(), "port_id", "tonnes")
    ) == {(3, 6.0)}
    assert not lake.silver("port").exists()
