"""Command-line interface: `python -m tradelake --help`.

Exits with 1 if a job fails to publish its expected output, and with 2 for an invalid argument or path.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradelake import schemas
from tradelake.gold import catalog
from tradelake.gold.calendar import calendar
from tradelake.plans import audit, dashboard, refiling, remapping
from tradelake.plans.backfill import Backfill
from tradelake.plans.build import build_facts, with_fact_totals
from tradelake.plans.corrections import load_corrections
from tradelake.plans.extract import DownloadImport
from tradelake.plans.monthly import run_month
from tradelake.plans.records import RecordStore
from tradelake.session import build_session
from tradelake.silver.breakers import BreakerThresholds
from tradelake.silver.feeds import SOURCE_CONFIGS
from tradelake.silver.quarantine import replay_trade_rejects, triage_rejects
from tradelake.sources.files import read_crosswalk, read_port_sites
from tradelake.sources.inputs import (
    DOCUMENT_TABLES,
    JSON_SOURCES,
    InputDatasets,
    union_with_tag,
)
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.maps import MissingMappingError
from tradelake.sources.paths import folder_exists
from tradelake.streaming.ingest import LakeIngest
from tradelake.vocabulary import MIN_HISTORY_DATE

QUERY_PACKAGES = (
    "sources",
    "silver",
    "gold",
    "plans",
    "analytics",
    "models",
    "streaming",
)
MAX_DISPLAY_ROWS = 120


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions that take `(spark, folder)` in each package's `queries` module, keyed by name."""
    return {
        name: function
        for package in QUERY_PACKAGES
        for name, function in vars(
            import_module(f"tradelake.{package}.queries")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, query in discover_queries().items():
            print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradelake").setLevel(logging.INFO)
    try:
        return (
            options.job(build_session(options.local, dict(options.conf)), options) or 0
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(f"tradelake: error: {error.getMessage()}", file=sys.stderr)
    except MissingMappingError as error:
        print(f"tradelake: error: {error}", file=sys.stderr)
    return 2


def _decode(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import newly downloaded JSON, PDF and workbook files into the input tables in the lake's 'landed' folder."""
    if not folder_exists(spark, options.downloads):
        print(
            f"tradelake: error: there is no folder {options.downloads}", file=sys.stderr
        )
        return 2
    port_sites_df = (
        read_port_sites(spark, options.port_sites) if options.port_sites else None
    )
    DownloadImport(Lake(spark, options.lake)).run(options.downloads, port_sites_df)
    return 0


def _monthly(spark: SparkSession, options: argparse.Namespace) -> int:
    """Process the latest published month from raw documents to fact tables."""
    landed = InputDatasets(spark, options.inputs).landed()
    lake = Lake(spark, options.lake)
    run = JobRun(options.run_id) if options.run_id else JobRun()
    result = run_month(
        landed,
        _resolve_crosswalk(spark, options),
        lake,
        options.run_date,
        run,
        _get_limits(options),
    )
    return int(not result.ok)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill a range of months, or resume an interrupted backfill."""
    report_df = Backfill(
        InputDatasets(spark, options.inputs).landed(),
        _resolve_crosswalk(spark, options),
        Lake(spark, options.lake),
        start=options.start,
        end=options.end,
        floor=options.floor,
        months_per_step=options.months_per_step,
        limits=_get_limits(options),
        name=options.name,
    ).run()
    _show_or_write(report_df.orderBy("period"))
    return int(not report_df.filter("NOT ok").isEmpty())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally ingest the documents added to the input tables since the last run."""
    inputs = InputDatasets(spark, options.inputs)
    job = LakeIngest(
        Lake(spark, options.lake),
        lambda: inputs.table("port_grid"),
        _resolve_crosswalk(spark, options),
        _get_limits(options),
    )
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    job.writer(*map(inputs.stream, DOCUMENT_TABLES.values())).trigger(
        **trigger
    ).start().awaitTermination()


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the fact tables from the validated history in the input tables, if given, or from the silver layer."""
    lake = Lake(spark, options.lake)
    silver = (
        InputDatasets(spark, options.inputs).history()
        if options.inputs
        else lake.read_silver()
    )
    status_df = build_facts(silver, _resolve_crosswalk(spark, options), lake, JobRun())
    _show_or_write(with_fact_totals(status_df, lake).orderBy("period"))


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load corrected documents into the lake and restate only the affected fact tables and months."""
    lake = Lake(spark, options.lake)
    source_configs = [
        config for config in SOURCE_CONFIGS if config.name in options.sources
    ]
    landed = (
        InputDatasets(spark, options.inputs)
        .landed()
        .in_months(options.months)
        .without_other_grids()
    )
    load_corrections(
        landed,
        source_configs,
        _resolve_crosswalk(spark, options),
        lake,
        JobRun(),
        _get_limits(options),
    )


def _remap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a revised crosswalk and show the change for each state in the origin fact table."""
    lake = Lake(spark, options.lake)
    changes_df = remapping.apply_crosswalk_revision(
        lake, lake.read_silver(), read_crosswalk(spark, options.crosswalk), JobRun()
    )
    _show_or_write(changes_df.orderBy("period", "commodity", "state"), options.output)


def _refile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a corrected folder-to-port mapping and restate the imported reports whose port changes."""
    lake = Lake(spark, options.lake)
    port_sites_df = read_port_sites(spark, options.port_sites)
    months = refiling.revise_port_sites(
        lake,
        port_sites_df,
        JobRun(),
        _resolve_crosswalk(spark, options),
        _get_limits(options),
    )
    summary_df = refiling.summarize_port_months(lake)
    _show_or_write(
        summary_df.filter(summary_df.period.isin(months)).orderBy("period", "port_id"),
        options.output,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the months whose stored facts differ from those recomputed from the silver layer."""
    lake = Lake(spark, options.lake)
    crosswalk_df = _resolve_crosswalk(spark, options)
    findings_df = audit.audit_facts(lake, crosswalk_df, options.months)
    mismatches_df = findings_df.filter(findings_df.status != audit.CURRENT)
    _show_or_write(mismatches_df.orderBy("fact", "period"), options.output)
    if options.repair:
        audit.repair_facts(lake, mismatches_df, crosswalk_df)
    return int(not options.repair and not mismatches_df.isEmpty())


def _records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store new JSON responses as individual records and show the validation result of each batch."""
    lake = Lake(spark, options.lake)
    landed = InputDatasets(spark, options.inputs).landed()
    stores = {
        config.name: RecordStore(lake, config, _get_limits(options))
        for config in SOURCE_CONFIGS
        if config.name in JSON_SOURCES
    }
    for source, store in stores.items():
        store.land(landed.documents[source])
    _show_or_write(
        union_with_tag(
            {source: store.verdicts() for source, store in stores.items()}
        ).orderBy("period", "source")
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files written by streaming to the silver and fact tables for the given months."""
    lake = Lake(spark, options.lake)
    for table in (*map(lake.silver, schemas.SILVER), *map(lake.fact, schemas.FACTS)):
        table.compact(options.months)


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the fact tables and their views in the SQL catalog."""
    catalog.register_tables(Lake(spark, options.lake), options.database)
    _show_or_write(
        catalog.yearly_totals(spark, options.database).orderBy("relation", "year")
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the dashboard extracts from the stored fact tables."""
    lake = Lake(spark, options.lake)
    facts = {name: lake.fact(name).read() for name in schemas.FACTS}
    extracts = dashboard.refresh_extracts(
        facts, calendar(facts["fact_trade"], today=date.today()), lake
    )
    _show_or_write(
        dashboard.build_overview(extracts).filter("partners > 0").orderBy("period")
    )


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the most common rejection reasons among quarantined records."""
    lake = Lake(spark, options.lake)
    _show_or_write(
        triage_rejects(lake.read_quarantine()).orderBy("rejects", ascending=False),
        options.output,
    )
    if options.replay:
        print(f"Recovered {replay_trade_rejects(lake).count()} customs records.")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the queries shown by `list`."""
    _show_or_write(
        discover_queries()[options.name](spark, options.inputs), options.output
    )


def _resolve_crosswalk(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    """Return the crosswalk from `--crosswalk` or the input tables, if any.

    It only initializes a lake that has no crosswalk. A stored one takes precedence, with a warning if they differ.
    """
    provided_df = None
    crosswalk_store = Lake(spark, options.lake).crosswalks()
    if options.crosswalk:
        provided_df = read_crosswalk(spark, options.crosswalk)
    elif options.inputs:
        inputs = InputDatasets(spark, options.inputs)
        if not crosswalk_store.latest() or folder_exists(
            spark, inputs.path("crosswalk")
        ):
            provided_df = inputs.table("crosswalk")
    if (
        provided_df is not None
        and crosswalk_store.latest()
        and crosswalk_store.differs(provided_df)
    ):
        print(
            "tradelake: warning: the lake's own crosswalk stays in force; `remap` revises it",
            file=sys.stderr,
        )
    return provided_df


def _get_limits(options: argparse.Namespace) -> BreakerThresholds:
    return BreakerThresholds(options.max_reject_pct, options.max_gap_pct)


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def count(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    session, inputs, lake, crosswalk, limits, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    session.add_argument(
        "--local",
        type=count,
        metavar="CORES",
        help="run on this machine rather than a cluster",
    )
    session.add_argument(
        "--conf",
        type=parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    lake.add_argument("--lake", required=True, help="the lake folder")
    crosswalk.add_argument(
        "--crosswalk",
        metavar="CSV",
        help="commodity,crop for a lake that has no crosswalk yet",
    )
    crosswalk.set_defaults(inputs=None)
    limits.add_argument(
        "--max-reject-pct",
        type=float,
        default=BreakerThresholds.max_reject_pct,
        help="the row breaker",
    )
    limits.add_argument(
        "--max-gap-pct",
        type=float,
        default=BreakerThresholds.max_gap_pct,
        help="the volume breaker",
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        "tradelake", description="A monthly foreign-trade data lake on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=[session, *parents], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_argument = add_command("query", _query, inputs, output)
    add_argument("name", choices=discover_queries(), metavar="NAME")

    add_argument = add_command("decode", _decode, lake)
    add_argument(
        "--downloads",
        required=True,
        help="the folder of downloads, with subfolders fx, trade, crop and per port",
    )
    add_argument(
        "--port-sites",
        metavar="CSV",
        help="folder,port_id to put in force; with none, a folder is a port",
    )

    add_argument = add_command("monthly", _monthly, inputs, lake, crosswalk, limits)
    add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; today by default",
    )
    add_argument(
        "--run-id", help="keep it across retries, so that rejects are quarantined once"
    )

    add_argument = add_command("backfill", _backfill, inputs, lake, crosswalk, limits)
    add_argument(
        "--start",
        type=month,
        help="YYYY-MM; by default the first month with a document",
    )
    add_argument(
        "--end", type=month, help="YYYY-MM; by default the last month with a document"
    )
    add_argument(
        "--floor",
        type=month,
        default=MIN_HISTORY_DATE,
        help="never start before this month",
    )
    add_argument("--months-per-step", type=count, default=Backfill.months_per_step)
    add_argument("--name", help="a new name starts a finished range over")

    add_argument = add_command("ingest", _ingest, inputs, lake, crosswalk, limits)
    add_argument(
        "--every",
        type=count,
        metavar="SECONDS",
        help="keep running, and look for new documents this often",
    )

    add_argument = add_command("correct", _correct, inputs, lake, crosswalk, limits)
    add_argument("--sources", nargs="+", choices=DOCUMENT_TABLES, required=True)
    add_argument("--months", nargs="+", type=month, required=True, metavar="YYYY-MM")

    add_argument = add_command("remap", _remap, lake, output)
    add_argument(
        "--crosswalk", required=True, metavar="CSV", help="the revised commodity,crop"
    )

    add_argument = add_command("refile", _refile, lake, crosswalk, limits, output)
    add_argument(
        "--port-sites",
        required=True,
        metavar="CSV",
        help="the corrected folder,port_id",
    )

    add_argument = add_command("audit", _audit, lake, crosswalk, output)
    add_argument(
        "--months", nargs="+", type=month, metavar="YYYY-MM", help="all by default"
    )
    add_argument(
        "--repair", action="store_true", help="also rebuild what is not current"
    )

    add_command("build", _build, lake, crosswalk)(
        "--inputs", help="the folder of input tables"
    )
    add_command("records", _records, inputs, lake, limits)
    add_command("compact", _compact, lake)(
        "--months", nargs="+", type=month, required=True, metavar="YYYY-MM"
    )
    add_command("catalog", _catalog, lake)("--database", default="tradelake")
    add_command("dashboard", _dashboard, lake)

    add_argument = add_command("quarantine", _quarantine, lake, output)
    add_argument("--replay", action="store_true", help="also recover customs records")
    return parser
