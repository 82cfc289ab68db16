"""End-to-end jobs over an input folder. Each writes a new lake in the shared folder and reads its result back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize, stage
from tradelake.gold import catalog, facts
from tradelake.gold.calendar import calendar
from tradelake.gold.crosswalk import apply_suggestions
from tradelake.gold.store import store_facts
from tradelake.plans import corrections, dashboard, monthly, remapping, vintages
from tradelake.plans.backfill import Backfill
from tradelake.plans.build import build_facts, with_fact_totals
from tradelake.plans.publish import publish
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import CROP, FX, PORT, TRADE, SourceConfig
from tradelake.sources import files, port_reports, workbooks
from tradelake.sources.inputs import InputDatasets, RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun

# Two runs on the scheduled day of the month, and a later one that already targets the next month.
RUN_DATES = (date(2026, 4, 15), date(2026, 6, 15), date(2026, 6, 20))


def silver_port(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tonnages from each port's latest monthly report that passes the row and volume circuit breakers."""
    return _publish_and_read(
        InputDatasets(spark, folder).landed(), PORT, Lake.scratch(spark)
    )


def silver_fx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes from each month's latest exchange rate response that passes the row circuit breaker."""
    return _publish_and_read(
        InputDatasets(spark, folder).landed(), FX, Lake.scratch(spark)
    )


def silver_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from each month's latest customs fetch that is complete and passes the row circuit breaker."""
    return _publish_and_read(
        InputDatasets(spark, folder).landed(), TRADE, Lake.scratch(spark)
    )


def silver_crop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state-level rows from each month's latest crop workbook that passes the row circuit breaker."""
    return _publish_and_read(
        InputDatasets(spark, folder).landed(), CROP, Lake.scratch(spark)
    )


def silver_port_from_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and publish tonnages from the downloaded PDFs, for the folders that `port_sites` maps to a port."""
    inputs = InputDatasets(spark, folder)
    decoded = stage(port_reports.decode_reports(inputs.spread_table("binary_files")))
    reports, grid = port_reports.to_report_tables(decoded, inputs.table("port_sites"))
    return _publish_and_read(
        RawDocuments({PORT.name: reports}, grid), PORT, Lake.scratch(spark)
    )


def silver_crop_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and publish production figures from the downloaded workbooks."""
    converted = stage(
        workbooks.convert_workbooks(
            InputDatasets(spark, folder).spread_table("binary_files")
        )
    )
    return _publish_and_read(
        RawDocuments({CROP.name: workbooks.to_crop_documents(converted)}),
        CROP,
        Lake.scratch(spark),
    )


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three fact tables from the history, and return each month's source readiness and fact row counts."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    files.write_crosswalk(inputs.table("crosswalk"), lake.path("crosswalk"))
    status = build_facts(
        inputs.history(),
        files.read_crosswalk(spark, lake.path("crosswalk")),
        lake,
        JobRun(),
    )
    return with_fact_totals(status, lake).drop("fob_brl", "est_tonnes")


def register_gold_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts, register them and their views in a database named after the lake, and return yearly totals."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    history = inputs.history()
    store_facts(
        history,
        inputs.table("crosswalk"),
        lake,
        facts.get_rates_for_ready_months(history),
    )
    database = lake.root.rpartition("/")[2].replace("-", "_")
    catalog.register_tables(lake, database)
    return catalog.yearly_totals(spark, database)


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard extracts, and return their summary metrics for every calendar month."""
    inputs = InputDatasets(spark, folder)
    history = inputs.history()
    fact_dfs = facts.build_all_facts(
        history, inputs.table("crosswalk"), facts.get_rates_for_ready_months(history)
    )
    return dashboard.build_overview(
        dashboard.refresh_extracts(
            fact_dfs, calendar(history.trade), Lake.scratch(spark)
        )
    )


def monthly_run(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run the monthly job for each of `run_dates`, and return the outcome of every stage."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    raw_docs = inputs.landed()
    crosswalk = inputs.table("crosswalk")
    for run_date in run_dates:
        monthly.run_month(raw_docs, crosswalk, lake, run_date)
    return lake.read_report(monthly.REPORT_TABLE, monthly.REPORT_SCHEMA).drop(
        "run_id", "processed_at"
    )


def historical_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every month that the documents span, and return each month's failed stages and fact totals."""
    inputs = InputDatasets(spark, folder)
    return (
        Backfill(inputs.landed(), inputs.table("crosswalk"), Lake.scratch(spark))
        .run()
        .drop("finished_in")
    )


def merge_trade_months(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly published months into the customs history, and summarize it by month, flow and country."""
    inputs = InputDatasets(spark, folder)
    return corrections.summarize_trade_history(
        _seed_and_merge(inputs.table("trade_rows"), inputs.landed(), TRADE)
    )


def upsert_port_months(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly published reports into the port history, and return the action taken for each port and month."""
    inputs = InputDatasets(spark, folder)
    port_moves = inputs.table("port_moves")
    return corrections.classify_port_month_actions(
        _seed_and_merge(port_moves, inputs.landed(), PORT), port_moves
    )


def restate_after_fx_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Return customs values in BRL before and after the corrected exchange rates are applied."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    history = inputs.history()
    corrected_quotes, _ = run_concurrently(
        spark,
        [
            lambda: _publish_and_read(inputs.landed(), FX, lake),
            lambda: lake.fact("fact_trade").replace_partitions(
                facts.build_trade_fact(history)
            ),
        ],
    )
    return corrections.restate(lake, history, corrected_quotes)


def restate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load corrected rates over the history, then the other sources, summarizing the facts by month after each load."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    corrections.seed_lake(inputs.history(), inputs.table("crosswalk"), lake, JobRun())

    def load_and_summarize(load_no: int, *feeds: SourceConfig) -> DataFrame:
        corrections.load_corrections(inputs.landed(), feeds, None, lake, JobRun())
        return materialize(
            corrections.summarize_fact_months(lake).select(
                F.lit(load_no).alias("load_no"), "*"
            )
        )

    return load_and_summarize(1, FX).union(load_and_summarize(2, TRADE, CROP, PORT))


def revise_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Add the suggested entries to the crosswalk, deduplicate it, and return each state's resulting gain or loss."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    history = inputs.history()
    crosswalk = inputs.table("crosswalk")
    revised_crosswalk, *_ = run_concurrently(
        spark,
        [
            lambda: materialize(apply_suggestions(history.port, crosswalk)),
            lambda: store_facts(history, crosswalk, lake, names=["fact_origin"]),
            lambda: lake.crosswalks().add(crosswalk),
        ],
    )
    return remapping.apply_crosswalk_revision(
        lake, history, revised_crosswalk, JobRun()
    )


def keep_crosswalk_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Revise the lake's crosswalk, run four jobs without passing one, and summarize the origin fact after each."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    history = inputs.history()
    raw_docs = inputs.landed()
    initial_crosswalk = inputs.table("crosswalk")
    revised_crosswalk, _ = run_concurrently(
        spark,
        [
            lambda: materialize(apply_suggestions(history.port, initial_crosswalk)),
            lambda: corrections.seed_lake(history, initial_crosswalk, lake, JobRun()),
        ],
    )
    remapping.apply_crosswalk_revision(
        lake, lake.read_silver(), revised_crosswalk, JobRun()
    )
    jobs = {
        "correct": lambda: corrections.load_corrections(
            raw_docs, [CROP], None, lake, JobRun()
        ),
        "monthly": lambda: monthly.run_month(raw_docs, None, lake, RUN_DATES[-1]),
        "backfill": Backfill(raw_docs, None, lake).run,
        "build": lambda: build_facts(lake.read_silver(), None, lake, JobRun()),
    }
    summaries = {}
    for name, job in jobs.items():
        job()
        summaries[name] = materialize(remapping.summarize_origin_by_commodity(lake))
    return union_with_tag(summaries, "job")


def gold_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's ports, tonnes, rate and balances as of noon on the 15th of every month."""
    inputs = InputDatasets(spark, folder)
    return vintages.compute_metrics_as_of(inputs.landed(), inputs.table("crosswalk"))


def _publish_and_read(
    raw_docs: RawDocuments, feed: SourceConfig, lake: Lake
) -> DataFrame:
    publish(validate_source(raw_docs, feed), lake, JobRun())
    return lake.silver(feed.name).read().drop("fetched_at")


def _seed_and_merge(
    seed_df: DataFrame, raw_docs: RawDocuments, feed: SourceConfig
) -> DataFrame:
    """Seed a history table and merge the published rows into it twice, to simulate a scheduler retry."""
    lake = Lake.scratch(seed_df.sparkSession)
    history = corrections.History(lake, feed)
    published_df, _ = run_concurrently(
        lake.spark,
        [
            lambda: _publish_and_read(raw_docs, feed, lake),
            lambda: history.seed(seed_df),
        ],
    )
    history.merge(published_df)
    history.merge(published_df)
    return history.table.read()
