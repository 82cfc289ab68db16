"""The scheduled job that processes one month from raw documents to fact tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import background_executor, create_small_df
from tradelake.functions.periods import target_month
from tradelake.plans.build import FACT_COUNT_COLUMNS, build_facts
from tradelake.plans.publish import publish
from tradelake.silver.breakers import (
    ValidationResult,
    BreakerThresholds,
    validate_source,
)
from tradelake.silver.feeds import SOURCE_CONFIGS
from tradelake.sources.bronze import land
from tradelake.sources.inputs import RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun

log = logging.getLogger(__name__)

STAGES = (*(feed.name for feed in SOURCE_CONFIGS), "gold")
REPORT_TABLE = "monthly_runs"
REPORT_SCHEMA = "run_date date, stage string, period date, status string, row_count bigint, status_code int"


@dataclass(frozen=True)
class StageOutcome:
    """The result of one stage.

    `status` is 'ok', 'failed', 'skipped' (an optional source published nothing) or 'not_run'.
    """

    stage: str
    status: str
    row_count: int = 0


@dataclass(frozen=True)
class MonthlyOutcome:
    """The per-stage results of the run that processed `period` on `run_date`."""

    run_date: date
    period: date
    stages: tuple[StageOutcome, ...]

    @property
    def ok(self) -> bool:
        return all(stage.status != "failed" for stage in self.stages)

    @property
    def status_code(self) -> int:
        """The outcome as an HTTP status code, for schedulers that expect one."""
        return 200 if self.ok else 500

    def rows(self) -> list[dict]:
        run_fields = {
            "run_date": self.run_date,
            "period": self.period,
            "status_code": self.status_code,
        }
        return [run_fields | vars(stage) for stage in self.stages]


def run_month(
    raw_docs: RawDocuments,
    crosswalk: DataFrame | None,
    lake: Lake,
    run_date: date,
    run: JobRun | None = None,
    thresholds: BreakerThresholds = BreakerThresholds(),
) -> MonthlyOutcome:
    """Process the latest month that the sources have published by `run_date`, and log the outcome in the lake.

    Sources are validated sequentially while earlier ones are written in the background. A required source with
    nothing to publish fails the run: it is still landed and its rejects quarantined, but later stages do not start.
    Callers should check the outcome's `ok`. `crosswalk` is used only if the lake has no active crosswalk.
    """
    run = run or JobRun()
    period = target_month(run_date)
    month_docs = raw_docs.in_months([period]).without_other_grids()
    stages = []
    with background_executor(lake.spark) as submit:
        for feed in SOURCE_CONFIGS:
            submit(partial(land, month_docs, feed.name, lake))
            validation = validate_source(month_docs, feed, thresholds)
            submit(partial(publish, validation, lake, run))
            stages.append(_get_source_outcome(validation))
            if stages[-1].status == "failed":
                log.error(
                    "%s: %s has nothing to publish; see the verdicts of run %s",
                    period,
                    feed.name,
                    run.id,
                )
                break
    if stages[-1].status != "failed":
        stages.append(_run_gold_stage(period, crosswalk, lake, run))
    stages += [StageOutcome(stage, "not_run") for stage in STAGES[len(stages) :]]

    outcome = MonthlyOutcome(run_date, period, tuple(stages))
    lake.report(
        REPORT_TABLE, create_small_df(lake.spark, outcome.rows(), REPORT_SCHEMA), run
    )
    log.info(
        "%s: %s",
        period,
        ", ".join(
            f"{result.stage} {result.status} ({result.row_count} rows)"
            for result in stages
        ),
    )
    return outcome


def _get_source_outcome(validation: ValidationResult) -> StageOutcome:
    feed = validation.feed
    row_count = validation.in_force().agg(F.sum("valid_rows")).first()[0]
    if row_count:
        return StageOutcome(feed.name, "ok", row_count)
    return StageOutcome(feed.name, "skipped" if feed.optional else "failed")


def _run_gold_stage(
    period: date, crosswalk: DataFrame | None, lake: Lake, run: JobRun
) -> StageOutcome:
    build_facts(lake.read_silver([period]), crosswalk, lake, run)
    all_facts = union_with_tag(
        {
            name: lake.fact(name).read([period]).select("period")
            for name in FACT_COUNT_COLUMNS
        }
    )
    return StageOutcome("gold", "ok", all_facts.count())
