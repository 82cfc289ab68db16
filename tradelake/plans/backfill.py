"""Backfill a range of months from raw documents, resuming from where an interrupted attempt stopped."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, create_small_df
from tradelake.functions.periods import month_range
from tradelake.operators.timeline import join_by_month
from tradelake.plans.build import build_facts, with_fact_totals
from tradelake.plans.publish import publish
from tradelake.silver.breakers import PASSED, BreakerThresholds, validate_source
from tradelake.silver.feeds import SOURCE_CONFIGS, SourceConfig
from tradelake.sources.inputs import RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun
from tradelake.vocabulary import MIN_HISTORY_DATE

log = logging.getLogger(__name__)

ATTEMPTS_TABLE = "backfill_attempts"
ATTEMPTS_SCHEMA = "attempt int"
PROGRESS_TABLE = "backfill_months"
PROGRESS_SCHEMA = (
    "period date, failed_stages array<string>, ok boolean, port_facts bigint, trade_facts bigint, "
    "origin_facts bigint, fob_brl double, est_tonnes double, finished_in int"
)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill of the months from `start` (no earlier than `floor`) to `end`. A reversed range
    is empty, and an omitted bound defaults to the earliest or latest month of the landed documents.

    Months are processed `months_per_step` at a time, each step as one Spark plan. A source or month that fails
    validation is reported and does not block the others. Progress is checkpointed in the lake under `name`,
    which defaults to the requested range: the same arguments resume a backfill, even after more months have
    landed, and a new name restarts it. `crosswalk` is a fallback, used only if the lake has no active crosswalk.
    """

    landed: RawDocuments
    crosswalk: DataFrame | None
    lake: Lake
    start: date | None = None
    end: date | None = None
    floor: date = MIN_HISTORY_DATE
    months_per_step: int = 24
    limits: BreakerThresholds = BreakerThresholds()
    name: str | None = None

    def __post_init__(self) -> None:
        if self.months_per_step < 1:
            raise ValueError("months_per_step must be at least 1")

    @property
    def run_id(self) -> str:
        """The run ID, shared by all attempts so that reprocessing a month does not quarantine its rejects twice."""
        start, end = (
            f"{month:%Y-%m}" if month else "open" for month in (self.start, self.end)
        )
        return self.name or f"backfill {start} to {end}"

    def run(self) -> DataFrame:
        """Process the pending months and return the report for all finished months."""
        pending_months = self.pending()
        if pending_months:
            attempt = self.begin_attempt()
            landed = self.landed.in_months(pending_months)
            # Multiple steps share one scan of the grid. A single step scans it directly.
            is_multi_step = len(pending_months) > self.months_per_step
            job = replace(
                self,
                landed=(
                    landed.with_grid_by_month()
                    if is_multi_step
                    else landed.without_other_grids()
                ),
            )
            for offset in range(0, len(pending_months), self.months_per_step):
                months = pending_months[offset : offset + self.months_per_step]
                job.finish(months, job.publish_sources(months), attempt)
        return self.report()

    def report(self) -> DataFrame:
        """Return one row per finished month, with its failed stages, fact totals and the attempt that finished it."""
        return self._own(PROGRESS_TABLE, PROGRESS_SCHEMA)

    def pending(self) -> list[date]:
        finished_months = {
            period for (period,) in self.report().select("period").collect()
        }
        first_month, last_month = (
            (self.start, self.end)
            if self.start and self.end
            else get_landed_range(self.landed)
        )
        months = month_range(
            max(self.start or first_month, self.floor), self.end or last_month
        )
        return [month for month in months if month not in finished_months]

    def begin_attempt(self) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = len(self._own(ATTEMPTS_TABLE, ATTEMPTS_SCHEMA).collect()) + 1
        self.lake.report(
            ATTEMPTS_TABLE,
            create_small_df(self.lake.spark, [{"attempt": attempt}], ATTEMPTS_SCHEMA),
            self._run(),
        )
        return attempt

    def publish_sources(self, months: Sequence[date]) -> DataFrame:
        """Run the first phase of a step: write the rejected and silver rows, and return all validation results."""
        landed = self.landed.in_months(months)
        run = self._run()

        def publish_source(source: SourceConfig) -> tuple[str, DataFrame]:
            validation = validate_source(landed, source, self.limits)
            publish(validation, self.lake, run)
            return source.name, validation.batches

        return union_with_tag(
            dict(
                run_concurrently(
                    self.lake.spark,
                    [partial(publish_source, source) for source in SOURCE_CONFIGS],
                )
            )
        )

    def finish(
        self, months: Sequence[date], validation_df: DataFrame, attempt: int
    ) -> None:
        """Run the second phase of a step: write the facts, then mark the months finished as the final write."""
        status_df = build_facts(
            self.lake.read_silver(months), self.crosswalk, self.lake, self._run()
        )
        # One flag per source: null if it has no documents, false if none of its batches passed.
        passed = F.col("verdict") == PASSED
        published_flags = [
            F.bool_or(F.when(F.col("source") == source.name, passed)).alias(source.name)
            for source in SOURCE_CONFIGS
        ]
        spine_df = create_small_df(
            self.lake.spark, ({"period": month} for month in months), "period date"
        )
        outcomes_df = join_by_month(
            spine_df, validation_df.groupBy("period").agg(*published_flags), "left"
        )
        failures_df = join_by_month(outcomes_df, status_df, "left").select(
            "period", _failed_stages().alias("failed_stages")
        )
        report_df = with_fact_totals(
            failures_df.withColumn("ok", F.size("failed_stages") == 0),
            self.lake,
            months,
        )
        self.lake.report(
            PROGRESS_TABLE,
            report_df.withColumn("finished_in", F.lit(attempt)),
            self._run(),
        )
        log.info("%s: finished %s to %s", self.run_id, months[0], months[-1])

    def _run(self) -> JobRun:
        return JobRun(self.run_id)

    def _own(self, table_name: str, schema: str) -> DataFrame:
        all_runs_df = self.lake.read_report(table_name, schema)
        return all_runs_df.filter(F.col("run_id") == self.run_id).drop(
            "run_id", "processed_at"
        )


def get_landed_range(landed: RawDocuments) -> tuple[date, date]:
    """Return the earliest and latest month of the landed documents, or a reversed (empty) range if there are none."""
    first_month, last_month = (
        landed.fetches().agg(F.min("period"), F.max("period")).first()
    )
    return first_month or date.max, last_month or date.min


def _failed_stages() -> Column:
    conditions = {"gold": F.coalesce(F.col("status") == "aborted", F.lit(True))}
    conditions |= {
        f"{source.name}_bronze": F.col(source.name).isNull()
        for source in SOURCE_CONFIGS
        if not source.optional
    }
    conditions |= {
        f"{source.name}_silver": ~F.col(source.name) for source in SOURCE_CONFIGS
    }
    return F.array_compact(
        F.array(*(F.when(conditions[stage], stage) for stage in sorted(conditions)))
    )
