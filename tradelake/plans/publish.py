"""Publish one source's validated documents to its silver table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently
from tradelake.operators.timeline import collect_months
from tradelake.silver.breakers import ValidationResult
from tradelake.silver.feeds import SourceConfig
from tradelake.silver.quarantine import quarantine
from tradelake.sources.lake import Lake, JobRun


def publish(judgement: ValidationResult, lake: Lake, run: JobRun) -> None:
    """Upsert the active batches into silver, quarantine all rejects, and log the verdicts and warnings.

    A published batch replaces only its own month (its port and month for port data). For a batch that is blocked
    or older than the stored version, only the rejects and the verdict are written. The stored version is derived
    from the silver rows themselves, so a crash cannot leave the two out of sync.
    """
    feed = judgement.feed
    silver = lake.silver(judgement.feed.name)

    def upsert_silver() -> None:
        reconciled = judgement
        if silver.exists():
            reconciled = judgement.after(
                get_stored_versions(
                    silver.read(collect_months(judgement.batches)), feed
                )
            )
        silver.upsert(reconciled.published_rows(), feed.slot)
        # Log after the upsert, so a batch is never logged as published before it is in silver.
        log_verdicts(reconciled, lake, run)

    run_concurrently(
        lake.spark,
        [upsert_silver, partial(keep_evidence, judgement.lines, feed, lake, run)],
    )


def log_verdicts(judgement: ValidationResult, lake: Lake, run: JobRun) -> None:
    lake.report(f"verdicts/source={judgement.feed.name}", judgement.verdicts(), run)


def keep_evidence(
    lines: DataFrame, feed: SourceConfig, lake: Lake, run: JobRun
) -> None:
    """Quarantine the rejected rows in `lines` and log the source's warnings."""
    warning_writes = [
        partial(lake.report, name, check(lines), run)
        for name, check in feed.warnings.items()
    ]
    run_concurrently(
        lake.spark, [partial(quarantine, lines, feed.name, lake, run), *warning_writes]
    )


def get_stored_versions(silver: DataFrame, feed: SourceConfig) -> DataFrame:
    """Return the stored batch's fetch time and ID per upsert key. Seeded rows have no batch and are excluded."""
    grouped = silver.filter("fetched_at IS NOT NULL").groupBy(*feed.slot)
    return grouped.agg(
        F.max("fetched_at").alias("fetched_at"), F.min("doc_id").alias("batch_id")
    )
