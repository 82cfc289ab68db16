"""Incrementally update the silver, quarantine and gold tables as documents arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.execution import run_concurrently, background_executor, materialize
from tradelake.plans.build import Change, refresh_facts
from tradelake.plans.publish import keep_evidence, log_verdicts
from tradelake.silver.breakers import (
    ValidationResult,
    BreakerThresholds,
    evaluate_batches,
    merge_batch_metrics,
)
from tradelake.silver.feeds import SOURCE_CONFIGS, PORT, TRADE, SourceConfig
from tradelake.sources.inputs import RawDocuments, union_with_tag
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.paths import folder_exists, read_text_file, write_note
from tradelake.streaming.grids import read_grid_for_reports
from tradelake.streaming.sinks import for_each_batch, stage_micro_batch


@dataclass(frozen=True)
class LakeIngest:
    """Ingest all four sources in one streaming query, so there is one checkpoint and one writer per table.

    Each document is parsed once, on arrival, and its validated rows and their metrics are stored under `staging/`.
    The months affected by a micro-batch are re-evaluated from the metrics alone. As long as a month's active
    versions stay active, new pages and ports only append files to its silver and fact tables. The month is rewritten
    only if a version becomes inactive: a newer one supersedes it, or a late page makes its fetch fail validation.
    A redelivered port report, e.g. after a port mapping update, replaces its previous delivery.

    Each micro-batch uses the lake's current crosswalk; `crosswalk` is the fallback if the lake has none.
    The port grid is reloaded for each micro-batch, so a report's tables only need to arrive before the report.
    Staged rows are keyed by micro-batch ID, so they must be retained or deleted together with the checkpoint.
    """

    lake: Lake
    read_port_grid: Callable[[], DataFrame]
    crosswalk: DataFrame | None = None
    limits: BreakerThresholds = BreakerThresholds()

    def writer(
        self, port: DataFrame, fx: DataFrame, trade: DataFrame, crop: DataFrame
    ) -> DataStreamWriter:
        documents_df = union_with_tag(
            {"port": port, "fx": fx, "trade": trade, "crop": crop}
        )
        return for_each_batch(documents_df, self.lake, "lake_ingest", self.ingest)

    def ingest(self, documents_df: DataFrame, micro_batch_id: int) -> None:
        """Process one micro-batch of documents tagged with their `source`.

        Replaying a committed batch is a no-op. An interrupted batch may have appended to only some of the tables,
        so a retry fully rewrites the affected months.
        """
        spark = self.lake.spark
        marker_path = self.lake.path(f"staging/_batches/{micro_batch_id}")
        agg_exprs = F.collect_set("period").alias("months"), F.bit_xor(
            F.xxhash64("doc_id")
        ).alias("checksum")
        source_stats = {
            row.source: row
            for row in documents_df.groupBy("source").agg(*agg_exprs).collect()
        }
        commit_marker = (
            " ".join(
                f"{source}:{source_stats[source].checksum}"
                for source in sorted(source_stats)
            )
            + "\n"
        )
        if (
            not source_stats
            or (existing_marker := read_text_file(spark, marker_path)) == commit_marker
        ):
            return
        if existing_marker.endswith("\n"):
            raise RuntimeError(
                f"Micro-batch {micro_batch_id} was staged with other documents, under another checkpoint."
            )
        is_retry = folder_exists(spark, marker_path)
        job_run = JobRun(f"ingest batch {micro_batch_id}")
        write_note(spark, marker_path, "")

        # Filters are not pushed down to a micro-batch's scans. Materialize the non-trade documents, or each of the
        # other sources would also scan the large customs pages, all at the same time.
        non_trade_df = documents_df.filter(F.col("source") != TRADE.name)
        if TRADE.name in source_stats and len(source_stats) > 1:
            non_trade_df = materialize(non_trade_df)

        def ingest_source(config: SourceConfig) -> tuple[str, Change]:
            source_df = (documents_df if config is TRADE else non_trade_df).filter(
                F.col("source") == config.name
            )
            source_batch = self._stage(
                source_df, config, source_stats[config.name].months, micro_batch_id
            )
            submit(
                partial(
                    keep_evidence,
                    source_batch.unseen_lines(),
                    config,
                    self.lake,
                    job_run,
                )
            )
            validation, changed_months = run_concurrently(
                spark,
                [source_batch.judged, partial(source_batch.changed_months, self.lake)],
            )
            submit(partial(log_verdicts, validation, self.lake, job_run))
            append_months = [
                month
                for month, is_append_only in changed_months.items()
                if is_append_only and not is_retry
            ]
            return config.name, self._publish(
                source_batch,
                validation,
                sorted(changed_months.keys() - append_months),
                append_months,
            )

        with background_executor(spark) as submit:
            changes = run_concurrently(
                spark,
                [
                    partial(ingest_source, config)
                    for config in SOURCE_CONFIGS
                    if config.name in source_stats
                ],
            )
            refresh_facts(self.lake, self.crosswalk, job_run, dict(changes))
        write_note(spark, marker_path, commit_marker)

    def _stage(
        self,
        documents_df: DataFrame,
        config: SourceConfig,
        months: list[date],
        micro_batch_id: int,
    ) -> _SourceMicroBatch:
        grid_df = (
            read_grid_for_reports(
                documents_df, months, self.read_port_grid(), self.lake, "lake_ingest"
            )
            if config is PORT
            else None
        )
        staged_df = stage_micro_batch(
            config.check(RawDocuments({config.name: documents_df}, grid_df)),
            self.lake,
            config.name,
            micro_batch_id,
        ).read()
        metrics_df = evaluate_batches(
            staged_df.filter(F.col("micro_batch") == micro_batch_id),
            config,
            self.limits,
        )
        metrics_history_df = stage_micro_batch(
            metrics_df, self.lake, f"{config.name}_counts", micro_batch_id
        ).read(months)
        return _SourceMicroBatch(
            config, self.limits, micro_batch_id, months, staged_df, metrics_history_df
        )

    def _publish(
        self,
        source_batch: _SourceMicroBatch,
        validation: ValidationResult,
        overwrite_months: list[date],
        append_months: list[date],
    ) -> Change:
        silver_table = self.lake.silver(source_batch.feed.name)
        append_df = validation.published_rows().filter(
            F.col("period").isin(append_months)
        )
        if overwrite_months:
            silver_table.replace_partitions(
                replace(
                    validation, lines=source_batch.all_lines(overwrite_months)
                ).published_rows(),
                overwrite_months,
            )
        if append_months:
            silver_table.extend(append_df)
        return Change(overwrite_months, append_months, append_df)


@dataclass(frozen=True)
class _SourceMicroBatch:
    """One source's part of a micro-batch: affected `months`, all staged rows (`lines`) and their metrics (`ledger`)."""

    feed: SourceConfig
    limits: BreakerThresholds
    micro_batch: int
    months: list[date]
    lines: DataFrame
    ledger: DataFrame

    def judged(self) -> ValidationResult:
        """Return the new rows with the verdicts for all data received so far for their months."""
        validation = self._judged_through(self.micro_batch)
        return replace(validation, batches=materialize(validation.batches))

    def unseen_lines(self) -> DataFrame:
        return self._new(self.lines).join(
            self._repeated().selectExpr("batch_id AS doc_id"), "doc_id", "left_anti"
        )

    def all_lines(self, months: list[date]) -> DataFrame:
        """Return the staged rows for `months`, scanning only the micro-batch partitions that contain them."""
        month_filter = F.col("period").isin(months)
        micro_batch_ids = (
            self.ledger.filter(month_filter)
            .agg(F.collect_set("micro_batch"))
            .first()[0]
        )
        staged_df = self.lines.filter(
            month_filter & F.col("micro_batch").isin(micro_batch_ids)
        )
        if self.feed is not PORT:
            return staged_df
        return staged_df.join(
            self._deliveries(self.micro_batch), ["doc_id", "micro_batch"], "left_semi"
        )

    def changed_months(self, lake: Lake) -> dict[date, bool]:
        """Map each month whose published rows may have changed to whether the change is append-only.

        A change is append-only if all previously active versions are still active and silver holds exactly their
        rows. Silver can be out of sync, e.g. after the thresholds change.
        """
        version_col = "batch_id" if "doc_id" in self.feed.batch else "fetched_at"
        dfs_by_side = {
            "had": self._judged_through(self.micro_batch - 1).in_force(),
            "has": self._judged_through(self.micro_batch).in_force(),
            "repeated": self._repeated().selectExpr(
                "period", version_col, "1 AS valid_rows"
            ),
            "stored": lake.silver(self.feed.name)
            .read(self.months)
            .selectExpr("period", "1 AS valid_rows"),
        }
        versions = union_with_tag(dfs_by_side, "side").groupBy("period", version_col)
        versions = versions.agg(
            *(
                F.expr(f"sum(valid_rows) FILTER (WHERE side = '{side}') AS {side}")
                for side in dfs_by_side
            )
        )
        month_changes_df = versions.groupBy("period").agg(
            F.expr("count(repeated) > 0 OR bool_or(NOT had <=> has) AS differs"),
            F.expr(
                "count(repeated) = 0 AND count(had + has) = count(had) AND sum(had) = sum(stored) AS only_grew"
            ),
        )
        return {
            row.period: bool(row.only_grew)
            for row in month_changes_df.filter("differs").collect()
        }

    def _judged_through(self, max_micro_batch_id: int) -> ValidationResult:
        batches_df = merge_batch_metrics(
            self._deliveries(max_micro_batch_id), self.feed, self.limits
        )
        return ValidationResult(self.feed, self._new(self.lines), batches_df)

    def _deliveries(self, max_micro_batch_id: int) -> DataFrame:
        """Return the metrics through `max_micro_batch_id`, keeping only the latest delivery of each port report."""
        metrics_df = self.ledger.filter(F.col("micro_batch") <= max_micro_batch_id)
        if self.feed is not PORT:
            return metrics_df
        latest_micro_batch = F.max("micro_batch").over(Window.partitionBy("doc_id"))
        return (
            metrics_df.withColumn("latest", latest_micro_batch)
            .filter("micro_batch = latest")
            .drop("latest")
        )

    def _repeated(self) -> DataFrame:
        """Return the metrics of the port reports redelivered in this micro-batch."""
        if self.feed is not PORT:
            return self.ledger.limit(0)
        previous_metrics_df = self.ledger.filter(
            F.col("micro_batch") < self.micro_batch
        )
        return self._new(self.ledger).join(previous_metrics_df, "doc_id", "left_semi")

    def _new(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.filter(F.col("micro_batch") == self.micro_batch)
