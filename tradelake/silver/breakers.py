"""Circuit breakers: a failing batch is blocked entirely, and the previous version stays current."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import materialize, stage
from tradelake.silver.feeds import SourceConfig
from tradelake.silver.lines import filter_valid_rows
from tradelake.sources.files import file_version_id
from tradelake.sources.inputs import RawDocuments

PASSED = "passed"


@dataclass(frozen=True)
class BreakerThresholds:
    """Inclusive upper limits for a batch, as percentages."""

    max_reject_pct: float = 5.0
    max_gap_pct: float = 5.0

    def too_many(self, rejects: Column, attempts: Column) -> Column:
        """Return whether the reject rate exceeds the threshold. By default, 1 of 20 and 0 of 0 both pass."""
        return rejects * 100 > attempts * self.max_reject_pct


def evaluate_batches(
    lines: DataFrame,
    source: SourceConfig,
    limits: BreakerThresholds = BreakerThresholds(),
) -> DataFrame:
    """Return one row per batch, including empty ones, with its counts, any coverage metrics and its `verdict`."""
    metrics = {
        "batch_id": F.min("doc_id"),
        "readable": F.bool_and("readable").eqNullSafe(True),
        "attempts": F.count("row_no"),
        "rejects": F.count("fault.field"),
        **(source.coverage(limits.max_gap_pct) if source.coverage else {}),
    }
    # An imported file's ID is a hash, so it is not a meaningful tiebreaker between two versions.
    is_download = (F.col("doc_id") == file_version_id("file_name", "fetched_at")) & (
        "doc_id" in source.batch
    )
    return _judged(
        lines.withColumn("download", F.when(is_download, F.col("file_name"))),
        metrics,
        source,
        limits,
    )


def merge_batch_metrics(
    partial_metrics: DataFrame,
    source: SourceConfig,
    limits: BreakerThresholds = BreakerThresholds(),
) -> DataFrame:
    """Merge partial `evaluate_batches` results, each covering whole documents, without rereading the lines."""
    metrics = {
        "batch_id": F.min("batch_id"),
        "readable": F.bool_and("readable"),
        "attempts": F.sum("attempts"),
        "rejects": F.sum("rejects"),
        # A batch with a printed total is a single document, so it has only one partial result.
        **{
            name: F.max(name)
            for name in (source.coverage(limits.max_gap_pct) if source.coverage else ())
        },
    }
    return _judged(partial_metrics, metrics, source, limits)


def _judged(
    df: DataFrame,
    metrics: dict[str, Column],
    source: SourceConfig,
    limits: BreakerThresholds,
) -> DataFrame:
    attempts = F.col("attempts")
    rejects = F.col("rejects")
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(limits.too_many(rejects, attempts), "too_many_rejects")
        .when(~F.col("covered") if source.coverage else F.lit(False), "not_covered")
        .when(attempts == rejects, "empty")
        .when(
            F.col("port_id").isNull() if "port_id" in source.slot else F.lit(False),
            "unknown_port",
        )
        .otherwise(PASSED)
    )
    batches = df.groupBy(
        *dict.fromkeys((*source.slot, "fetched_at", *source.batch, "download"))
    )
    return batches.agg(
        *(column.alias(name) for name, column in metrics.items())
    ).withColumn("verdict", verdict)


def batch_version_key() -> Column:
    """Return the sort key that orders batches oldest to newest: fetch time, then downloaded file path, then ID."""
    return F.struct("fetched_at", "download", "batch_id")


def latest_batch_value(value: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate expression for the `value` of the latest batch that satisfies `where`."""
    return F.max_by(
        value,
        batch_version_key() if where is None else F.when(where, batch_version_key()),
    )


@dataclass(frozen=True)
class ValidationResult:
    """The validated `lines` of one source and the verdicts on their `batches`.

    `outdated` holds the `batch_id` of each batch that is older than the version already stored in the lake.
    """

    feed: SourceConfig
    lines: DataFrame
    batches: DataFrame
    outdated: DataFrame | None = None

    def after(self, stored: DataFrame) -> ValidationResult:
        """Return a copy that marks batches older than their slot's `stored` one as outdated, by `fetched_at` and `batch_id`.

        An older batch replaces a stored one only if the stored batch is revalidated here and now fails.
        """
        slot_keys = list(self.feed.slot)
        # Pages with the same fetch time form one batch, regardless of their IDs.
        version = (
            F.struct("fetched_at", "batch_id")
            if "doc_id" in self.feed.batch
            else F.struct("fetched_at")
        )
        stored_versions, validated_versions = (
            df.select(*slot_keys, version.alias("held"))
            for df in (stored, self.batches)
        )
        older = self.batches.join(
            stored_versions.join(validated_versions, [*slot_keys, "held"], "left_anti"),
            slot_keys,
        ).filter(version < F.col("held"))
        return replace(self, outdated=materialize(older.select("batch_id")))

    def in_force(self) -> DataFrame:
        """Return the latest passing batch in each slot, with its `batch_id`, `fetched_at` and `valid_rows` count."""
        batch = F.struct(
            "batch_id",
            "fetched_at",
            (F.col("attempts") - F.col("rejects")).alias("valid_rows"),
        )
        passed = self.batches.filter(F.col("verdict") == PASSED)
        if self.outdated is not None:
            passed = passed.join(self.outdated, "batch_id", "left_anti")
        return (
            passed.groupBy(*self.feed.slot)
            .agg(latest_batch_value(batch).alias("batch"))
            .select(*self.feed.slot, "batch.*")
        )

    def verdicts(self) -> DataFrame:
        """Return all batches, with a `published` flag marking the current one in each slot."""
        current_batches = self.in_force().select(
            "batch_id", F.lit(True).alias("published")
        )
        return self.batches.join(
            self._hinted(current_batches), "batch_id", "left"
        ).fillna(False, ["published"])

    def published_rows(self) -> DataFrame:
        """Return the valid rows of the current batches."""
        current_batches = (
            self.in_force()
            .withColumnRenamed("batch_id", "doc_id")
            .select(*self.feed.batch)
        )
        return filter_valid_rows(self.lines).join(
            self._hinted(current_batches), list(self.feed.batch), "left_semi"
        )

    def _hinted(self, current_batches: DataFrame) -> DataFrame:
        # One row per month is small enough to broadcast. Port slots are unbounded, so let Spark decide by size.
        return (
            F.broadcast(current_batches)
            if self.feed.slot == ("period",)
            else current_batches
        )


def apply_circuit_breakers(
    lines: DataFrame,
    source: SourceConfig,
    limits: BreakerThresholds = BreakerThresholds(),
) -> ValidationResult:
    """Apply the circuit breakers to `lines` in a single pass."""
    return ValidationResult(
        source, lines, materialize(evaluate_batches(lines, source, limits))
    )


def validate_source(
    raw_docs: RawDocuments,
    source: SourceConfig,
    limits: BreakerThresholds = BreakerThresholds(),
) -> ValidationResult:
    """Validate one source's documents and apply the circuit breakers. Parsing runs once, even if the result is reused."""
    return apply_circuit_breakers(stage(source.check(raw_docs)), source, limits)
