"""Compute point-in-time monthly metrics as of every scheduled run, validating all documents only once.

A passing batch is effective from the first cut-off after its fetch (`since`) until the first cut-off after its
successor's fetch (`until`). Rows are joined only to versions with an overlapping validity interval and aggregated per
overlap. Only those aggregates are exploded per cut-off, so the cost does not grow with the number of runs.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, materialize
from tradelake.functions.amounts import exact_sum, round_scaled, sum_to_cents
from tradelake.functions.periods import month_sequence
from tradelake.gold import facts
from tradelake.silver.breakers import (
    PASSED,
    ValidationResult,
    BreakerThresholds,
    batch_version_key,
    validate_source,
)
from tradelake.silver.feeds import SOURCE_CONFIGS, SourceConfig
from tradelake.silver.lines import filter_valid_rows
from tradelake.silver.port import DECIMAL_PLACES
from tradelake.sources.inputs import RawDocuments
from tradelake.vocabulary import EXPORT, MIN_HISTORY_DATE

# Offset of the scheduled run from the start of the month: noon UTC on the 15th.
CUT_OFF = timedelta(days=14, hours=12)

_VALIDITY_COLUMNS = ("period", "since", "until")
_SNAPSHOT_KEY = ["as_of", "period"]


def compute_metrics_as_of(
    raw_docs: RawDocuments,
    crosswalk: DataFrame,
    cut_off: timedelta = CUT_OFF,
    min_period: date = MIN_HISTORY_DATE,
    limits: BreakerThresholds = BreakerThresholds(),
) -> DataFrame:
    """Return one row per cut-off date `as_of` and month from `min_period` on with facts at that date, changed or not.

    Each cut-off includes the documents fetched strictly before it, and the series ends at the first cut-off after the
    latest fetch. A later fetch therefore never changes earlier rows, a blocked correction has no effect, and the last
    cut-off matches a full backfill. Balances are exports minus imports.
    """
    spark = crosswalk.sparkSession
    end_date = (
        raw_docs.fetches()
        .agg(F.add_months(next_cut_off(F.max("fetched_at"), cut_off), 1))
        .first()[0]
    )

    def load_effective_rows(source: SourceConfig) -> DataFrame:
        return get_effective_rows(
            validate_source(raw_docs, source, limits), cut_off, end_date
        ).filter(F.col("period") >= min_period)

    movements, quotes, customs, survey = run_concurrently(
        spark, [partial(load_effective_rows, source) for source in SOURCE_CONFIGS]
    )
    required_metrics = _port_totals_as_of(movements).join(
        _trade_balances_as_of(customs, quotes), _SNAPSHOT_KEY
    )
    return required_metrics.join(
        _origin_estimates_as_of(movements, survey, crosswalk), _SNAPSHOT_KEY, "left"
    )


def next_cut_off(fetched_at: Column, cut_off: timedelta = CUT_OFF) -> Column:
    """Return the date of the first scheduled run strictly after `fetched_at`."""
    if not timedelta() <= cut_off < timedelta(days=28):
        raise ValueError("the cut-off must lie within the first 28 days of a month")
    return F.date_add(
        F.add_months(F.trunc((fetched_at - F.lit(cut_off)).cast("date"), "month"), 1),
        cut_off.days,
    )


def get_effective_rows(
    validation: ValidationResult, cut_off: timedelta, end_date: date | None
) -> DataFrame:
    """Return the valid rows of every batch effective at some cut-off, with its validity interval [`since`, `until`)."""
    source = validation.feed
    since = next_cut_off(F.col("fetched_at"), cut_off)
    next_since = F.lead(since).over(
        Window.partitionBy(*source.slot).orderBy(batch_version_key())
    )
    until = F.coalesce(next_since, F.lit(end_date).cast("date"))
    passed = validation.batches.filter(F.col("verdict") == PASSED)
    intervals = materialize(
        passed.select(*source.batch, since.alias("since"), until.alias("until")).filter(
            "since < until"
        )
    )
    # Except for ports, a month has at most one interval per cut-off, so the table is small enough to broadcast.
    intervals = F.broadcast(intervals) if source.slot == ("period",) else intervals
    return filter_valid_rows(validation.lines).join(intervals, list(source.batch))


def _port_totals_as_of(movements: DataFrame) -> DataFrame:
    # A port has one effective report at any cut-off, so distinct port counts are additive across intervals.
    tonnes = exact_sum("tonnes", DECIMAL_PLACES)
    interval_totals = movements.groupBy(*_VALIDITY_COLUMNS).agg(
        F.count_distinct("port_id").alias("ports"), tonnes.alias("tonnes")
    )
    aggregations = F.sum("ports").alias("ports"), round_scaled(tonnes, 2).alias(
        "port_tonnes"
    )
    return _explode_cut_offs(interval_totals).groupBy(_SNAPSHOT_KEY).agg(*aggregations)


def _trade_balances_as_of(customs: DataFrame, quotes: DataFrame) -> DataFrame:
    sign = F.when(F.col("flow") == EXPORT, 1).otherwise(-1)
    rates = F.broadcast(facts.compute_monthly_rates(quotes, by=_VALIDITY_COLUMNS))
    interval_totals = (
        _join_overlapping_intervals(customs, rates, ["period"])
        .groupBy(*_VALIDITY_COLUMNS)
        .agg(
            round_scaled(F.max("mean_sell"), facts.RATE_DECIMALS).alias("fx_sell"),
            sum_to_cents(sign * F.col("fob_usd")).alias("balance_usd"),
            sum_to_cents(sign * facts.value_in_brl()).alias("balance_brl"),
        )
    )
    return _explode_cut_offs(interval_totals)


def _origin_estimates_as_of(
    movements: DataFrame, survey: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    national_totals = F.broadcast(
        facts.aggregate_national_production(survey, by=_VALIDITY_COLUMNS)
    )
    shares = survey.join(national_totals, [*_VALIDITY_COLUMNS, "crop"]).select(
        *_VALIDITY_COLUMNS, "crop", facts.state_share().alias("state_share")
    )
    by_state = _join_overlapping_intervals(
        movements.join(crosswalk, "commodity"), shares, ["period", "crop"]
    )
    interval_totals = by_state.groupBy(*_VALIDITY_COLUMNS).agg(
        sum_to_cents(facts.estimated_tonnes()).alias("est_tonnes")
    )
    return (
        _explode_cut_offs(interval_totals)
        .groupBy(_SNAPSHOT_KEY)
        .agg(sum_to_cents("est_tonnes").alias("est_tonnes"))
    )


def _join_overlapping_intervals(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join rows whose validity intervals overlap, narrowing `since` and `until` to the intersection."""
    joined = left.join(
        right.withColumnsRenamed({"since": "other_since", "until": "other_until"}),
        join_keys,
    )
    overlap = {
        "since": F.greatest("since", "other_since"),
        "until": F.least("until", "other_until"),
    }
    return joined.withColumns(overlap).filter("since < until")


def _explode_cut_offs(interval_totals: DataFrame) -> DataFrame:
    cut_offs = month_sequence(F.col("since"), F.add_months("until", -1))
    return interval_totals.withColumn("as_of", F.explode(cut_offs)).drop(
        "since", "until"
    )
