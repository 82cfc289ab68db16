"""Streaming jobs over the customs feed, each upserting changed rows into its own summary table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.analytics.lanes import LANE_KEYS, with_product_code
from tradelake.execution import broadcast_if_small, materialize
from tradelake.functions.amounts import exact_sum
from tradelake.gold.facts import compute_monthly_rates, value_in_brl
from tradelake.operators.timeline import join_by_month
from tradelake.silver import trade
from tradelake.silver.breakers import BreakerThresholds
from tradelake.sources.lake import Lake
from tradelake.streaming.sinks import LiveTable, for_each_batch

# A row is late if it is loaded at least this many months after the start of its period.
LATE_AFTER_MONTHS = 3


@dataclass(frozen=True)
class TradeSummary:
    """Aggregate customs totals by month and flow. Late rows always count toward their own month."""

    lake: Lake
    quotes: DataFrame

    @property
    def table(self) -> LiveTable:
        schema = "period date, flow string, row_count bigint, late_rows bigint, fob_usd double, fob_brl double"
        return LiveTable(self.lake, "trade_summary", schema, ("period", "flow"))

    def writer(self, trade_df: DataFrame) -> DataStreamWriter:
        is_late = F.col("loaded_at").cast("date") >= F.add_months(
            "period", LATE_AFTER_MONTHS
        )
        with_rate_df = join_by_month(
            trade_df, compute_monthly_rates(self.quotes), "left"
        )
        totals_df = with_rate_df.groupBy("period", "flow").agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            exact_sum("fob_usd").alias("fob_usd"),
            exact_sum(value_in_brl()).alias("fob_brl"),
        )
        return self.table.fed_by(totals_df)


@dataclass(frozen=True)
class BreakerAlerts:
    """Track the reject rate of each customs fetch as its pages arrive. Later pages can clear an `alert`."""

    lake: Lake
    limits: BreakerThresholds = BreakerThresholds()

    @property
    def table(self) -> LiveTable:
        schema = (
            "period date, fetched_at timestamp_ntz, pages bigint, unreadable_pages bigint, attempts bigint, "
            "rejects bigint, reject_pct double, alert boolean"
        )
        return LiveTable(self.lake, "breaker_alerts", schema, ("period", "fetched_at"))

    def writer(self, pages_df: DataFrame) -> DataStreamWriter:
        attempts = F.count("row_no")
        rejects = F.count("error_field")
        unreadable_pages = F.count_if(~F.col("readable"))
        validated_df = trade.check(pages_df)
        fetch_metrics_df = validated_df.groupBy("period", "fetched_at").agg(
            F.count_if(F.coalesce("row_no", F.lit(1)) == 1).alias("pages"),
            unreadable_pages.alias("unreadable_pages"),
            attempts.alias("attempts"),
            rejects.alias("rejects"),
            F.try_divide(rejects * 100, attempts).alias("reject_pct"),
            ((unreadable_pages > 0) | self.limits.too_many(rejects, attempts)).alias(
                "alert"
            ),
        )
        return self.table.fed_by(fetch_metrics_df)


@dataclass(frozen=True)
class LaneRegistry:
    """Track when each lane was first seen, for which month, and whether rows for an earlier month arrived later.

    The registry table is the only state. Each micro-batch's minimum values are merged into it idempotently.
    """

    lake: Lake

    @property
    def table(self) -> LiveTable:
        schema = (
            "flow string, country string, product_code string, first_loaded_at timestamp_ntz, "
            "announced_period date, first_period date, backdated boolean"
        )
        return LiveTable(
            self.lake, "lane_register", schema, LANE_KEYS, dated_by="first_loaded_at"
        )

    def writer(self, trade_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(trade_df, self.lake, self.table.name, self._register)

    def _register(self, trade_df: DataFrame, _: int) -> None:
        first_seen = F.min(F.struct("loaded_at", "period")).alias("first")
        with_code_df = with_product_code(trade_df).filter(
            F.col("product_code").isNotNull()
        )
        incoming_df = materialize(
            with_code_df.groupBy(*LANE_KEYS).agg(
                first_seen, F.min("period").alias("first_period")
            )
        )

        self.table.recover()
        existing_df = (
            self.table.read()
            .join(
                broadcast_if_small(incoming_df.select(*LANE_KEYS)),
                list(LANE_KEYS),
                "left_semi",
            )
            .select(
                *LANE_KEYS,
                F.expr(
                    "struct(first_loaded_at AS loaded_at, announced_period AS period) AS known_first"
                ),
                F.col("first_period").alias("known_period"),
            )
        )
        # Most lanes in a batch already exist unchanged. Skip them so only the latest year's partition is rewritten.
        is_new_or_changed = (
            "known_first IS NULL OR first < known_first OR first_period < known_period"
        )
        changed_df = materialize(
            incoming_df.join(existing_df, list(LANE_KEYS), "left").filter(
                is_new_or_changed
            )
        )
        existing_years = (
            changed_df.select(F.year("known_first.loaded_at").alias("year"))
            .dropna()
            .distinct()
            .collect()
        )
        merged_df = changed_df.withColumns(
            {
                "first": F.least("first", "known_first"),
                "first_period": F.least("first_period", "known_period"),
            }
        )
        updates_df = merged_df.selectExpr(
            *LANE_KEYS,
            "first.loaded_at AS first_loaded_at",
            "first.period AS announced_period",
            "first_period",
            "first_period < first.period AS backdated",
        )
        self.table.upsert(
            updates_df, held_in_years=[year for (year,) in existing_years]
        )
