"""Streaming jobs that track port report versions and monthly data readiness."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.execution import materialize
from tradelake.operators.timeline import join_by_month, collect_months, distinct_months
from tradelake.silver import port
from tradelake.silver.breakers import (
    PASSED,
    BreakerThresholds,
    evaluate_batches,
    latest_batch_value,
)
from tradelake.silver.feeds import PORT
from tradelake.sources.inputs import union_with_tag
from tradelake.sources.lake import Lake
from tradelake.sources.tables import ParquetTable
from tradelake.streaming.grids import read_grid_for_reports
from tradelake.streaming.sinks import LiveTable, for_each_batch, stage_micro_batch


@dataclass(frozen=True)
class PortReportVersions:
    """Track the active version of each port's monthly report, flagging it `stale` if a newer one was blocked.

    Each report is validated once, on arrival, and its verdict is written to a staging table. The months
    affected by a micro-batch are then recomputed from that table.
    """

    lake: Lake
    read_grid: Callable[[], DataFrame]
    limits: BreakerThresholds = BreakerThresholds()

    @property
    def table(self) -> ParquetTable:
        schema = (
            "port_id bigint, period date, editions bigint, blocked bigint, current_doc_id bigint, tonnes double, "
            "stale boolean"
        )
        return self.lake.table("live/port_editions", schema)

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(reports_df, self.lake, "port_editions", self._settle)

    def _settle(self, reports_df: DataFrame, micro_batch_id: int) -> None:
        months = collect_months(reports_df)
        grid_df = read_grid_for_reports(
            reports_df, months, self.read_grid(), self.lake, "port_editions"
        )
        verdicts_df = evaluate_batches(
            port.check(reports_df, grid_df), PORT, self.limits
        )
        verdicts_table = stage_micro_batch(
            verdicts_df, self.lake, "port_verdicts", micro_batch_id
        )
        passed = F.col("verdict") == PASSED
        current_doc_id = latest_batch_value("batch_id", where=passed)
        verdict_history_df = verdicts_table.read(months)
        versions_df = verdict_history_df.groupBy(*PORT.slot).agg(
            F.count("*").alias("editions"),
            F.count_if(~passed).alias("blocked"),
            current_doc_id.alias("current_doc_id"),
            latest_batch_value("valid_tonnes", where=passed).alias("tonnes"),
            (current_doc_id != latest_batch_value("batch_id"))
            .eqNullSafe(True)
            .alias("stale"),
        )
        self.table.replace_partitions(versions_df, months)


@dataclass(frozen=True)
class MonthReadiness:
    """Track when each port and month became ready to build, or which input is still missing.

    Only a month's first load matters, so both streams are aggregated to that before they are joined. A
    stream-stream join would keep every row in state indefinitely, as either side can be arbitrarily late.
    """

    lake: Lake
    quotes: DataFrame

    @property
    def table(self) -> LiveTable:
        schema = (
            "port_id bigint, period date, port_loaded_at timestamp_ntz, trade_loaded_at timestamp_ntz, "
            "status string, ready_at timestamp_ntz"
        )
        return LiveTable(self.lake, "month_readiness", schema, ("port_id", "period"))

    def writer(self, port_moves_df: DataFrame, trade_df: DataFrame) -> DataStreamWriter:
        loads_df = union_with_tag({"port": port_moves_df, "trade": trade_df})
        first_loads_df = loads_df.groupBy("source", "period", "port_id").agg(
            F.min("loaded_at").alias("loaded_at")
        )
        return for_each_batch(first_loads_df, self.lake, self.table.name, self._signal)

    def _signal(self, first_loads_df: DataFrame, _: int) -> None:
        first_loads_df = materialize(first_loads_df)
        # One row per month and micro-batch. Only the minimum is read, so duplicates from a retry are harmless.
        trade_loads_table = self.lake.table(
            "staging/trade_loads", "period date, loaded_at timestamp_ntz", ()
        )
        trade_loads_table.append(first_loads_df.filter("source = 'trade'"))
        trade_loads_df = (
            trade_loads_table.read()
            .groupBy("period")
            .agg(F.min("loaded_at").alias("trade_loaded_at"))
        )

        incoming_df = first_loads_df.filter("source = 'port'").selectExpr(
            "port_id", "period", "loaded_at AS port_loaded_at"
        )
        existing_df = (
            self.table.read()
            .filter(F.col("period").isin(collect_months(first_loads_df)))
            .select(incoming_df.columns)
        )
        port_loads_df = (
            incoming_df.union(existing_df)
            .groupBy("port_id", "period")
            .agg(F.min("port_loaded_at").alias("port_loaded_at"))
        )
        fx_months_df = distinct_months(self.quotes).withColumn("has_fx", F.lit(True))
        status = (
            F.when(F.col("trade_loaded_at").isNull(), "waiting_trade")
            .when(F.col("has_fx").isNull(), "waiting_fx")
            .otherwise("ready")
        )
        ready_at = F.when(
            status == "ready", F.greatest("port_loaded_at", "trade_loaded_at")
        )
        joined_df = join_by_month(
            join_by_month(port_loads_df, trade_loads_df, "left"), fx_months_df, "left"
        )
        self.table.upsert(
            joined_df.withColumns({"status": status, "ready_at": ready_at})
        )
