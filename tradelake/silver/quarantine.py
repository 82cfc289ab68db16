"""Store, triage and replay the audit trail of rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.execution import (
    broadcast_if_small,
    materialize,
    with_columns_no_pushdown,
)
from tradelake.functions.amounts import exact_sum
from tradelake.functions.payloads import json_type, to_display_string
from tradelake.silver import trade
from tradelake.silver.breakers import BreakerThresholds
from tradelake.silver.lines import filter_valid_rows
from tradelake.sources.lake import Lake, JobRun
from tradelake.sources.responses import parse_stored_record

# Columns that uniquely identify a rejected row within its source.
REJECT_KEY = ("doc_id", "row_no", "operation")

# Known aliases for the expected customs keys, in order of precedence.
KEY_ALIASES = {"country": ("pais",), "metricFOB": ("vl_fob", "metricfob")}

NCM_CODE_LENGTH = 8

RECOVERED_SCHEMA = f"{schemas.SILVER['trade']}, source_file string, run_id string"


def rejects(lines: DataFrame) -> DataFrame:
    """Return the invalid rows in quarantine format, regardless of their batch's verdict."""
    invalid_rows = lines.filter(F.col("fault").isNotNull())
    return invalid_rows.select(
        "doc_id", "row_no", "period", F.col("file_name").alias("source_file"), "fault.*"
    )


def quarantine(lines: DataFrame, source: str, lake: Lake, run: JobRun) -> None:
    """Append the rejected rows that this run has not already written. Existing rows are never modified."""
    table = lake.quarantine(source)
    existing_rows = table.read().filter(F.col("run_id") == run.id)
    table.append(
        run.stamp(rejects(lines).join(existing_rows, list(REJECT_KEY), "left_anti"))
    )


def triage_rejects(rejected_rows: DataFrame) -> DataFrame:
    """Group rejected rows by source, field and value pattern (`shape`), in which '9' replaces each run of digits."""
    pattern_stats = materialize(
        rejected_rows.groupBy(
            "source",
            "field",
            F.regexp_replace("raw_value", "[0-9]+", "9").alias("shape"),
        ).agg(
            F.count("*").alias("rejects"),
            F.count_distinct("doc_id").alias("documents"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.min("raw_value").alias("example"),
        )
    )
    source_totals = pattern_stats.groupBy("source").agg(
        F.sum("rejects").alias("source_rejects")
    )
    with_totals = pattern_stats.join(broadcast_if_small(source_totals), "source")
    return with_totals.withColumn(
        "source_share", F.col("rejects") / F.col("source_rejects")
    ).drop("source_rejects")


def repair_trade_record(record: Column) -> Column:
    """Fix known issues in a customs record: resolve key aliases and convert numeric codes to zero-padded strings."""

    def normalize_code(value: Column) -> Column:
        digits = F.when(json_type(value) == "number", to_display_string(value))
        padded = F.lpad(
            digits, F.greatest(F.length(digits), F.lit(NCM_CODE_LENGTH)), "0"
        )
        return F.when(digits.rlike(r"\A[0-9]+\z"), padded.cast("variant")).otherwise(
            value
        )

    values = {
        key: F.coalesce(*(record[name] for name in (key, *KEY_ALIASES.get(key, ()))))
        for key in trade.REQUIRED_KEYS
    }
    values |= {key: normalize_code(record[key]) for key in trade.CODE_KEYS}
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))


def replay_trade_rejects(lake: Lake) -> DataFrame:
    """Repair and revalidate quarantined customs records, then write and return those that pass.

    Recovered rows keep their lineage and are written to a separate table; the quarantine table is not modified.
    Records rejected by multiple runs are deduplicated.
    """
    quarantined = lake.quarantine("trade").read()
    latest_rejects = quarantined.groupBy(*REJECT_KEY, "period").agg(
        F.max(F.struct("processed_at", "run_id", "source_file", "raw_json")).alias(
            "latest"
        )
    )
    raw_records = latest_rejects.select(
        "doc_id",
        "row_no",
        "period",
        F.col("operation").alias("flow"),
        "latest.source_file",
        "latest.run_id",
        F.col("latest.raw_json").alias("record_json"),
        parse_stored_record(F.col("latest.raw_json")).alias("record"),
    )
    repaired = with_columns_no_pushdown(
        raw_records, {"record": repair_trade_record(F.col("record"))}
    )
    recovered = filter_valid_rows(trade.validate_records(repaired))
    table = lake.table("recovered/trade", RECOVERED_SCHEMA)
    table.replace_partitions(recovered)
    return table.read()


def summarize_replay(
    verdicts: DataFrame,
    recovered: DataFrame,
    documents: DataFrame,
    thresholds: BreakerThresholds = BreakerThresholds(),
) -> DataFrame:
    """Summarize recovered rows per customs fetch with rejects, and whether it now passes the row circuit breaker."""
    page_totals = recovered.groupBy("doc_id").agg(
        F.count("*").alias("rows"), exact_sum("fob_usd").alias("usd")
    )
    fetch_totals = (
        page_totals.join(documents.select("doc_id", "period", "fetched_at"), "doc_id")
        .groupBy("period", "fetched_at")
        .agg(F.sum("rows").alias("recovered"), exact_sum("usd").alias("recovered_usd"))
    )
    attempt_count = F.col("attempts")
    reject_count = F.col("rejects")
    return (
        verdicts.filter(reject_count > 0)
        .select("period", "fetched_at", attempt_count, reject_count)
        .join(fetch_totals, ["period", "fetched_at"], "left")
        .fillna(0, ["recovered", "recovered_usd"])
        .withColumn("passed_before", ~thresholds.too_many(reject_count, attempt_count))
        .withColumn(
            "passes_now",
            ~thresholds.too_many(reject_count - F.col("recovered"), attempt_count),
        )
    )
