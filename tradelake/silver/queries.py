"""Validation and data quality queries over the documents in an input folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently
from tradelake.silver import (
    breakers,
    changes,
    crop,
    fx,
    port,
    quarantine,
    refetch,
    trade,
)
from tradelake.silver.feeds import SOURCE_CONFIGS, TRADE, SourceConfig
from tradelake.silver.lines import attempts
from tradelake.sources.inputs import InputDatasets, union_with_tag
from tradelake.sources.lake import Lake, JobRun


def validate_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customs record with its parsed values, or the first field that failed validation."""
    validated = attempts(
        trade.check(InputDatasets(spark, folder).spread_table("trade_docs"))
    )
    value_columns = _null_if_invalid("country", "fob_usd", "weight_kg")
    return validated.select(
        "doc_id", "row_no", "period", "flow", *value_columns, "error_field"
    )


def validate_fx_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each FX quote with its parsed values, or the first field that failed validation."""
    validated = attempts(fx.check(InputDatasets(spark, folder).table("fx_docs")))
    return validated.select(
        "doc_id",
        "row_no",
        "period",
        *_null_if_invalid("quote_date", "buy", "sell"),
        "error_field",
    )


def choose_crop_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sheet selected for each crop in each workbook."""
    return crop.select_crop_sheets(InputDatasets(spark, folder).table("crop_docs"))


def validate_crop_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state row of the selected sheets with its production and a validity flag."""
    validated = attempts(crop.check(InputDatasets(spark, folder).table("crop_docs")))
    is_valid = F.col("production_kt").isNotNull().alias("valid")
    return validated.select(
        "doc_id", "row_no", "period", "crop", "state", "production_kt", is_valid
    )


def locate_port_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of each port report's movement table and its import and export column indexes."""
    inputs = InputDatasets(spark, folder)
    locations = port.locate_movement_tables(
        inputs.table("port_reports"), inputs.table("port_grid")
    )
    return locations.select("doc_id", "page_no", "table_no", "import_col", "export_col")


def validate_port_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the import and export tonnage per commodity and port report, with a validity flag."""
    validated = attempts(_validate_port_reports(spark, folder))
    is_valid = F.col("tonnes").isNotNull().alias("valid")
    return validated.select(
        "doc_id",
        "row_no",
        "direction",
        "port_id",
        "period",
        "page_no",
        "commodity",
        "tonnes",
        is_valid,
    )


def port_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each port report's valid tonnage with its declared grand total."""
    metrics = port.coverage(breakers.BreakerThresholds().max_gap_pct)
    return (
        _validate_port_reports(spark, folder)
        .groupBy("doc_id")
        .agg(*(column.alias(name) for name, column in metrics.items()))
    )


def batch_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the circuit breaker verdict and publication status of every batch across all sources."""
    verdicts = union_with_tag(
        {
            result.feed.name: result.verdicts()
            for result in _validate_all_sources(spark, folder)
        }
    )
    return verdicts.select(
        "source", "batch_id", "period", "attempts", "rejects", "verdict", "published"
    )


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months to refetch because they have no published batch, with the reason and request dates."""
    return refetch.plan(
        union_with_tag(
            {
                result.feed.name: result.batches
                for result in _validate_all_sources(spark, folder)
            }
        )
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rejected rows of all sources in a scratch lake and read them back."""
    raw_documents = InputDatasets(spark, folder).landed()
    lake = Lake.scratch(spark)
    run = JobRun()

    def write_rejects(config: SourceConfig) -> None:
        quarantine.quarantine(config.check(raw_documents), config.name, lake, run)

    run_concurrently(
        spark, [partial(write_rejects, config) for config in SOURCE_CONFIGS]
    )
    return lake.read_quarantine()


def quarantine_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Group all rejected rows by error pattern to help prioritize fixes."""
    raw_documents = InputDatasets(spark, folder).landed()
    return quarantine.triage_rejects(
        union_with_tag(
            {
                config.name: quarantine.rejects(config.check(raw_documents))
                for config in SOURCE_CONFIGS
            }
        )
    )


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine, repair and replay rejected customs records, and report which fetches would now pass."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    result = breakers.validate_source(inputs.landed(), TRADE)
    quarantine.quarantine(result.lines, TRADE.name, lake, JobRun())
    return quarantine.summarize_replay(
        result.batches,
        quarantine.replay_trade_rejects(lake),
        inputs.table("trade_docs"),
    )


def product_code_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of records missing a product code in each customs fetch."""
    return trade.count_missing_product_codes(
        trade.check(InputDatasets(spark, folder).spread_table("trade_docs"))
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and value types of the raw customs records by month."""
    return changes.detect_schema_drift(
        trade.records(InputDatasets(spark, folder).spread_table("trade_docs"))
    )


def trade_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes between consecutive customs fetches of the same month."""
    return changes.detect_revisions(
        trade.check(InputDatasets(spark, folder).spread_table("trade_docs"))
    )


def _validate_all_sources(
    spark: SparkSession, folder: str
) -> list[breakers.ValidationResult]:
    raw_documents = InputDatasets(spark, folder).landed()

    def validate(config: SourceConfig) -> breakers.ValidationResult:
        return breakers.apply_circuit_breakers(config.check(raw_documents), config)

    return run_concurrently(
        spark, [partial(validate, config) for config in SOURCE_CONFIGS]
    )


def _validate_port_reports(spark: SparkSession, folder: str) -> DataFrame:
    inputs = InputDatasets(spark, folder)
    return port.check(inputs.table("port_reports"), inputs.table("port_grid"))


def _null_if_invalid(*column_names: str) -> list[Column]:
    return [
        F.when(F.col("error_field").isNull(), F.col(name)).alias(name)
        for name in column_names
    ]
