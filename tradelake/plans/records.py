"""Store raw responses as one row per record, so a record can be looked up without parsing its document."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, ensure_min_partitions, stage
from tradelake.operators.timeline import collect_months
from tradelake.silver import crop, fx, trade
from tradelake.silver.breakers import (
    ValidationResult,
    BreakerThresholds,
    evaluate_batches,
    merge_batch_metrics,
)
from tradelake.silver.feeds import SourceConfig
from tradelake.silver.lines import attempts
from tradelake.sources.lake import Lake
from tradelake.sources.tables import ParquetTable

RECORDS_SCHEMA = (
    "doc_id bigint, row_no int, period date, fetched_at timestamp_ntz, file_name string, part string, item_no int, "
    "record_json string, valid boolean, error_field string"
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, period date, fetched_at timestamp_ntz, download string, readable boolean, attempts bigint, "
    "rejects bigint"
)
CHECKS_WITH_TEXT = {
    "fx": fx.check_with_text,
    "trade": trade.check_with_text,
    "crop": crop.validate_with_raw_json,
}


@dataclass(frozen=True)
class RecordStore:
    """Stores every record checked for one JSON source, including invalid records and those in blocked batches.

    `record_json` is the record's full JSON, and `item_no` its position in the flow, sheet or array named by `part`.
    The store is append-only: whether a record is published is derived at read time from the counts of all documents.
    """

    lake: Lake
    feed: SourceConfig
    limits: BreakerThresholds = BreakerThresholds()

    def land(self, documents: DataFrame) -> None:
        """Append the records of new documents. Documents that are already stored are not parsed."""
        months = collect_months(documents)

        def exclude_existing(df: DataFrame, table: ParquetTable) -> DataFrame:
            existing_ids = table.read(months).select("doc_id").distinct()
            return (
                df.join(broadcast_if_small(existing_ids), "doc_id", "left_anti")
                if table.exists()
                else df
            )

        validated_df = stage(
            CHECKS_WITH_TEXT[self.feed.name](
                exclude_existing(
                    ensure_min_partitions(documents, "doc_id"), self._documents()
                )
            )
        )
        validation_cols = {
            "valid": F.col("fault").isNull(),
            "error_field": F.col("fault.field"),
        }
        # Documents are written last, so an interrupted run may have left records without a document row.
        self._records().extend(
            exclude_existing(attempts(validated_df), self._records()).withColumns(
                validation_cols
            )
        )
        self._documents().extend(
            evaluate_batches(validated_df, replace(self.feed, batch=("doc_id",)))
        )

    def verdicts(self, months: Collection[date] | None = None) -> DataFrame:
        """Return every stored batch with its verdict. A batch with an unparseable body is 'unreadable'."""
        return self._judged(months).verdicts()

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Return the stored records with a `published` flag, which is true for valid records in the active batch."""
        validation = self._judged(months)
        # Small enough to broadcast: one batch per month.
        active_batches = (
            validation.in_force()
            .withColumnRenamed("batch_id", "doc_id")
            .select(*self.feed.batch, "valid_rows")
        )
        records = validation.lines.join(
            F.broadcast(active_batches), list(self.feed.batch), "left"
        )
        return records.select(
            *validation.lines.columns,
            F.expr("valid AND valid_rows IS NOT NULL AS published"),
        )

    def _judged(self, months: Collection[date] | None) -> ValidationResult:
        doc_metrics = (
            self._documents().read(months).withColumn("batch_id", F.col("doc_id"))
        )
        return ValidationResult(
            self.feed,
            self._records().read(months),
            merge_batch_metrics(doc_metrics, self.feed, self.limits),
        )

    def _records(self) -> ParquetTable:
        return self.lake.table(
            f"bronze/records/source={self.feed.name}", RECORDS_SCHEMA
        )

    def _documents(self) -> ParquetTable:
        return self.lake.table(
            f"bronze/record_counts/source={self.feed.name}", DOCUMENTS_SCHEMA
        )
