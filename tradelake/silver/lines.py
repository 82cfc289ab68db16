"""Columns and helpers shared by the validated lines of all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that every line inherits from its document.
LINEAGE_COLUMNS = ("doc_id", "period", "fetched_at", "file_name", "readable")

# A record's position in its document and its raw JSON. Only the record store retains these for valid records too.
RAW_RECORD_COLUMNS = ("part", "item_no", "record_json")

# Quarantine categories: non-numeric port tonnage, and all other errors.
NUMERIC_ERROR = "erro_tipagem_numerica"
GENERIC_ERROR = "erro_generico"


def fault(
    *,
    field: Column,
    raw_value: Column,
    raw_json: Column,
    message: Column,
    operation: Column,
    subject: Column,
    category: str = GENERIC_ERROR,
    page_no: Column | None = None,
) -> Column:
    """Build the struct of error details written to quarantine for a rejected line."""
    return F.struct(
        operation.alias("operation"),
        F.lit(page_no).cast("int").alias("page_no"),
        field.alias("field"),
        raw_value.alias("raw_value"),
        F.lit(category).alias("category"),
        subject.alias("subject"),
        raw_json.alias("raw_json"),
        message.alias("message"),
    )


def first_failing_field(failure_conditions: dict[str, Column]) -> Column:
    """Return the name of the first field whose failure condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, field) for field, condition in failure_conditions.items())
    )


def attempts(lines: DataFrame) -> DataFrame:
    return lines.filter("row_no IS NOT NULL")


def filter_valid_rows(lines: DataFrame) -> DataFrame:
    return lines.filter("row_no IS NOT NULL AND fault IS NULL")
