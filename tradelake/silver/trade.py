"""Validate customs responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import with_columns_no_pushdown
from tradelake.functions.numbers import parse_brazilian_number
from tradelake.functions.payloads import (
    as_number,
    as_string,
    is_missing,
    to_display_string,
)
from tradelake.silver.lines import (
    LINEAGE_COLUMNS,
    RAW_RECORD_COLUMNS,
    attempts,
    fault,
    first_failing_field,
)
from tradelake.sources.responses import extract_record_chunks, explode_records

# Mapping of record keys to output columns, in validation order.
REQUIRED_KEYS = {"country": "country", "metricFOB": "fob_usd", "metricKG": "weight_kg"}
CODE_KEYS = {"coNcm": "concm", "ncm": "ncm", "co_ncm": "co_ncm"}

# Placeholders the source uses for a zero metric.
ZERO_TOKENS = ("", "-", "None")

# Subject recorded in quarantine for rejected customs records.
SUBJECT = "Balança Comercial"

# Temporary columns that hold each key's raw JSON value during validation.
_RAW_COLUMNS = {key: f"raw_{name}" for key, name in (REQUIRED_KEYS | CODE_KEYS).items()}


def records(documents: DataFrame) -> DataFrame:
    """Explode pages into one row per `record`, with its `flow` and a 1-based `row_no` (exports first, then imports).

    Items that are not JSON objects are skipped. A page without records produces one row with a null `row_no`.
    """
    position_columns = F.col("record_no").alias("row_no"), F.col("part").alias("flow")
    return explode_records(extract_record_chunks(documents, "trade"), "trade").select(
        *LINEAGE_COLUMNS, *position_columns, *RAW_RECORD_COLUMNS, "record"
    )


def validate_records(df: DataFrame) -> DataFrame:
    """Replace `record` with typed columns and a `fault` struct. Expects the raw JSON in `record_json`.

    `uncoded` flags records with neither coNcm nor co_ncm. This is a warning, not a validation error.
    """
    # Three projections keep each generated method small enough for the JVM to compile, which halves the cost.
    extracted = with_columns_no_pushdown(
        df, {name: F.col("record")[key] for key, name in _RAW_COLUMNS.items()}
    )
    typed = with_columns_no_pushdown(extracted, _typed_columns())
    validated = with_columns_no_pushdown(
        typed,
        {
            "error_field": _first_failing_key(),
            "uncoded": _is_code_missing("coNcm") & _is_code_missing("co_ncm"),
        },
    )
    is_rejected = F.col("error_field").isNotNull()
    return (
        validated.withColumn("record", F.when(is_rejected, F.col("record")))
        .withColumn("fault", F.when(is_rejected, _error_details()))
        .drop("record", *_RAW_COLUMNS.values())
    )


def check_with_text(documents: DataFrame) -> DataFrame:
    """Validate customs pages, keeping each record's position and raw JSON."""
    return validate_records(records(documents))


def check(documents: DataFrame) -> DataFrame:
    """Validate customs pages and drop the raw record columns."""
    return check_with_text(documents).drop(*RAW_RECORD_COLUMNS)


def count_missing_product_codes(lines: DataFrame) -> DataFrame:
    """Count records without a product code per fetch and flow. A spike indicates that the source renamed the key."""
    return (
        attempts(lines)
        .groupBy("period", "fetched_at", "flow")
        .agg(F.count("*").alias("records"), F.count_if("uncoded").alias("uncoded"))
        .withColumn("uncoded_share", F.col("uncoded") / F.col("records"))
    )


def _typed_columns() -> dict[str, Column]:
    return {
        name: (_parse_metric if key.startswith("metric") else as_string)(
            F.col(_RAW_COLUMNS[key])
        )
        for key, name in (REQUIRED_KEYS | CODE_KEYS).items()
    }


def _parse_metric(value: Column) -> Column:
    """Parse a metric. A JSON null becomes zero, while a missing key stays null and fails validation."""
    number = as_number(value, partial(parse_brazilian_number, zero_tokens=ZERO_TOKENS))
    return F.when(F.is_variant_null(value), 0.0).otherwise(number)


def _first_failing_key() -> Column:
    failures = {key: F.col(name).isNull() for key, name in REQUIRED_KEYS.items()}
    failures |= {
        key: F.col(name).isNull() & ~is_missing(F.col(_RAW_COLUMNS[key]))
        for key, name in CODE_KEYS.items()
    }
    return F.when(F.col("row_no").isNotNull(), first_failing_field(failures))


def _is_code_missing(code_key: str) -> Column:
    return is_missing(F.col(_RAW_COLUMNS[code_key])) | F.col(
        CODE_KEYS[code_key]
    ).eqNullSafe("")


def _error_details() -> Column:
    field = F.col("error_field")
    record = F.col("record")
    return fault(
        field=field,
        raw_value=to_display_string(F.try_element_at(record, field)),
        raw_json=F.col("record_json"),
        message=F.concat(
            field,
            F.when(field.startswith("metric"), " must be a number").otherwise(
                " must be a string"
            ),
        ),
        operation=F.col("flow"),
        subject=F.lit(SUBJECT),
    )
