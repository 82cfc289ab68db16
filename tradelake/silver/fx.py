"""Validate exchange-rate responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import with_columns_no_pushdown
from tradelake.functions.numbers import parse_decimal_point_number
from tradelake.functions.payloads import as_number, as_string, to_display_string
from tradelake.silver.lines import (
    LINEAGE_COLUMNS,
    RAW_RECORD_COLUMNS,
    fault,
    first_failing_field,
)
from tradelake.sources.responses import extract_record_chunks, explode_records

# Maps a quote's JSON keys to output columns, in validation order.
KEY_TO_COLUMN = {
    "dataHoraCotacao": "quote_date",
    "cotacaoCompra": "buy",
    "cotacaoVenda": "sell",
}

# Operation and subject labels written to quarantine for a rejected quote.
OPERATION = "Cambio Mensal"
SUBJECT = "Dolar/PTAX"


def quote_date(timestamp: Column) -> Column:
    """Parse the date from text like '2025-03-04 13:07:15.330'; null if the part before the first space is not a valid date."""
    return F.regexp_extract(
        timestamp, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: |\z)", 1
    ).try_cast("date")


def check(documents: DataFrame) -> DataFrame:
    """Validate exchange-rate responses. Every item is a parse attempt, and dates outside the month are valid."""
    return check_with_text(documents).drop(*RAW_RECORD_COLUMNS)


def check_with_text(documents: DataFrame) -> DataFrame:
    """Validate exchange-rate responses, keeping each quote's position and raw JSON."""
    quote = F.col("record")
    error_field = F.col("error_field")
    parsed_columns = {
        "row_no": F.col("record_no"),
        "quote_date": quote_date(as_string(quote["dataHoraCotacao"])),
        "buy": as_number(quote["cotacaoCompra"], parse_decimal_point_number),
        "sell": as_number(quote["cotacaoVenda"], parse_decimal_point_number),
    }
    parsed = with_columns_no_pushdown(
        explode_records(extract_record_chunks(documents, "fx"), "fx"), parsed_columns
    )
    failing_field = first_failing_field(
        {key: F.col(name).isNull() for key, name in KEY_TO_COLUMN.items()}
    )
    message_suffix = F.when(
        F.col("quote_date").isNull(), " must start with a date"
    ).otherwise(" must be a number")
    error_details = fault(
        field=error_field,
        raw_value=to_display_string(F.try_element_at(quote, error_field)),
        raw_json=F.col("record_json"),
        message=F.concat(error_field, message_suffix),
        operation=F.lit(OPERATION),
        subject=F.lit(SUBJECT),
    )
    return parsed.withColumn(
        "error_field", F.when(F.col("row_no").isNotNull(), failing_field)
    ).select(
        *LINEAGE_COLUMNS,
        *RAW_RECORD_COLUMNS,
        "row_no",
        *KEY_TO_COLUMN.values(),
        error_field,
        F.when(error_field.isNotNull(), error_details).alias("fault"),
    )
