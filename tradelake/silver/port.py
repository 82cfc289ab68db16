"""Validate parsed port reports: locate the monthly cargo movement table and extract its tonnages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.amounts import divide_by_positive, exact_sum, round_scaled
from tradelake.functions.numbers import parse_brazilian_number
from tradelake.functions.text import is_uppercase, mentions, matches_label, squeeze
from tradelake.silver.lines import NUMERIC_ERROR, fault
from tradelake.vocabulary import PORT_EXPORT, PORT_IMPORT

# Title of the page containing the monthly table, and the keyword that identifies the year-to-date version.
PAGE_TITLE = "MOVIMENTO GERAL NO PORTO DE"
YEAR_TO_DATE = "ACUMULADO"

# Header of the import and export columns, the grand total label, and row labels that are not commodities.
TOTAL_HEADING = "TOTAL"
GRAND_TOTAL = "TOTAL GERAL"
SUMMARY_LABELS = (GRAND_TOTAL, "Soma", "Outros")

# Placeholders the reports use when a commodity has no volume in a given direction.
ZERO_TOKENS = ("", "-", "None")

# Field name recorded in quarantine for a rejected tonnage.
ERROR_FIELD = "volume_toneladas"

# Tonnages are compared at gram precision.
DECIMAL_PLACES = 6

_REPORT_COLUMNS = ("doc_id", "port_id", "period", "fetched_at", "file_name")
_TABLE_KEY = ("doc_id", "page_no", "table_no")


def locate_movement_tables(reports: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each report's movement table location and import/export column indexes, or nulls if not found.

    Layouts change, so tables are matched by content rather than position. Selects the first table on a page with
    the monthly title that has a grand total and a row with two TOTAL headers, which identify the columns.
    """
    cells = F.col("cells")
    header_indexes = F.array_compact(
        F.transform(
            cells, lambda cell, index: F.when(matches_label(cell, TOTAL_HEADING), index)
        )
    )
    total_rows = grid.filter(mentions(F.array_join(cells, " "), TOTAL_HEADING)).select(
        *_TABLE_KEY,
        "row_no",
        header_indexes.alias("headings"),
        (
            matches_label(F.get(cells, 0), GRAND_TOTAL)
            | matches_label(F.get(cells, 1), GRAND_TOTAL)
        ).alias("is_total"),
    )
    header_row = F.when(F.array_size("headings") >= 2, F.col("row_no"))
    candidates = (
        total_rows.groupBy(*_TABLE_KEY)
        .agg(
            F.bool_or("is_total").alias("has_total"),
            F.min_by(F.get("headings", 0), header_row).alias("import_col"),
            F.min_by(F.get("headings", 1), header_row).alias("export_col"),
        )
        .filter("has_total AND export_col IS NOT NULL")
    )
    is_monthly = F.transform(
        "page_texts",
        lambda text: mentions(text, PAGE_TITLE) & ~mentions(text, YEAR_TO_DATE),
    )
    location = F.struct("page_no", "table_no", "import_col", "export_col")
    return (
        reports.select(*_REPORT_COLUMNS, is_monthly.alias("is_monthly"))
        .join(candidates, "doc_id", "left")
        .groupBy(*_REPORT_COLUMNS)
        .agg(
            F.min(F.when(F.get("is_monthly", F.col("page_no") - 1), location)).alias(
                "place"
            )
        )
        .select(*_REPORT_COLUMNS, "place.*")
    )


def check(reports: DataFrame, grid: DataFrame) -> DataFrame:
    """Validate port reports, returning a data row for each commodity and direction with reported volume.

    Grand totals are returned as metadata rows that carry `declared` and do not count as validation attempts.
    Each report also gets a metadata row with a null `readable`; only rows from a located table set that flag.
    """
    cells = F.col("cells")
    label = F.coalesce(
        F.nullif(squeeze(F.get(cells, 1)), F.lit("")), squeeze(F.get(cells, 0))
    )
    # Both sides grow with the number of ports. Without the hint, Spark would broadcast a highly compressible grid.
    table_rows = (
        grid.join(locate_movement_tables(reports, grid).hint("merge"), list(_TABLE_KEY))
        .filter(F.array_size(cells) > F.col("export_col"))
        .withColumns(
            {
                "commodity": label,
                "imported": F.get(cells, "import_col"),
                "exported": F.get(cells, "export_col"),
            }
        )
    )
    commodity = F.col("commodity")
    cell = F.col("cell")
    # Uppercase labels are headers or cargo groups, whose tonnages are subtotals.
    is_commodity = (
        (commodity != "")
        & ~is_uppercase(commodity)
        & ~matches_label(commodity, *SUMMARY_LABELS)
    )
    cells_by_direction = F.create_map(
        F.lit(PORT_IMPORT), "imported", F.lit(PORT_EXPORT), "exported"
    )
    declared_total = F.when(
        matches_label(commodity, GRAND_TOTAL),
        _tonnes(F.col("imported")) + _tonnes(F.col("exported")),
    )
    is_data_row = F.col("direction").isNotNull()
    error_details = fault(
        field=F.lit(ERROR_FIELD),
        raw_value=cell,
        raw_json=F.to_json(cells),
        message=F.lit("tonnage must be a number"),
        operation=F.col("direction"),
        subject=commodity,
        category=NUMERIC_ERROR,
        page_no=F.col("page_no"),
    )
    validated = (
        table_rows.withColumn("declared", declared_total)
        .select(
            "*",
            F.explode_outer(F.when(is_commodity, cells_by_direction)).alias(
                "direction", "cell"
            ),
        )
        .filter(_is_empty(cell) | ~matches_label(cell, *ZERO_TOKENS, ignore_case=False))
        .withColumn("tonnes", F.when(is_data_row, _tonnes(cell)))
        .select(
            *_REPORT_COLUMNS,
            F.lit(True).alias("readable"),
            F.when(is_data_row, F.col("row_no")).alias("row_no"),
            "direction",
            "page_no",
            "commodity",
            "tonnes",
            F.when(is_data_row & F.col("tonnes").isNull(), error_details).alias(
                "fault"
            ),
            "declared",
            F.when(F.col("declared").isNotNull(), F.col("row_no")).alias(
                "declared_row"
            ),
        )
    )
    return validated.unionByName(
        reports.select(*_REPORT_COLUMNS), allowMissingColumns=True
    )


def coverage(max_gap_pct: float) -> dict[str, Column]:
    """Return aggregate expressions that reconcile a report's valid tonnage with its last parseable grand total.

    The tolerance applies to both overcounts and undercounts. A report without a positive total fails the check.
    """
    declared_tonnes = F.coalesce(
        round_scaled(F.max_by("declared", "declared_row"), DECIMAL_PLACES), F.lit(0.0)
    )
    valid_tonnes = F.coalesce(exact_sum("tonnes", DECIMAL_PLACES), F.lit(0.0))
    # Compare whole grams to avoid floating-point error, so a gap exactly at the threshold passes.
    declared_grams, valid_grams = (
        F.rint(tonnes * 10.0**DECIMAL_PLACES)
        for tonnes in (declared_tonnes, valid_tonnes)
    )
    gap_pct = divide_by_positive(
        100 * F.abs(declared_grams - valid_grams), declared_grams
    )
    is_covered = F.coalesce(gap_pct <= max_gap_pct, F.lit(False))
    return {
        "declared_tonnes": declared_tonnes,
        "valid_tonnes": valid_tonnes,
        "gap_pct": gap_pct,
        "covered": is_covered,
    }


def _is_empty(cell: Column) -> Column:
    return cell.isNull() | (cell == "")


def _tonnes(cell: Column) -> Column:
    """Parse a tonnage. A null or empty cell is zero; a dash or whitespace-only cell is null."""
    return F.when(_is_empty(cell), 0.0).otherwise(parse_brazilian_number(cell))
