"""Validate converted crop survey workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import with_columns_no_pushdown
from tradelake.functions.numbers import parse_brazilian_number
from tradelake.functions.payloads import as_number, is_missing, to_display_string
from tradelake.functions.periods import crop_year
from tradelake.functions.text import extract_label
from tradelake.silver.lines import LINEAGE_COLUMNS, RAW_RECORD_COLUMNS, fault
from tradelake.sources.responses import extract_record_chunks, explode_records
from tradelake.vocabulary import STATE_CODES

# Known sheet names for each surveyed crop, most specific first.
SHEET_ALIASES = {
    "Soja em Grãos": ("Soja",),
    "Milho": ("Milho Total", "Milho"),
    "Trigo": ("Trigo", "Trigo Total", "Trigo {crop_year}", "Trigo {year}"),
    "Arroz": ("Arroz Total", "Arroz"),
    "Feijão": ("Feijão Total", "Feijão"),
}

# The sheets have no header in their first row, so columns are identified by position.
STATE_KEY = "Unnamed: 0"
PRODUCTION_KEY = "Unnamed: 8"

# Cell values that mean zero production.
ZERO_TOKENS = ("", "-", "None", "nan", "NaN")

# Field and operation labels written to quarantine for a rejected state row.
ERROR_FIELD = "producao_mil_t"
OPERATION = "Filtro Geográfico"


def select_crop_sheets(documents: DataFrame) -> DataFrame:
    """Return the matching sheet, if any, for each crop in each workbook, regardless of its content.

    Uses the crop's first alias found among the sheets, falling back to the first sheet named like 'ARROZ 2024'.
    """
    selections = (
        _with_sheet_selections(documents)
        .filter("before = 0")
        .select("doc_id", "period", F.inline_outer("choices"))
    )
    return selections.filter("sheet IS NOT NULL").select(
        "doc_id", "crop", "period", "sheet", "by_alias"
    )


def check(documents: DataFrame) -> DataFrame:
    """Validate workbooks. Each state row in a selected sheet is a parse attempt; titles and subtotals are not."""
    return validate_with_raw_json(documents).drop(*RAW_RECORD_COLUMNS)


def validate_with_raw_json(documents: DataFrame) -> DataFrame:
    """Validate workbooks, keeping each record's position and raw JSON."""
    crop_no = F.nullif(F.array_position("choices.sheet", F.col("part")), F.lit(0)).cast(
        "int"
    )
    sheet_columns = {
        "crop_no": crop_no,
        "crop": F.try_element_at("choices.crop", crop_no),
        "items": F.when(crop_no.isNotNull(), F.col("items")),
        "crops_without_sheet": F.filter(
            "choices", lambda selection: selection["sheet"].isNull()
        )["crop"],
    }
    rows = explode_records(
        _with_sheet_selections(documents).withColumns(sheet_columns), "crop"
    )
    record = F.col("record")
    cell = record[PRODUCTION_KEY]
    production = as_number(cell, lambda text: parse_brazilian_number(text, ZERO_TOKENS))
    error_details = fault(
        field=F.lit(ERROR_FIELD),
        raw_value=to_display_string(cell),
        raw_json=F.col("record_json"),
        message=F.lit("production must be a number"),
        operation=F.lit(OPERATION),
        subject=F.col("crop"),
    )
    parsed_columns = {
        "state": F.upper(extract_label(record[STATE_KEY].cast("string"), STATE_CODES)),
        "production_kt": F.when(is_missing(cell), 0.0).otherwise(production),
    }
    is_attempt = F.col("state").isNotNull()
    validated = with_columns_no_pushdown(rows, parsed_columns)
    validated = validated.withColumn(
        "fault", F.when(is_attempt & F.col("production_kt").isNull(), error_details)
    )
    position = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(~is_attempt, "crop_no", "item_no")
    )
    # Keep one placeholder line for a workbook with no parse attempts.
    lines = validated.withColumn("place", position).filter(
        is_attempt | (F.col("place") == 1)
    )
    row_no = F.when(is_attempt, F.col("place")).alias("row_no")
    return lines.select(
        *LINEAGE_COLUMNS,
        *RAW_RECORD_COLUMNS,
        "crops_without_sheet",
        row_no,
        "crop",
        *parsed_columns,
        "fault",
    )


def crops_without_sheet(lines: DataFrame) -> DataFrame:
    """Return the crops with no matching sheet in a readable workbook, which usually indicates a missing alias."""
    workbooks = lines.filter("readable AND coalesce(row_no, 1) = 1")
    return workbooks.select(
        "doc_id", "period", F.explode("crops_without_sheet").alias("crop")
    )


def _with_sheet_selections(documents: DataFrame) -> DataFrame:
    """Return workbook record chunks with a `choices` array: one entry per crop, with a null `sheet` if none matches."""

    def substitute_years(alias: Column) -> Column:
        with_crop_year = F.replace(
            alias, F.lit("{crop_year}"), crop_year("period").cast("string")
        )
        return F.replace(
            with_crop_year, F.lit("{year}"), F.year("period").cast("string")
        )

    def select_sheet(crop: Column, aliases: Column) -> Column:
        alias_match = F.get(
            F.array_intersect(F.transform(aliases, substitute_years), "parts"), 0
        )
        sheet_pattern = F.concat(F.lit(r"(?iU)\A"), crop, F.lit(r"\s+[0-9]{4}\z"))
        pattern_match = F.get(
            F.filter("parts", lambda name: F.regexp_like(name, sheet_pattern)), 0
        )
        sheet = F.coalesce(alias_match, pattern_match)
        return F.struct(
            crop.alias("crop"),
            sheet.alias("sheet"),
            alias_match.isNotNull().alias("by_alias"),
        )

    crops = F.lit(list(SHEET_ALIASES))
    aliases = F.lit([list(names) for names in SHEET_ALIASES.values()])
    return with_columns_no_pushdown(
        extract_record_chunks(documents, "crop"),
        {"choices": F.zip_with(crops, aliases, select_sheet)},
    )
