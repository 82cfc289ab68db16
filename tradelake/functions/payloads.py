"""Column functions for loosely typed JSON payloads.

Validation must distinguish a missing key from null, and "12" from 12. Values are therefore kept as variants
until validated, and a record is a map from key to variant: a missing key is SQL null, but JSON null is not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.numbers import finite_or_null

RECORD_TYPE = "map<string,variant>"

# A variant is limited to 128 MiB, including its header.
MAX_VALUE_BYTES = 2**27 - 64

_TEXT_BEFORE_BARE_NAN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def nan_to_null(body: Column) -> Column:
    """Replace the unquoted NaN tokens that spreadsheet exporters write with null, leaving JSON strings unchanged."""
    return F.regexp_replace(body, _TEXT_BEFORE_BARE_NAN, "$1null")


def parse_record(text: Column, members: Column) -> Column:
    """Parse a JSON object into a record, or return null for any other JSON value.

    If `members` is not null, the record is parsed from the raw JSON of each member instead of from `text`.

    A member that exceeds the variant limits (too large, or nested over 1,000 levels deep) is replaced with an empty
    array or object. This fails every validation check, so the record is rejected only if that field is validated.
    """

    def parse_value(_: Column, value: Column) -> Column:
        array_json = F.when(
            F.octet_length(value) <= MAX_VALUE_BYTES,
            F.concat(F.lit("["), value, F.lit("]")),
        )
        parsed = F.from_json(
            array_json, "array<variant>", {"maxStringLen": str(MAX_VALUE_BYTES)}
        )
        return F.coalesce(
            F.get(parsed, 0),
            F.parse_json(F.when(value.startswith("["), "[]").otherwise("{}")),
        )

    record_from_text = F.from_json(
        F.when(members.isNull() & text.startswith("{"), text), RECORD_TYPE
    )
    return F.coalesce(record_from_text, F.transform_values(members, parse_value))


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object', or SQL null if the value is absent."""
    type_names = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', "
        "'VOI', 'null', 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')"
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3))


def is_missing(value: Column) -> Column:
    """Check whether a value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column, parser: Callable[[Column], Column]) -> Column:
    """Cast a JSON number to double or parse a JSON string with `parser`. Return null for any other type."""
    variant_type = F.schema_of_variant(value)
    return F.when(variant_type == "STRING", parser(value.cast("string"))).when(
        variant_type != "BOOLEAN", finite_or_null(value.try_cast("double"))
    )


def _is_whole_decimal(value: Column) -> Column:
    """Check whether a number was written like 12.0, which a variant would render as the integer 12."""
    return (
        F.schema_of_variant(value).like("DECIMAL(%,0)")
        & value.try_cast("bigint").isNotNull()
    )


def to_display_string(value: Column) -> Column:
    """Format a value for display: strings unchanged, other types as JSON, and null if JSON null or absent."""
    return F.concat(
        value.cast("string"), F.when(_is_whole_decimal(value), ".0").otherwise("")
    )
