"""Parse numbers from untrusted text. Anything other than a finite decimal number becomes null."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.text import matches_label

# Restrict the character set so the cast only accepts decimal numbers, not '1d', 'NaN' or hexadecimal literals.
_NUMERAL_PATTERN = r"(?U)\A\s*+([0-9.,eE+-]++)\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Return `number`, or null if it is infinite or NaN."""
    # Modulo infinity preserves finite values and maps the rest to NaN, while evaluating `number` only once.
    return F.nanvl(number % math.inf, F.lit(None))


def _extract_numeral(text: Column) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(_NUMERAL_PATTERN)), 0)


def parse_decimal_point_number(text: Column) -> Column:
    """Parse a number with a decimal point and no thousands separator, such as ' 5.1234 '."""
    return finite_or_null(_extract_numeral(text).try_cast("double"))


def parse_brazilian_number(text: Column, zero_tokens: Sequence[str] = ()) -> Column:
    """A number written as '1.450.320,55'. Every dot groups thousands, so '12.5' is 125.

    `zero_tokens` are the placeholders that the source prints in place of zero.
    """
    without_separators = F.replace(_extract_numeral(text), F.lit("."))
    number = finite_or_null(
        F.replace(without_separators, F.lit(","), F.lit(".")).try_cast("double")
    )
    if not zero_tokens:
        return number
    return F.coalesce(
        number, F.when(matches_label(text, *zero_tokens, ignore_case=False), 0.0)
    )
