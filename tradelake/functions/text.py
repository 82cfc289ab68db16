"""Unicode-aware text cleaning. Spark's `trim` only removes the ASCII space character."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze(text: Column) -> Column:
    """Collapse each run of whitespace, including line breaks, into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _build_label_pattern(labels: Sequence[str], ignore_case: bool) -> str:
    return rf"(?{'iU' if ignore_case else 'U'})\A\s*+({'|'.join(map(re.escape, labels))})\s*+\z"


def matches_label(text: Column, *labels: str, ignore_case: bool = True) -> Column:
    """Check whether `text` matches one of `labels`, ignoring leading and trailing whitespace."""
    return text.rlike(_build_label_pattern(labels, ignore_case))


def extract_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the trimmed `text` if it matches one of `labels` case-insensitively, otherwise null."""
    return F.get(
        F.regexp_extract_all(
            text, F.lit(_build_label_pattern(labels, ignore_case=True))
        ),
        0,
    )


def mentions(text: Column, phrase: str) -> Column:
    """Check whether `text` contains `phrase`, ignoring case and allowing any whitespace between words."""
    return text.rlike("(?iU)" + r"\s+".join(map(re.escape, phrase.split())))


def is_uppercase(text: Column) -> Column:
    """Check whether `text` has at least one uppercase letter and no lowercase letters."""
    return text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}")


def percent_label(caption: Column, share: Column) -> Column:
    """Build a two-line tile label with `caption` above an integer percentage. A null share is shown as 0%."""
    percent = (F.coalesce(share, F.lit(0.0)) * 100).cast("decimal(38,0)")
    return F.concat(caption, F.lit("\n"), percent.cast("string"), F.lit("%"))
