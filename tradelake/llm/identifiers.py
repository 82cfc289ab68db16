"""Detect validated PII and candidate identifiers within a single text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code point offsets, with `end` exclusive. `kind` is None for an unvalidated candidate."""

    start: int
    end: int
    kind: str | None


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Pattern and validator for each kind of PII. The lookbehinds do not affect the matches; they prevent a long
# run of letters or digits from being rescanned at every position.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
KINDS = tuple(_RULES)

# Common identifier formats: handles and email addresses (including obfuscated ones), long numbers, alphanumeric codes.
_CANDIDATE_PATTERN = regex.compile(
    r"""(?<![\w.%+-])(?:
        [\w.%+-]*+ (?:@|[ ]?[\[(]at[\])][ ]?) [\w-]++ (?:(?:\.|[ ]?[\[(]dot[\])][ ]?)[\w-]++)*+
      | \+?\(?[0-9] (?:\)?[ ./-]?\(?[0-9]){6,}+ (?![\w-])
      | (?=[\w-]*?[0-9]) (?=[\w-]*?\p{L}) [\w-]{6,}+
    )""",
    regex.VERBOSE,
)
_PREFILTER_PATTERN = regex.compile(r"[0-9@\[(]")


def find_validated_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start, then KINDS order."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans = [
        Span(*match.span(), kind)
        for kind, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, validated_spans: list[Span]) -> list[Span]:
    """Return spans that look like identifiers and do not overlap any of the `validated_spans`."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    starts = [span.start for span in validated_spans]
    max_ends = [0, *accumulate((span.end for span in validated_spans), max)]
    candidates = (
        Span(*match.span(), None) for match in _CANDIDATE_PATTERN.finditer(text)
    )
    return [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
