"""Time-zone-independent helpers for monthly periods: parsing, formatting, arithmetic and publication lag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.vocabulary import MONTH_ABBREVIATIONS

MONTH_PATTERN = "|".join(MONTH_ABBREVIATIONS)

# The sources publish the previous month's data by the end of this day of the month.
PUBLICATION_DAY = 15


def month_index(period: Column | str) -> Column:
    """Return the number of months since year zero, so differences and range frames count calendar months."""
    return F.year(period) * 12 + F.month(period)


def parse_month_abbreviation(abbreviation: Column) -> Column:
    """Map 'jan' through 'dez' to 1 through 12, and anything else to null."""
    return F.nullifzero(
        F.find_in_set(abbreviation, F.lit(",".join(MONTH_ABBREVIATIONS)))
    )


def month_abbreviation(period: Column | str) -> Column:
    """Return the Portuguese month abbreviation, 'jan' through 'dez'."""
    return F.element_at(F.lit(list(MONTH_ABBREVIATIONS)), F.month(period))


def parse_period(year: Column, abbreviation: Column) -> Column:
    """Return the first day of the month for a year and month abbreviation, or null if either is invalid."""
    return F.make_date(
        year.try_cast("smallint"), parse_month_abbreviation(abbreviation), F.lit(1)
    )


def period_from_file_name(name: Column, followed_by: str = "[_.]") -> Column:
    """Parse the first period in a file name that is formatted like '_2025_mai' and precedes the regex `followed_by`."""
    pattern = rf"_([0-9]{{4}})_({MONTH_PATTERN}){followed_by}"
    return parse_period(
        F.regexp_extract(name, pattern, 1), F.regexp_extract(name, pattern, 2)
    )


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of the months from `start` to `end` inclusive, or null if the range is reversed."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))


def crop_year(period: Column | str) -> Column:
    """Return the starting year of the crop year (July to June) that contains `period`."""
    return F.year(F.add_months(period, -6))


def target_period(moment: Column) -> Column:
    """Return the latest month that the sources have published as of `moment`."""
    return F.add_months(
        F.trunc(F.date_sub(moment.cast("date"), PUBLICATION_DAY), "month"), -1
    )


def request_window(period: Column | str) -> dict[str, Column]:
    """Return a month's start date, end date and key, formatted for requests to the source APIs."""
    return {
        "request_from": F.date_format(period, "MM-dd-yyyy"),
        "request_to": F.date_format(F.last_day(period), "MM-dd-yyyy"),
        "month_key": F.date_format(period, "yyyy-MM"),
    }


def month_change_label(period: Column) -> Column:
    """Build a month-over-month label, such as 'Abr/26 → Mai/26'."""
    month_names = F.lit([name.capitalize() for name in MONTH_ABBREVIATIONS])
    labels = [
        F.concat(F.element_at(month_names, F.month(month)), F.date_format(month, "/yy"))
        for month in (F.add_months(period, -1), period)
    ]
    return F.concat_ws(" → ", *labels)


def shift_month(base_date: date, months: int) -> date:
    """Shift `base_date` by `months` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def target_month(run_date: date) -> date:
    """Return the latest published month as of a job's run date. Driver-side equivalent of `target_period`."""
    return shift_month(run_date, -1 if run_date.day > PUBLICATION_DAY else -2)


def month_range(start: date, end: date) -> list[date]:
    """List the months from `start` to `end` inclusive. The list is empty if the range is reversed."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(num_months)]
