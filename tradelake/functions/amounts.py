"""Deterministic arithmetic on monetary amounts and tonnage, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_scaled(value: Column | str, places: int) -> Column:
    """Scale by a power of ten, round half to even and scale back.

    This is the standard rounding rule for the lake. Spark's `round` and `bround` operate on the decimal
    representation instead, so their results can differ by a cent.
    """
    scale = 10.0**places
    return F.rint(_to_column(value) * scale) / scale


def exact_sum(amount: Column | str, places: int = 2) -> Column:
    """Return an exact, order-independent sum of amounts with up to `places` decimal places.

    Whole units (cents by default) are summed without error within the exact integer range of a double.
    Fractional remainders are summed separately so that they are not lost. Unlike a decimal sum, this uses
    only primitive types and cannot overflow.
    """
    scale = 10.0**places
    amount = _to_column(amount)
    units = F.rint(amount * scale)
    return F.sum(units) / scale + F.sum(amount - units / scale)


def exact_sum_sql(amount: str, places: int = 2) -> str:
    """Return the SQL expression equivalent to `exact_sum`, for use in catalog views."""
    units = f"rint({amount} * 1e{places})"
    return f"(sum({units}) / 1e{places} + sum({amount} - {units} / 1e{places}))"


def sum_to_cents(amount: Column | str) -> Column:
    """Return the sum rounded to two decimal places, so it is safe to rank or compare with zero."""
    return round_scaled(exact_sum(amount), 2)


def net(credit: Column, debit: Column) -> Column:
    """Return `credit - debit` rounded to cents. A null operand counts as zero; if both are null, return null."""
    return round_scaled(F.coalesce(credit - debit, credit, -debit), 2)


def safe_divide(
    dividend: Column | str, divisor: Column | str, default: float | None = None
) -> Column:
    """Return the quotient, or `default` if the divisor is zero or null."""
    return F.when(_to_column(divisor) != 0, F.try_divide(dividend, divisor)).otherwise(
        default
    )


def divide_by_positive(
    dividend: Column | str, divisor: Column | str, default: float | None = None
) -> Column:
    """Return the quotient if the divisor is positive, otherwise `default`."""
    return F.when(_to_column(divisor) > 0, F.try_divide(dividend, divisor)).otherwise(
        default
    )


def relative_change(
    current: Column | str, prior: Column | str, *, signed_base: bool = False
) -> Column:
    """Return the change as a fraction of `prior`, or null if `prior` is zero or null.

    A null `current` counts as zero. Unless `signed_base` is set, the denominator is the absolute value of
    `prior`, so a shrinking deficit is a positive change.
    """
    prior = _to_column(prior)
    return F.try_divide(
        F.coalesce(current, F.lit(0.0)) - prior, prior if signed_base else F.abs(prior)
    )
