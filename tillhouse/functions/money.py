"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts as `MONEY`. Return null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null on division by zero."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(current_col: str, previous_col: str) -> Column:
    """Return the percent change, or null if the previous value is zero.

    The result is rounded half away from zero to two decimal places. Decimal division already
    rounds, and double rounding can be off by 0.01. Adding half a unit and subtracting the
    remainder first makes the division exact.
    """
    change = F.col(current_col) - F.col(previous_col)
    base = F.abs(previous_col)
    dividend = F.abs(change) * 20000 + base
    divisor = base * 2
    percent = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * 100)
    is_negative = (change < 0) != (F.col(previous_col) < 0)
    return F.when(is_negative, -percent).otherwise(percent).cast("decimal(28,2)")
