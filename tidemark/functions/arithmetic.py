"""Arithmetic that behaves the same with and without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGIT_BLOCK = 10**18


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0.0 when the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return number - F.pmod(number, F.lit(step))


def is_finite(number: Column | str) -> Column:
    """Return whether a double is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def fraction_sort_key(numerator: Column, denominator: Column) -> list[Column]:
    """Return a three-integer sort key that orders non-negative fractions exactly, even if they are equal as doubles.

    The key holds the integer part and the first 36 decimal places, enough to distinguish any two fractions whose
    denominators are below 10**18.
    """
    sort_key = []
    remainder = numerator.cast("decimal(38,0)")
    for _ in range(3):
        sort_key.append(F.call_function("div", remainder, denominator))
        remainder = (remainder % denominator).cast("decimal(18,0)") * F.lit(
            _DIGIT_BLOCK
        ).cast("decimal(19,0)")
    return sort_key
