"""Exact money and ratio arithmetic.

Amounts are stored as doubles holding two-decimal values. Summing the doubles drifts, so sums
are taken over whole cents as 64-bit integers and turned back into a double at the end, and
ratios are rounded half-up with integer arithmetic rather than after a floating division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column, scale: int = 2) -> Column:
    """The whole number of cents a two-decimal double holds; null for null, NaN or infinity."""
    factor = 10**scale
    return (amount.try_cast(f"decimal(20,{scale})") * F.lit(factor)).cast("bigint")


def cents_to_amount(cents: Column, scale: int = 2) -> Column:
    """Whole cents back to a double amount (the nearest double to the exact decimal)."""
    return cents.cast("double") / F.lit(float(10**scale))


def exact_sum(amount: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of two-decimal amounts, as a double."""
    return cents_to_amount(F.sum(to_cents(amount, scale)), scale)


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", a, b)


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals, exactly.

    Both arguments are integers; the denominator is positive. Null when it is null or zero.
    """
    factor = F.lit(10**scale)
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    magnitude = idiv(F.abs(num) * factor * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed.cast("double") / factor.cast("double"))


def exact_mean(values: Column, scale: int = 2) -> Column:
    """Aggregate: exact mean of an integer column rounded half-up to ``scale`` decimals."""
    return round_half_up_ratio(F.sum(values), F.count(values), scale)
