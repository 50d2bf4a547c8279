"""Exact money arithmetic and display labels.

Amounts are decimals, so sums do not depend on partitioning.  Ratios are rounded half up with
an exact integer quotient, instead of dividing at a fixed scale and then rounding again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(value: int) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def round_half_up(amount: Column, scale: int = 2) -> Column:
    """Decimal amount rounded half up (away from zero) to ``scale`` places, as a double."""
    return F.round(amount, scale).cast("double")


def ratio_half_up_decimal(numerator: Column, denominator: Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` places, as a decimal.

    Exact for inputs with at most four decimals (money sums and counts):
    ``floor((2 * factor * 10^scale * |n| + |d|) / (2 * |d|))`` is taken as ``(x - x % y) / y``,
    a division that leaves no remainder, so no intermediate rounding can cross a half.
    NULL when the denominator is zero or NULL.
    """
    num = numerator.cast("decimal(38,4)")
    den = F.when(denominator != 0, denominator.cast("decimal(38,4)"))
    x = F.abs(num) * _dec(2 * factor * 10 ** scale) + F.abs(den)
    y = F.abs(den) * _dec(2)
    quotient = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    return (signed / _dec(10 ** scale)).cast(f"decimal(38,{scale})")


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2, factor: int = 1) -> Column:
    """As :func:`ratio_half_up_decimal`, returned as a double."""
    return ratio_half_up_decimal(numerator, denominator, scale, factor).cast("double")


def dollars(amount: Column, decimals: int = 2) -> Column:
    """'$1,234,567.80' label of an amount already rounded to ``decimals`` places."""
    return F.concat(F.lit("$"), F.format_number(amount, decimals))


def millions_label(amount: Column, decimals: int) -> Column:
    """'$12.3M' label: the amount in millions, rounded half up to ``decimals`` places."""
    millions = ratio_half_up_decimal(amount, _dec(1000000), decimals)
    return F.concat(F.lit("$"), F.format_number(millions, decimals), F.lit("M"))


def count_label(count: Column) -> Column:
    """'12,345' label of a count."""
    return F.format_number(count, 0)
