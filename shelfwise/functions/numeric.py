"""Exactly rounded ratios and percentages.

Dividing decimals in Spark first rounds the quotient to a limited scale, and
rounding that again to fewer places can move the last digit (rounding twice).
The functions here round once, with integer arithmetic on decimal(38,0):
``q = floor((2 * |n| + |d|) / (2 * |d|))`` with the sign restored, which is
rounding half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(value: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer of its smallest units."""
    scaled = value * F.lit(Decimal(10) ** scale) if scale else value
    return scaled.cast("decimal(38,0)")


def rounded_ratio(
    num: Column,
    den: Column,
    scale: int,
    type_: str,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` give the decimal places of the inputs
    (0 for integer counts). The result is null when ``den`` is zero or null
    and when it does not fit ``type_``.
    """
    n = F.abs(_unscaled(num, num_scale))
    d = F.abs(_unscaled(den, den_scale))
    # Bring both to the same unit: value = (n / 10^num_scale) / (d / 10^den_scale).
    shift = scale + den_scale - num_scale
    mult = Decimal(factor) * (Decimal(10) ** shift) * 2
    if shift >= 0:
        top = n * F.lit(mult).cast("decimal(38,0)") + d
        bottom = d * F.lit(Decimal(2)).cast("decimal(38,0)")
    else:
        top = n * F.lit(Decimal(factor) * 2).cast("decimal(38,0)") + d * F.lit(Decimal(10) ** (-shift)).cast("decimal(38,0)")
        bottom = d * F.lit(Decimal(2) * Decimal(10) ** (-shift)).cast("decimal(38,0)")
    bottom = F.when(bottom != 0, bottom)
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    value = signed * F.lit(Decimal(1).scaleb(-scale)) if scale else signed
    return value.try_cast(type_)


def percent(num: Column, den: Column, scale: int, type_: str, **scales: int) -> Column:
    """``100 * num / den`` rounded half away from zero; null for a zero ``den``."""
    return rounded_ratio(num, den, scale, type_, factor=100, **scales)
