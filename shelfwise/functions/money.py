"""Amounts received as text, such as ``$1,299.00 `` with a trailing space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped before an amount is read: currency sign, thousands
# separator and any white space.
_NOISE = r"[$,\s]"


def amount_digits(text: Column) -> Column:
    """The amount text with currency sign, separators and spaces removed."""
    return F.regexp_replace(text, _NOISE, "")


def parse_amount(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Read currency text as a decimal rounded half away from zero.

    Null when the text is null or is not a number once the noise is removed
    (``N/A``, ``TBD``); use :func:`is_unreadable_amount` to tell the two apart.
    """
    exact = amount_digits(text).try_cast(f"decimal(38,{max(scale, 18)})")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def is_unreadable_amount(text: Column) -> Column:
    """True for non-null text that does not read as an amount."""
    return text.isNotNull() & parse_amount(text).isNull()
