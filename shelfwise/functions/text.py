"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_quoted_names(text: Column) -> Column:
    """Number of single-quoted items in a bracketed list such as ``['Ana', 'Tor']``.

    Null for null text; ``[]`` gives 0.
    """
    return F.regexp_count(text, F.lit("'[^']*'"))


def starts_with_letter(text: Column, letter: str) -> Column:
    """True when ``text`` starts with ``letter`` in either case."""
    return F.upper(F.substring(text, 1, 1)) == F.lit(letter.upper())
