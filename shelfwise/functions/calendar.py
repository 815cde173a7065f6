"""Calendar arithmetic on dates and zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a timestamp without zone; null if unreadable."""
    return text.try_cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970 of a zone-free timestamp (floor, also before 1970)."""
    seconds = F.timestamp_diff("SECOND", _epoch(), ts)
    return F.floor(seconds / F.lit(60)).cast("bigint")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Counts clock minutes, not elapsed minutes: 10:00:59 to 10:01:00 is 1.
    Computed without a time zone, so daylight-saving changes do not matter.
    """
    return minute_index(end) - minute_index(start)


def day_gap(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` as an int."""
    return F.datediff(end, start)
