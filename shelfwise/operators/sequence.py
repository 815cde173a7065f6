"""Next and previous events of a key, safe for keys that hold a large share of rows.

``F.lead().over(Window.partitionBy(key))`` sends all rows of one key to one
task, which stalls when a single customer holds a tenth of the data.
:func:`next_event` splits each key's timeline into coarse periods (days by
default): the window runs per (key, period), and the last event of a period
takes the first event of the key's next period, found over one row per
(key, period). Every window partition is bounded by the events of one key in
one period, or by the number of periods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_day(ts: Column) -> Column:
    return F.to_date(ts)


def next_event(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    out_col: str,
    period: Callable[[Column], Column] = by_day,
) -> DataFrame:
    """Add ``out_col``: the smallest ``time_col`` of the same key that is later
    than this row's. Rows must be distinct in (keys, time_col); null times get
    null. Null key values group together.
    """
    with_period = df.withColumn("_period", period(F.col(time_col)))
    within = Window.partitionBy(*keys, "_period").orderBy(time_col)
    with_next = with_period.withColumn("_next_within", F.lead(time_col).over(within))

    firsts = with_period.where(F.col(time_col).isNotNull()).groupBy(*keys, "_period").agg(
        F.min(time_col).alias("_first")
    )
    across = Window.partitionBy(*keys).orderBy("_period")
    next_first = firsts.withColumn("_next_period_first", F.lead("_first").over(across)).drop(
        "_first"
    )
    cond = [with_next[k].eqNullSafe(next_first[k]) for k in keys] + [
        with_next["_period"] == next_first["_period"]
    ]
    joined = with_next.join(next_first, cond, "left")
    result = joined.select(
        *[with_next[c] for c in df.columns],
        F.when(with_next[time_col].isNull(), F.lit(None))
        .otherwise(F.coalesce(with_next["_next_within"], next_first["_next_period_first"]))
        .alias(out_col),
    )
    return result


def previous_event(df: DataFrame, keys: list[str], time_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the latest earlier ``time_col`` of the same key.

    Used where a key holds at most one row per calendar day, so a key's
    partition is bounded by the number of days.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    return df.withColumn(out_col, F.lag(time_col).over(w))
