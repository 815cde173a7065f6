"""Numbers without gaps for the different values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.staging import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def numbered_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Each different value of ``column`` with a number from 0 on, in sorted order.

    Values are sorted in ranges. A range starts where the counts of those before it
    end, so no task sees all values.
    """
    values = df.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    placed = materialize(values.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    counts = placed.groupBy("_range").count()
    # One row for each range, however many values there are.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    row = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(starts), "_range").select(column, (F.col("_start") + row).alias(name))
