"""A unique number for each row, in the order of the rows' ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.staging import materialize


def with_row_numbers(df: DataFrame, row_id: str, name: str) -> DataFrame:
    """Add the column ``name``, a number that orders the rows by ``row_id``.

    Ids that are whole numbers without nulls or repeats serve as they are.
    Others are numbered in sorted order, nulls first and equal ids by a hash of
    their row. That table is written out, so that the numbers stay the same.
    """
    if dict(df.dtypes)[row_id] in ("bigint", "int"):
        times = df.groupBy(row_id).count()
        most, nulls = times.agg(F.max("count"), F.count_if(F.col(row_id).isNull())).first()
        if (most or 0) <= 1 and not nulls:
            return df.withColumn(name, F.col(row_id).cast("long"))
    order = [F.col(row_id), F.xxhash64(*df.columns)]
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(in_order.withColumn(name, F.monotonically_increasing_id()))
