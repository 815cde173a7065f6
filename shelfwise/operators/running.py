"""Running totals over a global order without moving all rows to one task.

A window ordered over the whole table has no partition key, so Spark sends
every row to a single task. :func:`running_total` instead

1. sums the value per distinct order key (tied keys share a running total),
2. cuts the key range into buckets at approximate quantiles, so each bucket
   holds a bounded number of keys,
3. runs the window inside each bucket, and
4. adds the total of all earlier buckets, computed over one row per bucket.

The bucket bounds come from ``approxQuantile`` and are fixed literals in the
plan, so a recomputed task puts every key in the same bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS_PER_BUCKET = 2_000_000


def _bucket_of(key: Column, bounds: list[float]) -> Column:
    """Index of the bucket holding ``key``: the number of bounds below or at it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    k = key.cast("double")
    return F.size(F.filter(arr, lambda b: b <= k))


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    descending: bool = False,
    keys_per_bucket: int = DEFAULT_KEYS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows whose ``order_col`` comes
    at or before this row's in the given direction. Rows with equal keys share
    one value, like SQL's default ``RANGE`` frame. Null keys sort first when
    ascending and last when descending, as in Spark.
    """
    per_key = df.groupBy(order_col).agg(F.sum(value_col).alias("_key_value"))
    n_keys = per_key.count()
    n_buckets = max(1, math.ceil(n_keys / keys_per_bucket))
    bounds: list[float] = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = sorted(set(per_key.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))
    # Null keys get the lowest bucket: the first one ascending, the last one descending.
    bucket = F.when(F.col(order_col).isNull(), F.lit(-1)).otherwise(
        _bucket_of(F.col(order_col), bounds)
    )
    keyed = per_key.withColumn("_bucket", bucket)

    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keyed = keyed.withColumn("_within", F.sum("_key_value").over(within))

    # One row per bucket: the window over them is small by construction.
    totals = keyed.groupBy("_bucket").agg(F.sum("_key_value").alias("_bucket_total"))
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_bucket_total").over(before)).select(
        "_bucket", "_offset"
    )
    running = keyed.join(offsets, "_bucket").select(
        order_col,
        F.when(
            F.col("_offset").isNull(), F.col("_within")
        ).otherwise(F.col("_within") + F.col("_offset")).alias(out_col),
    )
    return df.join(running, df[order_col].eqNullSafe(running[order_col]), "left").drop(
        running[order_col]
    )
