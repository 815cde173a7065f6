"""Sharding by jump consistent hashing, in DataFrame expressions only.

A key walks through shard numbers: from shard ``b`` it jumps to
``floor((b + 1) / u)``, where ``u`` in (0, 1] is drawn from the key and ``b``.
The last number below the shard count is its shard (Lamping and Veach, 2014).
No ring table is needed, and when a shard is appended only the keys whose next
jump hits it move, a fraction of 1 / (shards + 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLOT_TASK = 200_000
_DRAW_BITS = 53
#: Jumps that nearly every key needs at most: they grow with the logarithm of the shards.
_USUAL_JUMPS = 64


def _next_jump(key: Column, bucket: Column, limit: int) -> Column:
    """The shard after ``bucket`` in the walk of ``key``, at most ``limit``."""
    low_bits = F.xxhash64(key, bucket).bitwiseAND(F.lit((1 << _DRAW_BITS) - 1))
    draw = (low_bits + F.lit(1)) / F.lit(float(1 << _DRAW_BITS))
    return F.floor(F.least((bucket + F.lit(1)) / draw, F.lit(float(limit)))).cast("int")


def jump_walk(key: Column, shards: int) -> Column:
    """``struct(bucket, next)``: the shard of ``key`` and the jump that follows it."""
    start = F.struct(F.lit(0).alias("bucket"), _next_jump(key, F.lit(0), shards + 1).alias("next"))

    def step(state: Column, _: Column) -> Column:
        onward = F.struct(
            state["next"].alias("bucket"), _next_jump(key, state["next"], shards + 1).alias("next")
        )
        return F.when(state["next"] < shards, onward).otherwise(state)

    # Every jump moves on by one shard at least, so ``shards`` steps are enough.
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, step)
    if shards <= _USUAL_JUMPS:
        return walk
    rest = F.sequence(F.lit(_USUAL_JUMPS), F.lit(shards))
    return F.aggregate(F.array(walk), start, lambda _, w: F.when(w["next"] < shards, F.aggregate(rest, w, step)).otherwise(w))


def assign_shards(
    df: DataFrame, key: str, shards: int, rows_per_task: int = ROWS_PER_SLOT_TASK
) -> DataFrame:
    """Add ``shard``, ``grown_shard`` and ``slot`` to every row.

    ``shard`` depends on the key and the shard count alone. ``grown_shard`` is
    the shard with one more shard appended: the same one, or the new one.
    ``slot`` numbers the rows of a shard from 0 without gaps.

    Slots are numbered in parts of about ``rows_per_task`` rows, which start
    where the counts of the parts before them end, so no task sorts a whole
    shard. Parts are cut by a hash of all columns: a key with very many rows is
    spread as long as the rows differ. Select narrow columns first if texts
    need not move.

    Null keys are one key. Repeated rows get slots of their own. An empty table
    stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    columns = [c for c in df.columns if c not in ("shard", "grown_shard", "slot")]
    parts = max(1, math.ceil(df.count() / (shards * rows_per_task)))
    walked = df.withColumn("__walk", jump_walk(F.col(key), shards)).select(
        *columns,
        F.col("__walk.bucket").alias("shard"),
        F.when(F.col("__walk.next") == shards, F.lit(shards))
        .otherwise(F.col("__walk.bucket"))
        .alias("grown_shard"),
        F.pmod(F.xxhash64(*columns), F.lit(parts)).alias("__part"),
    )
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        walked.groupBy("shard", "__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy("shard", "__part").orderBy(key)
    return (
        walked.withColumn("__row", F.row_number().over(within))
        .join(starts, ["shard", "__part"])
        .select(
            *columns, "shard", "grown_shard", (F.col("__start") + F.col("__row") - 1).alias("slot")
        )
    )
