"""Pairs of similar sets, without comparing every set to every other.

Two sets can only be similar if they share a piece among the rarest few of each:
so many that the rest would be too small an overlap. Sets meet on those pieces
alone (prefix filtering), and only sets that met are compared. Common pieces are in
no prefix, or only in those of very small sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, key: str, pieces: str, min_percent: int) -> DataFrame:
    """Pairs with ``min_percent`` of all their different pieces in common.

    ``sets`` has one row for each ``key``, with an array of different ``pieces``.
    Columns: first, second (the greater key), similarity. Each pair is there once.
    """
    each = sets.select(F.col(key).alias("_key"), F.explode(pieces).alias("_piece"))
    holders = each.groupBy("_piece").agg(F.count(F.lit(1)).alias("_holders"))
    rare_first = (
        each.join(holders, "_piece")
        .groupBy("_key")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_holders", "_piece"))), lambda p: p["_piece"]).alias("_pieces"))
    )
    n = F.size("_pieces")
    # The least overlap is a share of the set itself, rounded up with whole numbers.
    least = F.expr(f"(size(_pieces) * {min_percent} + 99) div 100").cast("int")
    meeting = rare_first.select("_key", n.alias("_n"), F.explode(F.slice("_pieces", 1, n - least + 1)).alias("_piece"))
    other = meeting.select(F.col("_key").alias("_other"), F.col("_n").alias("_m"), "_piece")
    met = meeting.join(other, "_piece").where(
        (F.col("_key") < F.col("_other"))
        & (F.least("_n", "_m") * 100 >= F.greatest("_n", "_m") * min_percent)
    )
    pairs = met.select("_key", "_other").distinct()
    left = sets.select(F.col(key).alias("_key"), F.col(pieces).alias("_a"))
    right = sets.select(F.col(key).alias("_other"), F.col(pieces).alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    compared = pairs.join(left, "_key").join(right, "_other").select(
        F.col("_key").alias("first"), F.col("_other").alias("second"), common.alias("_common"),
        (F.size("_a") + F.size("_b") - common).alias("_all"),
    )
    return compared.where(F.col("_common") * 100 >= F.col("_all") * min_percent).select(
        "first", "second", (F.col("_common") / F.col("_all")).alias("similarity")
    )
