"""Products that are bought together.

Only products in enough baskets can form a frequent pair, so all others are
dropped before any pair is made. If baskets hold 20 lines on average, at most
2,000 products are on enough lines for one percent of them. A basket with thousands
of codes therefore costs no more pairs than those few allow, and equal pairs are
counted in each task before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.invoices.cleaning import purchases
from shelfwise.sources.staging import materialize


def product_associations(clean: DataFrame, min_percent: int = 1) -> DataFrame:
    """Ordered pairs of stock codes on at least ``min_percent`` of all baskets.

    A basket is the set of codes on one purchase invoice. ``baskets`` counts those
    with both codes, ``confidence`` is their share of the baskets with
    ``stock_code``, and ``lift`` compares it to the share of all baskets that hold
    ``bought_with``.
    """
    bought = materialize(purchases(clean).select("invoice_no", "stock_code"))
    total = bought.select("invoice_no").distinct().count()
    enough = F.col("baskets") * 100 >= F.lit(total * min_percent)
    # No code is in more baskets than it has lines, and lines are counted where they are.
    lines = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    candidates = lines.where(enough).select("stock_code")
    # However many lines there are, candidates are at most as many as a hundred average baskets hold lines.
    baskets = bought.join(F.broadcast(candidates), "stock_code").groupBy("invoice_no").agg(
        F.array_sort(F.collect_set("stock_code")).alias("codes")
    )
    # Each code is also paired with itself, which counts its baskets.
    first = baskets.select("codes", F.posexplode("codes").alias("place", "first"))
    rest = F.slice("codes", F.col("place") + 1, F.size("codes"))
    pairs = first.select("first", F.explode(rest).alias("second")).groupBy("first", "second")
    found = materialize(pairs.agg(F.count(F.lit(1)).alias("baskets")).where(enough))
    codes = found.where(F.col("first") == F.col("second")).select(F.col("first").alias("stock_code"), "baskets")
    counted = found.where(F.col("first") != F.col("second"))
    both_ways = counted.select(
        F.explode(
            F.array(*(F.struct(F.col(a).alias("stock_code"), F.col(b).alias("bought_with"))
                      for a, b in (("first", "second"), ("second", "first"))))
        ).alias("pair"),
        "baskets",
    ).select("pair.*", "baskets")
    with_code = codes.withColumnRenamed("baskets", "_with_code")
    with_other = codes.select(F.col("stock_code").alias("bought_with"), F.col("baskets").alias("_with_other"))
    return both_ways.join(with_code, "stock_code").join(with_other, "bought_with").select(
        "stock_code",
        "bought_with",
        "baskets",
        (F.col("baskets") / F.col("_with_code")).alias("confidence"),
        (F.col("baskets") * F.lit(float(total)) / (F.col("_with_code") * F.col("_with_other"))).alias("lift"),
    )
