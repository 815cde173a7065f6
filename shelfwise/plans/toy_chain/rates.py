"""Daily sales rates per store and product, from the whole sales history.

A store-product pair sells a few units on scattered days, so its own history is
too thin to judge by alone. Its rate pools evidence: the rate that its store's
and its product's totals suggest (units of the product x units of the store /
units of the chain, per day), and the pair's own units, which pull the rate
towards what it really sold. This is the posterior mean of a Poisson rate under
a gamma prior that is worth ``prior_days`` days of sales.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.staging import materialize

PAIR = ["store_id", "product_id"]


@dataclass
class SalesHistory:
    """Units per pair, and the chain's units per calendar day."""

    pairs: DataFrame
    units_by_day: dict[dt.date, int]

    @property
    def last_day(self) -> dt.date | None:
        return max(self.units_by_day, default=None)

    @property
    def days(self) -> int:
        """Days from the first to the last sale."""
        return (max(self.units_by_day) - min(self.units_by_day)).days + 1 if self.units_by_day else 0


def sales_history(sales: DataFrame) -> SalesHistory:
    """Reduce the sales once. The days reach the driver: one row per calendar day."""
    pairs = materialize(sales.groupBy(*PAIR).agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold")))
    by_day = sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(F.sum("units").alias("units"))
    return SalesHistory(pairs, {r.sale_date: r.units or 0 for r in by_day.collect()})


def with_daily_rates(pairs: DataFrame, history: SalesHistory, prior_days: float = 56.0) -> DataFrame:
    """Add ``units_sold`` and ``daily_rate`` to rows with a store and a product."""
    known, days = history.pairs, history.days
    stores = known.groupBy("store_id").agg(F.sum("units_sold").alias("_store"))
    products = known.groupBy("product_id").agg(F.sum("units_sold").alias("_product"))
    chain = known.agg(F.sum("units_sold")).first()[0] or 0
    expected = F.col("_store") * F.col("_product") / F.lit(float(max(1, chain) * max(1, days)))
    rate = (F.col("units_sold") + F.lit(prior_days) * F.coalesce(expected, F.lit(0.0))) / F.lit(days + prior_days)
    return (
        pairs.join(known, PAIR, "left")
        .join(stores, "store_id", "left")
        .join(products, "product_id", "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
        .withColumn("daily_rate", rate)
        .drop("_store", "_product")
    )
