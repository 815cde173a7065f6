"""How long a product lasts until the next stock-out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day_gap
from shelfwise.plans.toy_chain.stock import SITE, site_balances


def survival_from(outs: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Kaplan-Meier estimate for each product name from the stock-out days of sites.

    Each stock-out day starts an interval that ends on the site's next one. The last
    interval of a site is open: it only tells that the stock lasted at least until
    ``last_day``. Leaving it out would make the stock look shorter-lived than it is.

    ``at_risk`` counts intervals of at least ``days``, ``stockouts`` those that ended
    then, and ``survival`` is the share expected to last longer. A site has one row
    for each day and a name one row for each length, so windows are bounded by the
    calendar.
    """
    following = F.lead("sale_date").over(Window.partitionBy(*SITE).orderBy("sale_date"))
    spans = outs.select(*SITE, "sale_date", following.alias("_next"))
    lengths = spans.select(
        "product_name",
        day_gap(F.col("sale_date"), F.coalesce("_next", F.lit(last_day).cast("date"))).alias("days"),
        F.col("_next").isNotNull().cast("long").alias("_closed"),
    )
    counts = lengths.groupBy("product_name", "days").agg(F.count(F.lit(1)).alias("_all"), F.sum("_closed").alias("stockouts"))
    by_days = Window.partitionBy("product_name").orderBy("days")
    at_least = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("_all").over(at_least))
    lasting = F.product(1 - F.col("stockouts") / F.col("at_risk")).over(by_days)
    return at_risk.withColumn("survival", lasting).where(F.col("stockouts") > 0).select(
        "product_name", "days", "at_risk", "stockouts", "survival"
    )


def stockout_survival(stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    outs = site_balances(stock, stores, sales, products, "day").where(F.col("stock_left") == 0)
    return survival_from(outs, sales.agg(F.max("sale_date")).first()[0])
