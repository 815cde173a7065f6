"""A running stock balance from dated counts, deliveries and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day_gap
from shelfwise.plans.toy_chain.rates import PAIR


def _daily_units(events: DataFrame, event_id: str, day: str, name: str) -> DataFrame:
    """Units of each pair and day, with every event once.

    Of the rows of an event, the greatest by date, store, product and units stands for
    it, with null units lowest.
    """
    row = F.max(F.struct(F.col(day).alias("stock_date"), *PAIR, "units")).alias("row")
    once = events.groupBy(event_id).agg(row).select("row.*")
    return once.groupBy(*PAIR, "stock_date").agg(F.coalesce(F.sum("units"), F.lit(0)).alias(name))


def running_stock_balance(counts: DataFrame, deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """The balance of each store and product on every day on which something happened.

    A count sets the balance; deliveries and sales change it until the next count.
    ``missing`` is what a count found less than expected. Days before a pair's first
    count are left out. A pair has one row for each day, so its window is bounded by the
    calendar, however many sales it has.
    """
    counted = counts.where(F.col("stock_on_hand").isNotNull()).groupBy(*PAIR, F.col("count_date").alias("stock_date"))
    parts = [
        _daily_units(deliveries, "delivery_id", "delivery_date", "delivered"),
        _daily_units(sales, "sale_id", "sale_date", "sold"),
        counted.agg(F.max("stock_on_hand").alias("counted")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    days = rows.groupBy(*PAIR, "stock_date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("delivered", "sold")), F.max("counted").alias("counted")
    )
    pair = Window.partitionBy(*PAIR).orderBy("stock_date")
    change = F.col("delivered") - F.col("sold")
    moved = days.withColumn("_moved", F.sum(change).over(pair))
    last_count = F.last(F.when(F.col("counted").isNotNull(), F.col("counted") - F.col("_moved")), ignorenulls=True)
    balanced = moved.withColumn("balance", last_count.over(pair) + F.col("_moved")).where(F.col("balance").isNotNull())
    expected = F.lag("balance").over(pair) + change
    return balanced.withColumn("missing", expected - F.col("counted")).select(
        *PAIR, "stock_date", "delivered", "sold", "counted", "balance", "missing"
    )


def restocking_times(balances: DataFrame, products: DataFrame) -> DataFrame:
    """How often stores ran out of each product, and the days until it was back.

    An outage starts when the balance falls to 0 or less and ends with the pair's next
    balance above 0. Outages that have not ended count, but have no length.
    """
    pair = Window.partitionBy(*PAIR).orderBy("stock_date")
    in_stock = F.col("balance") > 0
    later = pair.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    back = F.first(F.when(in_stock, F.col("stock_date")), ignorenulls=True).over(later)
    starts = ~in_stock & F.coalesce(F.lag(in_stock).over(pair), F.lit(True))
    outages = balances.select("product_id", starts.alias("_starts"), day_gap(F.col("stock_date"), back).alias("_days"))
    return (
        outages.where("_starts")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.count_if(F.col("_days").isNull()).alias("open_outages"),
            F.avg("_days").alias("mean_days_out"),
            F.max("_days").alias("longest_days_out"),
        )
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select("product_id", "product_name", "outages", "open_outages", "mean_days_out", "longest_days_out")
    )
