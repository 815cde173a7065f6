"""What the stock costs, what its absence costs, and where it could move.

The stock snapshot is undated. A pair of store and product may be there twice; its
greatest figure counts. Sales are reduced to one row for each pair before they meet
the stock, so a pair with very many sales is no heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.toy_chain.catalog import typed_products
from shelfwise.plans.toy_chain.rates import PAIR

MONEY = "decimal(38,2)"
NEED_DAYS = 90


def _pair_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*PAIR).agg(F.sum("units").alias("units_sold"))


def _sales_days(sales: DataFrame) -> Column:
    """Calendar days from the first to the last sale, null without sales."""
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    return F.lit(float((last - first).days + 1) if first else None).cast("double")


def store_stock_money(stock: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Money tied up in each store's stock, and how long it will last.

    ``idle_money`` is the part in products that never sold at the store.
    ``daily_cost_sold`` is what the goods sold on an average day had cost. Products
    without a known cost add nothing.
    """
    days = _sales_days(sales)
    held = stock.groupBy(*PAIR).agg(F.max(F.coalesce("stock_on_hand", F.lit(0))).alias("_stock"))
    costs = typed_products(products).select("product_id", F.col("product_cost").alias("_cost"))
    sold = _pair_units(sales).withColumn("_ever_sold", F.lit(True))
    pairs = held.join(costs, "product_id", "left").join(sold, PAIR, "left")
    money = (F.col("_stock") * F.col("_cost")).cast(MONEY)
    per_store = pairs.groupBy("store_id").agg(
        F.coalesce(F.sum(money), F.lit(0)).cast(MONEY).alias("money_tied_up"),
        F.coalesce(F.sum(F.when(F.col("_ever_sold").isNull(), money)), F.lit(0)).cast(MONEY).alias("idle_money"),
        F.sum((F.col("units_sold") * F.col("_cost")).cast(MONEY)).cast("double").alias("_cost_sold"),
    )
    daily = F.coalesce(F.col("_cost_sold") / days, F.lit(0.0))
    places = stores.select("store_id", "store_name", "store_city")
    return per_store.join(places, "store_id", "left").withColumn("daily_cost_sold", daily).select(
        "store_id", "store_name", "store_city", "money_tied_up", "idle_money", "daily_cost_sold",
        F.when(F.col("daily_cost_sold") > 0, F.col("money_tied_up").cast("double") / F.col("daily_cost_sold")).alias("days_of_stock"),
    )


def lost_sales_estimate(stock: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and profit lost on each day that a store lacks a product it sells.

    The loss is what the pair sold on an average day. Pairs without a known stock are
    left out.
    """
    out = stock.groupBy(*PAIR).agg(F.max("stock_on_hand").alias("_stock")).where(F.col("_stock") <= 0)
    selling = _pair_units(sales).where(F.col("units_sold") > 0)
    margins = typed_products(products).select(
        "product_id", (F.col("product_price") - F.col("product_cost")).cast("double").alias("_margin")
    )
    lost = F.col("units_sold") / _sales_days(sales)
    return out.join(selling, PAIR).join(margins, "product_id", "left").select(
        *PAIR, "units_sold", lost.alias("lost_units_per_day"), (lost * F.col("_margin")).alias("lost_profit_per_day")
    )


def stock_transfer_plan(stock: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock that does not sell, sent to stores of the same city that have run out.

    A store gives all stock of a product it never sold. A store without stock needs
    what it sold in the last 90 days of sales. Givers and takers of a city and product
    stand in two lines by store number, and units go from one line to the other in
    order until one of them ends.
    """
    last = sales.agg(F.max("sale_date")).first()[0]
    recent = F.col("sale_date") > F.date_sub(F.lit(last).cast("date"), NEED_DAYS)
    sold = sales.groupBy(*PAIR).agg(F.sum(F.when(recent, F.col("units"))).alias("_need"), F.lit(True).alias("_sold"))
    held = stock.groupBy(*PAIR).agg(F.max("stock_on_hand").alias("_stock")).where(F.col("_stock").isNotNull())
    pairs = held.join(stores.select("store_id", "store_city"), "store_id").join(sold, PAIR, "left")
    gives = F.when((F.col("_stock") > 0) & F.col("_sold").isNull(), F.col("_stock"))
    needs = F.when(F.col("_stock") <= 0, F.col("_need"))
    sides = pairs.select("store_city", *PAIR, gives.isNotNull().alias("_gives"), F.coalesce(gives, needs).cast("long").alias("_units"))
    # Both lines are laid along one scale of units. Each stretch between two ends on
    # it belongs to one giver and one taker: those whose end comes next.
    line = Window.partitionBy("store_city", "product_id", "_gives").orderBy("store_id")
    ends = sides.where(F.col("_units") > 0).withColumn("_end", F.sum("_units").over(line))
    scale = Window.partitionBy("store_city", "product_id").orderBy("_end", "_gives")
    ahead = scale.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def next_store(gives: Column) -> Column:
        return F.first(F.when(gives, F.col("store_id")), ignorenulls=True).over(ahead)

    stretches = ends.select(
        "store_city",
        "product_id",
        next_store(F.col("_gives")).alias("from_store_id"),
        next_store(~F.col("_gives")).alias("to_store_id"),
        (F.col("_end") - F.lag("_end", 1, 0).over(scale)).alias("units"),
    )
    return stretches.where("units > 0 and from_store_id is not null and to_store_id is not null")
