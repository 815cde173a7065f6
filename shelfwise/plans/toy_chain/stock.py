"""Stock-outs and stock value of the toy chain.

The stock snapshot is undated: one figure per store and product. The ledger
(:func:`stock_ledger`) repeats each stock row once per matching sale, and the
stock-out analyses sum it per *site* — (store_location, store_city,
product_name), text compared exactly, so stores sharing a city and location
merge — and per day or month. Because the snapshot is repeated per sale, a
site-day's ``stock_available`` is stock times the number of sales that day;
it is not a running balance. A stock-out is a period whose balance
``stock_left = stock_available - units_sold`` is exactly 0.

The balance analyses never build the ledger row by row: sales are first
reduced to one row per (store, product, period) holding the number of sales
``n`` and their units, then joined to the stock rows, and
``stock_available = sum(stock_on_hand * n)`` gives the ledger's sum. That
reduction is a partial aggregation, so a store-product pair holding a third of
all sales becomes at most one row per day before any shuffle. Stock rows
without sales only ever form groups with a null balance, which every
analysis drops, so the join is an inner one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day_gap
from shelfwise.functions.numeric import percent
from shelfwise.operators.sequence import previous_event
from shelfwise.plans.toy_chain.catalog import typed_products
from shelfwise.plans.toy_chain.rates import PAIR, sales_history, with_daily_rates

SITE = ["store_location", "store_city", "product_name"]


def stock_sites(stock: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each stock row with its store's location and city and its product name."""
    places = stores.select("store_id", "store_location", "store_city")
    names = products.select("product_id", "product_name")
    return stock.join(places, "store_id", "left").join(names, "product_id", "left")


def stock_ledger(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Every stock row repeated once per sale of its store and product.

    Stock rows without a sale keep one row with null sale fields; sales
    without a stock row do not appear. Matched and unmatched rows are built
    separately (an inner join and an anti join) so adaptive execution can
    split a hot store-product pair of the sales across tasks, which it cannot
    do for the right side of an outer join.
    """
    sites = stock_sites(stock, stores, products)
    sale_cols = sales.select("store_id", "product_id", "sale_id", "units", "sale_date")
    matched = sites.join(sale_cols, PAIR, "inner")
    sold_pairs = sales.select(*PAIR).distinct()
    unsold = sites.join(sold_pairs, PAIR, "left_anti").select(
        *sites.columns,
        F.lit(None).cast("bigint").alias("sale_id"),
        F.lit(None).cast("int").alias("units"),
        F.lit(None).cast("date").alias("sale_date"),
    )
    ledger = matched.unionByName(unsold)
    return ledger.select(
        "store_location",
        "sale_id",
        "product_name",
        "stock_on_hand",
        "units",
        "sale_date",
        "store_city",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"),
    )


def _period_cols(grain: str) -> list[F.Column]:
    if grain == "day":
        return [F.col("sale_date")]
    if grain == "month":
        return [F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")


def _period_names(grain: str) -> list[str]:
    return ["sale_date"] if grain == "day" else ["year", "month"]


def site_balances(
    stock: DataFrame,
    stores: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    grain: str = "day",
) -> DataFrame:
    """Ledger sums per site and day (or month): stock_available, units_sold, stock_left.

    Equal to grouping :func:`stock_ledger` by site and period, for every
    period with at least one sale.
    """
    return balances_for_sites(stock_sites(stock, stores, products), sales, grain)


def balances_for_sites(sites: DataFrame, sales: DataFrame, grain: str = "day") -> DataFrame:
    """:func:`site_balances` for stock rows already joined to their sites."""
    per_pair = sales.groupBy(*PAIR, *_period_cols(grain)).agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("units").alias("_units")
    )
    joined = sites.join(per_pair, PAIR, "inner")
    balances = joined.groupBy(*SITE, *_period_names(grain)).agg(
        F.sum(F.col("stock_on_hand") * F.col("_sales")).alias("stock_available"),
        F.sum("_units").alias("units_sold"),
    )
    return balances.withColumn("stock_left", F.col("stock_available") - F.col("units_sold"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll daily site balances up to months; the sums are additive."""
    return (
        daily.groupBy(*SITE, F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.sum("stock_available").alias("stock_available"),
            F.sum("units_sold").alias("units_sold"),
        )
        .withColumn("stock_left", F.col("stock_available") - F.col("units_sold"))
    )


def _monthly_view(balances: DataFrame) -> DataFrame:
    return balances.select(
        "store_location", "product_name", "store_city", "month", "year",
        "stock_available", "units_sold", "stock_left",
    ).orderBy("store_location", "store_city", "product_name", "year", "month")


def monthly_stockouts_from(monthly: DataFrame, include_oversold: bool = False) -> DataFrame:
    """Site-months with stock_left of 0 (or below, with ``include_oversold``)."""
    left = F.col("stock_left")
    return _monthly_view(monthly.where(left <= 0 if include_oversold else left == 0))


def monthly_stockouts(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Site-months whose summed stock equals the units sold."""
    return monthly_stockouts_from(site_balances(stock, stores, sales, products, "month"))


def monthly_stockouts_with_oversold(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Site-months that ran out or were oversold: stock_left of 0 or below."""
    balances = site_balances(stock, stores, sales, products, "month")
    return monthly_stockouts_from(balances, include_oversold=True)


def monthly_stockouts_stock_once(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Monthly stock-outs counting each stock row once per month.

    A site-month's stock is the sum of the stock rows of its store-product
    pairs that sold that month (a row sent twice counts twice), and its units
    are those pairs' sales, each sale once.
    """
    per_pair_month = sales.groupBy(*PAIR, *_period_cols("month")).agg(
        F.sum("units").alias("_units")
    )
    per_pair_stock = stock_sites(stock, stores, products).groupBy(*PAIR, *SITE).agg(
        F.sum("stock_on_hand").alias("_stock")
    )
    joined = per_pair_stock.join(per_pair_month, PAIR, "inner")
    balances = joined.groupBy(*SITE, "year", "month").agg(
        F.sum("_stock").alias("stock_available"), F.sum("_units").alias("units_sold")
    ).withColumn("stock_left", F.col("stock_available") - F.col("units_sold"))
    return _monthly_view(balances.where(F.col("stock_left") == 0))


def daily_stockout_view(balances: DataFrame) -> DataFrame:
    """Daily balances in the published column layout."""
    return balances.select(
        "store_location", "product_name", "store_city",
        F.dayofmonth("sale_date").alias("day"),
        F.month("sale_date").alias("month"),
        F.year("sale_date").alias("year"),
        "stock_available", "units_sold", "stock_left",
    )


def daily_stockouts_from(daily: DataFrame) -> DataFrame:
    return daily_stockout_view(daily.where(F.col("stock_left") == 0)).orderBy(
        "store_location", "store_city", "product_name", "year", "month", "day"
    )


def daily_stockouts(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Site-days whose summed stock equals the units sold."""
    return daily_stockouts_from(site_balances(stock, stores, sales, products, "day"))


def stockout_gaps_from(daily: DataFrame) -> DataFrame:
    """Each stock-out day with the site's previous stock-out day and the days between.

    Only stock-out days are candidates for the previous day. A site has at
    most one row per calendar day here, so its window is bounded by the
    length of the sales history.
    """
    outs = daily.where(F.col("stock_left") == 0)
    with_prev = previous_event(outs, SITE, "sale_date", "lagged_date")
    return with_prev.select(
        "store_location",
        "product_name",
        "store_city",
        "sale_date",
        "lagged_date",
        day_gap(F.col("lagged_date"), F.col("sale_date")).alias("days_diff_nostock"),
    )


def stockout_gaps(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    return stockout_gaps_from(site_balances(stock, stores, sales, products, "day"))


def rapid_stockouts_from(gaps: DataFrame, max_days: int = 7) -> DataFrame:
    """Stock-out days within ``max_days`` (inclusive) of the site's previous one."""
    return gaps.where(F.col("days_diff_nostock") <= max_days)


def rapid_stockouts(
    stock: DataFrame,
    stores: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    max_days: int = 7,
) -> DataFrame:
    return rapid_stockouts_from(stockout_gaps(stock, stores, sales, products), max_days)


def mean_days_between_stockouts_from(gaps: DataFrame) -> DataFrame:
    """Mean days between a site's stock-outs, rounded down; null for a single one."""
    return (
        gaps.groupBy("store_location", "product_name", "store_city")
        .agg(F.floor(F.avg("days_diff_nostock")).cast("bigint").alias("avg_time_to_nostock"))
        .orderBy(F.col("avg_time_to_nostock").asc_nulls_first())
    )


def mean_days_between_stockouts(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    return mean_days_between_stockouts_from(stockout_gaps(stock, stores, sales, products))


def month_end_stock_from(daily: DataFrame, products: DataFrame, value_at: str = "price") -> DataFrame:
    """Value of the stock left on each site's last sale day of each month whose
    balance is not zero (negative balances included).

    ``value_at`` is ``"price"`` (retail value) or ``"cost"``. The site's
    product name is matched to every catalog row with that exact name, so a
    re-listed name gives several rows and an unknown one a null value. The
    latest day per site-month is found with ``max_by`` in an aggregation
    rather than a sorted window.
    """
    if value_at not in ("price", "cost"):
        raise ValueError("value_at must be 'price' or 'cost'")
    balances = daily.where(F.col("stock_left").isNotNull() & (F.col("stock_left") != 0))
    last = balances.groupBy(*SITE, F.year("sale_date"), F.month("sale_date")).agg(
        F.max("sale_date").alias("sale_date"),
        F.max_by("stock_left", "sale_date").alias("stock_left"),
    )
    amount = "product_price" if value_at == "price" else "product_cost"
    catalog = typed_products(products).select("product_name", amount)
    valued = last.join(catalog, "product_name", "left")
    return valued.select(
        "store_location",
        "store_city",
        "product_name",
        (F.col("stock_left") * F.col(amount)).alias("money_left_store"),
        "sale_date",
    ).orderBy("store_city", "store_location", "sale_date")


def month_end_stock(
    stock: DataFrame,
    stores: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    value_at: str = "price",
) -> DataFrame:
    daily = site_balances(stock, stores, sales, products, "day")
    return month_end_stock_from(daily, products, value_at)


def site_stockout_rate_from(daily: DataFrame) -> DataFrame:
    """Per site: days with sales, stock-out days and their percentage, most
    stock-outs first. Points at the sites that run out most often.
    """
    per_site = daily.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("selling_days"),
        F.count(F.when(F.col("stock_left") == 0, F.lit(1))).alias("stockout_days"),
    )
    return per_site.withColumn(
        "stockout_rate",
        percent(F.col("stockout_days"), F.col("selling_days"), 2, "decimal(38,2)"),
    ).orderBy(F.col("stockout_days").desc(), *SITE)


def site_stockout_rate(
    stock: DataFrame, stores: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    return site_stockout_rate_from(site_balances(stock, stores, sales, products, "day"))


def sales_without_stock_row(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Store-product pairs that sell but have no stock row, with their sales."""
    per_pair = sales.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("units").alias("units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    return per_pair.join(stock.select(*PAIR), PAIR, "left_anti")


def stock_days_of_cover(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """How many days each store's stock of each product lasts at its daily rate.

    The rate comes from the whole sales history (see :mod:`.rates`): a pair that
    sells rarely borrows from what its store and its product sell elsewhere. A
    stock row sent twice is counted once, since it is the same snapshot figure.
    The cover is null only if the store or the product never sold anything, or
    the stock is unknown.
    """
    history = sales_history(sales)
    on_hand = stock.dropDuplicates().groupBy(*PAIR).agg(F.sum("stock_on_hand").alias("stock_on_hand"))
    cover = F.when(F.col("daily_rate") > 0, F.col("stock_on_hand") / F.col("daily_rate"))
    return with_daily_rates(on_hand, history).select(
        *PAIR,
        "stock_on_hand",
        "units_sold",
        "daily_rate",
        cover.alias("days_of_cover"),
        # Later than a lifetime counts as no date.
        F.when(cover < 36_500, F.date_add(F.lit(history.last_day).cast("date"), F.floor(cover).cast("int"))).alias("runs_out_on"),
    )
