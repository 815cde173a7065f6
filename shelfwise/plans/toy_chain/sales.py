"""Sales of the toy chain: unit totals, profit and seasonality.

The sales feed is the large table; the catalog (a few hundred rows) and the
store directory are small. Every analysis that needs product or store fields
first sums units per product (and store, or month) with a partial
aggregation, so the joins see at most one row per key instead of every sale,
and a product or store holding a third of all sales costs no more than any
other. Spark broadcasts the dimension side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise.

Profit of a group is the sum over its sales of (price - cost) * units; a sale
whose price, cost or units is null adds nothing, and the profit is null when
nothing adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.toy_chain.catalog import margin, typed_products

PROFIT_TYPE = "decimal(38,2)"


def _units(col: str = "units") -> F.Column:
    return F.sum(col)


def _profit(units_col: str = "units") -> F.Column:
    return F.sum(F.col("margin") * F.col(units_col)).cast(PROFIT_TYPE)


def _month_parts(date_col: str = "sale_date") -> list[F.Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per sale date, in date order; days without sales are absent."""
    return (
        sales.groupBy("sale_date")
        .agg(_units().alias("total_units_sold_day"))
        .orderBy("sale_date")
    )


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units per calendar month, in calendar order."""
    return (
        sales.groupBy(*_month_parts())
        .agg(_units().alias("total_units_sold_month"))
        .orderBy("year", "month")
    )


def cumulative_units(sales: DataFrame) -> DataFrame:
    """Monthly units with year-to-date and all-time running totals.

    Runs over one row per month, so the ordered window without a partition
    key holds at most twelve rows per year of history.
    """
    months = sales.groupBy(*_month_parts()).agg(_units().alias("total_units_sold_month"))
    upto = (Window.unboundedPreceding, Window.currentRow)
    in_year = Window.partitionBy("year").orderBy("month").rowsBetween(*upto)
    overall = Window.orderBy("year", "month").rowsBetween(*upto)
    return months.select(
        "year",
        "month",
        "total_units_sold_month",
        F.sum("total_units_sold_month").over(in_year).alias("cum_sum_total_units_sold_year"),
        F.sum("total_units_sold_month").over(overall).alias("cum_sum_total_units_sold"),
    )


def _units_by(sales: DataFrame, *keys: str | F.Column) -> DataFrame:
    return sales.groupBy(*keys).agg(F.sum("units").alias("units"))


def category_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Profit and units per product category, most profitable first.

    Sales of products missing from the catalog, and products without a
    category, form the null category.
    """
    per_product = _units_by(sales, "product_id")
    joined = per_product.join(margin(typed_products(products)), "product_id", "left")
    return (
        joined.groupBy("product_category")
        .agg(_profit().alias("profit"), F.sum("units").alias("units_sold"))
        .orderBy(F.col("profit").desc())
    )


def _store_product_units(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (store, product) with the store's location and product fields."""
    per_pair = _units_by(sales, "store_id", "product_id")
    locations = stores.select("store_id", "store_location", "store_city", "store_name")
    return per_pair.join(locations, "store_id", "left").join(
        margin(typed_products(products)), "product_id", "left"
    )


def category_location_profit(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Profit and units per (category, store location); locations compare exactly."""
    enriched = _store_product_units(sales, stores, products)
    return (
        enriched.groupBy("product_category", "store_location")
        .agg(_profit().alias("profit"), F.sum("units").alias("units_sold"))
        .orderBy(F.col("store_location"), F.col("profit").desc())
    )


def price_point_vs_location_max(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Profit and units per (category, location, price, cost) price point, beside
    the largest price-point units of the location.

    Price and cost are grouping keys but not shown, so two price points of a
    category look alike. Profit is margin times the group's units.
    """
    enriched = _store_product_units(sales, stores, products)
    points = enriched.groupBy(
        "product_category", "store_location", "product_price", "product_cost"
    ).agg(F.sum("units").alias("units_sold"))
    per_location = Window.partitionBy("store_location")
    return points.select(
        "product_category",
        ((F.col("product_price") - F.col("product_cost")) * F.col("units_sold"))
        .cast(PROFIT_TYPE)
        .alias("profit"),
        "units_sold",
        "store_location",
        F.max("units_sold").over(per_location).alias("max_units_sold"),
    ).orderBy(F.col("store_location"), F.col("profit").desc())


def category_vs_location_max(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Category profit per location beside the location's largest category units."""
    per_category = category_location_profit(sales, products, stores)
    per_location = Window.partitionBy("store_location")
    return per_category.select(
        "product_category",
        "profit",
        "units_sold",
        "store_location",
        F.max("units_sold").over(per_location).alias("max_units_sold"),
    ).orderBy(F.col("store_location"), F.col("profit").desc())


def category_seasonality(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (category, year, month), ordered by category then month."""
    per_product_month = _units_by(sales, "product_id", *_month_parts())
    categories = products.select("product_id", "product_category")
    return (
        per_product_month.join(categories, "product_id", "left")
        .groupBy("product_category", "year", "month")
        .agg(F.sum("units").alias("total_units_sold"))
        .orderBy("product_category", "month", "year")
    )


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def seasonality_pivot(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (category, year) with units in twelve month columns m01..m12.

    The month values are given to ``pivot`` so Spark needs no extra job to
    find them; a month without sales is null.
    """
    months = category_seasonality(sales, products)
    pivoted = (
        months.groupBy("product_category", "year")
        .pivot("month", list(range(1, 13)))
        .agg(F.sum("total_units_sold"))
    )
    return pivoted.select(
        "product_category",
        "year",
        *[F.col(str(m)).alias(name) for m, name in zip(range(1, 13), MONTH_COLUMNS)],
    ).orderBy("product_category", "year")


def store_profit(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and profit per store present in the sales, most profitable first."""
    per_pair = _units_by(sales, "store_id", "product_id")
    with_margin = per_pair.join(margin(typed_products(products)), "product_id", "left")
    per_store = with_margin.groupBy("store_id").agg(
        F.sum("units").alias("units_sold"), _profit().alias("profit")
    )
    directory = stores.select("store_id", "store_name", "store_city", "store_location")
    return (
        per_store.join(directory, "store_id", "left")
        .select(
            "store_id", "store_name", "store_city", "store_location", "units_sold", "profit"
        )
        .orderBy(F.col("profit").desc())
    )


def top_product_per_city(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The product name with the greatest profit in each store city; ties all kept.

    Sales of unknown stores or products are left out. A city's candidates are
    its distinct product names, so the per-city window is bounded by the
    catalog size.
    """
    per_pair = _units_by(sales, "store_id", "product_id")
    cities = stores.select("store_id", "store_city")
    enriched = per_pair.join(cities, "store_id", "inner").join(
        margin(typed_products(products)), "product_id", "inner"
    )
    per_name = (
        enriched.groupBy("store_city", "product_name")
        .agg(_profit().alias("profit"))
        .where(F.col("profit").isNotNull())
    )
    best = Window.partitionBy("store_city")
    return (
        per_name.withColumn("_best", F.max("profit").over(best))
        .where(F.col("profit") == F.col("_best"))
        .select("store_city", "product_name", "profit")
    )


def category_monthly_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Profit and units per (category, year, month): the seasonality of margin
    beside the seasonality of units. Sales are summed per product and month
    before the catalog join.
    """
    per_product_month = _units_by(sales, "product_id", *_month_parts())
    joined = per_product_month.join(margin(typed_products(products)), "product_id", "left")
    return (
        joined.groupBy("product_category", "year", "month")
        .agg(_profit().alias("profit"), F.sum("units").alias("units_sold"))
        .orderBy("product_category", "year", "month")
    )
