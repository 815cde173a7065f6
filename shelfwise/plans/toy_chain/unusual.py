"""Days on which a category sold far more or far less than usual.

What is usual comes from the same weekday of the weeks around a day, so neither the
weekday nor the season makes a day stand out. Medians are not moved by the unusual
days themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKS_AROUND = 4
DAYS_AROUND = 28


def median_of(values: Column) -> Column:
    """Median of an array of numbers without nulls; null if it is empty."""

    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
        return (low + high) / F.lit(2.0)

    # An array of one element holds the sorted values, so that they are sorted once.
    return F.get(F.transform(F.array(F.array_sort(values)), middle), F.lit(0))


def daily_category_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each category on every day from the first to the last sale."""
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    per_product = sales.groupBy("product_id", "sale_date").agg(F.sum("units").alias("units"))
    sold = per_product.join(products.select("product_id", "product_category"), "product_id", "left")
    sold = sold.select("product_category", "sale_date", F.coalesce("units", F.lit(0)).alias("units"))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    idle = sold.select("product_category").distinct().select(
        "product_category", F.explode(days).alias("sale_date"), F.lit(0).cast("long").alias("units")
    )
    return sold.unionByName(idle).groupBy("product_category", "sale_date").agg(F.sum("units").alias("units"))


def unusual_sales_days(sales: DataFrame, products: DataFrame, times: float = 5.0) -> DataFrame:
    """Days that miss ``usual_units`` by over ``times`` the usual deviation.

    ``usual_units`` is the median of the same weekday up to four weeks before and
    after. ``usual_deviation`` is the median distance from it within 28 days; in the
    comparison it counts as 1 at least. A category is one series of calendar days.
    """
    series = Window.partitionBy("product_category").orderBy("sale_date")
    weeks = [7 * (i + 1) for i in range(WEEKS_AROUND)]
    around = F.array(*(step("units", days).over(series) for days in weeks for step in (F.lag, F.lead)))
    usual = median_of(F.filter(around, lambda units: units.isNotNull()))
    days = daily_category_units(sales, products).withColumn("usual_units", usual)
    days = days.withColumn("_deviation", F.abs(F.col("units") - F.col("usual_units")))
    near = series.rowsBetween(-DAYS_AROUND, DAYS_AROUND)
    days = days.withColumn("usual_deviation", median_of(F.collect_list("_deviation").over(near)))
    return days.where(F.col("_deviation") > times * F.greatest("usual_deviation", F.lit(1.0))).select(
        "product_category", "sale_date", "units", "usual_units", "usual_deviation"
    )
