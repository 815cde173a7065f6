"""Country, month and column summaries of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import percent
from shelfwise.operators.profile import column_profile
from shelfwise.plans.invoices.cleaning import line_value, purchases

# Relative standard deviation of the distinct-count sketches: well inside a
# 5% error bound.
SKETCH_RSD = 0.01
#: A sketch with 2^13 registers has a relative standard error of about 1.1 percent.
DAY_SKETCH_BITS = 13


def country_sales_summary(clean: DataFrame) -> DataFrame:
    """Per country: purchase lines, distinct invoices and customers, revenue."""
    return (
        purchases(clean)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(line_value()).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc())
    )


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per country and calendar month: purchase lines and revenue, cancelled
    lines and their value (quantity times price as recorded, so usually
    negative). Values are 0.00 where a month has no such lines.

    One partial aggregation per (country, month); a country holding most of
    the lines costs one row per month after the map side.
    """
    bought = F.col("is_cancelled") == 0
    cancelled = F.col("is_cancelled") == 1
    money = "decimal(38,2)"
    return (
        clean.groupBy(
            "country",
            F.year("invoice_date").alias("year"),
            F.month("invoice_date").alias("month"),
        )
        .agg(
            F.count(F.when(bought, F.lit(1))).alias("purchase_lines"),
            F.coalesce(F.sum(F.when(bought, line_value())), F.lit(0)).cast(money).alias("revenue"),
            F.count(F.when(cancelled, F.lit(1))).alias("cancelled_lines"),
            F.coalesce(F.sum(F.when(cancelled, line_value())), F.lit(0))
            .cast(money)
            .alias("cancelled_value"),
        )
        .orderBy(
            F.col("country").asc_nulls_first(),
            F.col("year").asc_nulls_first(),
            F.col("month").asc_nulls_first(),
        )
    )


def monthly_cancellation_rate(clean: DataFrame) -> DataFrame:
    """Per calendar month: clean lines, cancelled lines and their percentage."""
    per_month = clean.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_cancelled") == 1, F.lit(1))).alias("cancelled_lines"),
    )
    return per_month.withColumn(
        "cancel_rate", percent(F.col("cancelled_lines"), F.col("lines"), 2, "decimal(38,2)")
    ).orderBy("year", "month")


def invoice_lines_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct values of every raw column."""
    return column_profile(raw).orderBy("column_name")


def approx_distinct_customers_by_country(clean: DataFrame) -> DataFrame:
    """Estimated distinct customers per country, from a HyperLogLog++ sketch
    merged across tasks; cost does not grow with the number of customers.
    """
    return clean.groupBy("country").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).alias("approx_customers")
    )


def approx_daily_active_customers(clean: DataFrame) -> DataFrame:
    """Estimated distinct purchasing customers per calendar day.

    Each day's sketch is one binary value, which stays small on quiet days.
    """
    sketch = F.hll_sketch_agg("customer_id", DAY_SKETCH_BITS)
    return (
        purchases(clean)
        .groupBy(F.to_date("invoice_date").alias("day"))
        .agg(F.hll_sketch_estimate(sketch).alias("approx_customers"))
        .orderBy("day")
    )


def product_directory(raw: DataFrame) -> DataFrame:
    """The most frequent description of each stock code, and how many others it has.

    Descriptions are compared in upper case without outer spaces; of equally
    frequent ones the first in code-point order is taken. Null and empty
    descriptions do not count; a code with no others has a null name.
    """
    name = F.upper(F.trim("description"))
    counts = raw.groupBy("stock_code", F.when(name != "", name).alias("name")).agg(F.count("*").alias("lines"))
    ranked = F.when(F.col("name").isNotNull(), F.struct((-F.col("lines")).alias("minus_lines"), "name"))
    return counts.groupBy("stock_code").agg(F.min(ranked).alias("best"), F.count("name").alias("names")).select(
        "stock_code",
        F.col("best.name").alias("description"),
        F.coalesce(-F.col("best.minus_lines"), F.lit(0)).cast("long").alias("name_lines"),
        F.greatest(F.col("names") - 1, F.lit(0)).cast("long").alias("other_names"),
    )
